"""Quality on held-out labels; packing and sharding by exact round trips."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoaxtrail.llm import jobs, packing, quality, sharding
from hoaxtrail.sources.tables import read_table
from texts import SCHEMA, corpus


def test_quality_agrees_with_labels_it_never_saw(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    found = jobs.document_quality(spark, tables).join(read_table(spark, tables, "labels"), "doc_id")
    right = found.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.95


def test_quality_of_odd_and_missing_rows(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    model = quality.fit_quality_model(docs)
    scores = [r[0] for r in docs.select(model.score(F.col("text"))).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    empty = docs.where("false")
    assert empty.select(quality.fit_quality_model(empty).score(F.col("text"))).count() == 0


def test_quality_is_learned_from_a_bounded_number_of_different_texts(spark, monkeypatch):
    sizes = []
    fit = quality.fit_scorer
    monkeypatch.setattr(quality, "fit_scorer", lambda x, good: sizes.append(len(good)) or fit(x, good))
    texts = [t for _, t, *_ in corpus() if t is not None]
    plain = spark.createDataFrame([(t,) for t in texts], "text string")
    crowded = spark.createDataFrame([(t,) for t in texts + [None] * 500 + texts[-1:] * 3], "text string")
    quality.fit_quality_model(plain)
    quality.fit_quality_model(crowded)
    quality.fit_quality_model(crowded, training_documents=20)
    assert sizes == [len(set(texts))] * 2 + [20]


@pytest.mark.parametrize("seed", range(5))
def test_planned_sequences_are_filled_without_gaps_or_overlaps(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(2, 50))
    histogram = {n: int(rng.integers(0, 40)) for n in range(1, size + 1)}
    plan = packing.shortest_pack_first(histogram, size)
    ends = {n: [r for m, r in zip(plan["length"], plan["rank"], strict=True) if m == n] + [c] for n, c in histogram.items()}
    held = defaultdict(list)
    for length, rank, sequence, each, offset in zip(*(plan[k].tolist() for k in ("length", "rank", "sequence", "each", "offset")), strict=True):
        upto = min(r for r in ends[length] if r > rank)
        for i in range(upto - rank):
            held[sequence + i // each].append((offset + i % each * length, length))
    assert sum(map(len, held.values())) == sum(histogram.values())
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size


def test_packed_pieces_hold_each_documents_ids_once(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame(corpus(), SCHEMA).where("doc_id is not null")
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(docs, packing.default_tokenizer(), size=64).collect():
        pieces[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted(pieces[doc], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : at].tobytes())
        assert at == len(ids)
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0, *(n for _, n in held[:-1])]).tolist()
        assert sum(held[-1]) <= 64


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(docs, packing.default_tokenizer()).count() == 0


def test_a_new_shard_only_takes_documents_into_itself(spark):
    rows = spark.range(20000).withColumnRenamed("id", "doc_id").union(spark.sql("select cast(null as bigint)"))
    tree = sharding.even_tree(regions=4, racks=2, shards=2)
    placed = sharding.with_shard(sharding.with_shard(rows, tree, "shard"), sharding.with_new_shard(tree, 16), "grown").cache()
    assert placed.where("grown != shard and grown != 16").count() == 0
    sizes = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 1.2 * min(sizes)


def test_a_changed_weight_moves_documents_only_towards_it(spark):
    rows = spark.range(20000).withColumnRenamed("id", "doc_id")
    tree = sharding.even_tree(regions=2, racks=2, shards=2)
    heavier = {r: {k: dict(s) for k, s in racks.items()} for r, racks in tree.items()}
    heavier["region0"]["rack0"][0] = 2.0
    placed = sharding.with_shard(sharding.with_shard(rows, tree, "before"), heavier, "after")
    # Shards 0 and 1 share the rack that grew, 2 and 3 its region; the other region only gives.
    assert placed.where("before != after and after >= 4").count() == 0
    assert placed.where("before != after and after = 0").count() > 0
