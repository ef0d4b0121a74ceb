"""Near duplicates by a multi-index Hamming join of MinHash signatures.

A signature has chunks of 5 values of 16 bits. If two signatures of n chunks
differ in less than 2n values, some chunk differs in at most one (pigeonhole).
So each chunk is indexed five times, each time without one of its values, and
every such pair shares a key. There are as many chunks as it takes for texts of
the least similarity to share none at most 4 times in a million: 7 for a
Jaccard similarity of 0.85, 10 for 0.8.

Texts that share a key are compared with its hub, the text that shares most
keys, on the full shingle sets. Texts that are not linked with the hub can only
be linked with each other, or with others of the key, if they share many
changes against the hub; those that share one of their rarest changes are
compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from hoaxtrail.llm.repeated_windows import NO_ID, with_id
from hoaxtrail.llm.steps import join_groups, saved
from hoaxtrail.llm.word_arrays import SMALL_SLICE_BYTES, Words, mix, slices
from hoaxtrail.operators.graph import components

SHINGLE = 5
VALUES = 5
#: How often two texts of the least similarity may share no key.
MISS = 4e-6
#: Percent of the union that linked sets share, unless another one is given.
SIMILARITY = 85
_ROUNDING = 1e-6
#: Tasks over which a hub's texts are dealt.
HUB_PARTS = 16


def _chunks(similarity: int) -> int:
    """Chunks of a signature for texts that share ``similarity`` percent."""
    same = similarity / 100
    found = same**VALUES + VALUES * same ** (VALUES - 1) * (1 - same)
    return 1 if found >= 1 else math.ceil(math.log(MISS) / math.log(1 - found))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, one text after the other; and where each begins.

    Words are compared with A-Z in lower case. A text of one to four words is one shingle.
    """
    words = Words(texts, fold_case=True)
    count = np.diff(words.first)
    size = np.where(count >= SHINGLE, count - SHINGLE + 1, (count > 0).astype(np.int64))
    text = np.repeat(np.arange(len(count)), size)
    begin = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
    hashes = words.runs(begin, np.minimum(count, SHINGLE)[text])
    ends = np.cumsum(size)
    for a, b in zip((ends - size).tolist(), ends.tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.r_[0, np.cumsum(np.bincount(text[new], minlength=len(count)))]


def _contents(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 128-bit digest of each set; null for an empty one."""
    full = np.flatnonzero(np.diff(bounds))
    digest = np.zeros((len(bounds) - 1, 2), np.uint64)
    if len(full):
        digest[full, 0] = np.add.reduceat(mix(hashes), bounds[full])
        digest[full, 1] = np.add.reduceat(mix(hashes ^ np.uint64(0x5BF03635DCE8E6A5)), bounds[full])
    values = pa.Array.from_buffers(pa.binary(16), len(digest), [None, pa.py_buffer(digest.tobytes())]).cast(pa.binary())
    return pc.if_else(pa.array(np.diff(bounds) > 0), values, pa.scalar(None, pa.binary()))


def _keys(hashes: np.ndarray, bounds: np.ndarray, chunks: int) -> np.ndarray:
    """The index keys of each non-empty set."""
    factors = np.random.default_rng(7).integers(1, 2**63, chunks * VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    begin = bounds[:-1][np.diff(bounds) > 0]
    lowest = np.stack([mix(np.minimum.reduceat(hashes * f, begin)) for f in factors], 1) & np.uint64(0xFFFF)
    out = []
    for chunk in range(chunks):
        for left_out in range(VALUES):
            used = [chunk * VALUES + v for v in range(VALUES) if v != left_out]
            packed = sum(lowest[:, c] << np.uint64(16 * i) for i, c in enumerate(used))
            out.append(mix(mix(packed) + np.uint64(chunk * VALUES + left_out)))
    return np.stack(out, 1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], chunks: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, size=SMALL_SLICE_BYTES):
            hashes, bounds = shingle_sets(part["text"])
            size = np.diff(bounds)
            keys = _keys(hashes, bounds, chunks) if len(hashes) else np.zeros((0, chunks * VALUES), np.int64)
            ends = np.r_[0, np.cumsum((size > 0) * keys.shape[1])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(size), _contents(hashes, bounds), lists], ["id", "n_shingles", "content", "keys"]
            )


@F.arrow_udf(BinaryType())
def content_of(texts: pa.Array) -> pa.Array:
    """The digest of a text's shingle set."""
    parts = [_contents(*shingle_sets(p["text"])) for p in slices(pa.record_batch([texts], ["text"]), size=SMALL_SLICE_BYTES)]
    return pa.concat_arrays([*parts, pa.array([], pa.binary())])


# Spark copies a deterministic function into the null filter that it derives from a join. Each task would then
# compute every digest twice, in two Python workers at once.
content_of = content_of.asNondeterministic()


_COMPARED = "hub binary, doc binary, shared long, n_hub long, n_doc long, added array<long>, removed array<long>"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the hub that comes before it, and list what it adds and removes."""
    hub = np.zeros(0, np.uint64)
    for batch in batches:
        for part in slices(batch, size=SMALL_SLICE_BYTES):
            hashes, bounds = shingle_sets(part["text"])
            rows, member = [], part["member"].to_pylist()
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                if not member[i]:
                    hub = hashes[a:b]
                    continue
                doc = hashes[a:b]
                same = hub[np.minimum(np.searchsorted(hub, doc), len(hub) - 1)] == doc
                shared = int(same.sum())
                removed = np.setdiff1d(hub, doc, assume_unique=True)
                rows.append((i, shared, len(hub), len(doc), doc[~same].view(np.int64), removed.view(np.int64)))
            at, *columns = zip(*rows, strict=True) if rows else [()] * 6
            at = pa.array(at, pa.int64())
            numbers = [pa.array(c, pa.int64()) for c in columns[:3]]
            changes = [pa.array(c, pa.list_(pa.int64())) for c in columns[3:]]
            yield pa.RecordBatch.from_arrays(
                [part["hub"].take(at), part["doc"].take(at), *numbers, *changes],
                ["hub", "doc", "shared", "n_hub", "n_doc", "added", "removed"],
            )


def _compared(pairs: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    """Similarity and differences of the pairs (hub, doc), from the full sets of ``texts`` (content, text)."""
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(HUB_PARTS)))
    docs = pairs.join(texts.withColumnRenamed("content", "doc"), "doc").select("hub", "part", F.lit(True).alias("member"), "doc", "text")
    hubs = pairs.select("hub", "part").distinct().join(texts.withColumnRenamed("content", "hub"), "hub")
    rows = docs.union(hubs.select("hub", "part", F.lit(False), "hub", "text"))
    rows = rows.repartition("hub", "part").sortWithinPartitions("hub", "part", "member")
    return saved(rows.mapInArrow(_compare, _COMPARED), name)


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each text of a key with the key's hub: pairs (hub, doc); ``members`` has the columns key, content and reach."""
    hubs = members.groupBy("key").agg(F.max(F.struct("reach", "content")).alias("hub"), F.count(F.lit(1)).alias("texts"))
    pairs = join_groups(members.select("key", "content"), saved(hubs, "hubs"), "key", "texts", F.col("content"))
    return pairs.where("hub.content != content").select(F.col("hub.content").alias("hub"), F.col("content").alias("doc")).distinct()


def _centres(compared: DataFrame) -> DataFrame:
    """The near texts of each hub with the best hub for them: pairs (hub, doc).

    A change against the hub that more than half of its texts share is the
    hub's own peculiarity. The text nearest to what most have in common takes
    its place, which may be the hub itself.
    """
    near = compared.where("size(added) + size(removed) > 0").select("hub", "doc", F.concat("added", "removed").alias("changes"))
    size = saved(near.groupBy("hub").agg(F.count(F.lit(1)).alias("texts")), "near-texts")
    common = near.select("hub", F.explode("changes").alias("change")).groupBy("hub", "change").count().where("count > 1")
    # At most twice as many changes as a text has shingles.
    common = join_groups(common, size, "hub", "texts", F.col("change")).where("2 * count > texts and texts > 2")
    common = common.groupBy("hub").agg(F.collect_list("change").alias("common"))
    common = size.join(common, "hub", "left").withColumn("common", F.coalesce("common", F.array().cast("array<bigint>")))
    distance = F.size("changes") + F.size("common") - 2 * F.size(F.array_intersect("changes", "common"))
    placed = join_groups(near, saved(common, "common-changes"), "hub", "texts", F.col("doc"))
    placed = saved(placed.select("hub", "doc", distance.alias("distance"), F.size("common").alias("own")), "distances")
    best = placed.groupBy("hub").agg(
        F.least(F.min(F.struct("distance", "doc")), F.min(F.struct(F.col("own").alias("distance"), F.col("hub").alias("doc")))).alias("best"),
        F.count(F.lit(1)).alias("texts"),
    )
    moved = join_groups(placed, saved(best, "centres"), "hub", "texts", F.col("doc"))
    pairs = moved.select(F.col("best.doc").alias("centre"), "doc").union(moved.select("best.doc", "hub"))
    return pairs.where("centre != doc").distinct().select(F.col("centre").alias("hub"), "doc")


def _candidates(compared: DataFrame, similarity: int) -> DataFrame:
    """Pairs near one hub that may be linked although one of them, ``far``, is not linked with the hub.

    Linked texts a and b differ in at most r * (|a| + |b|) shingles, with
    r = (1 - s) / (1 + s) for a similarity of s. What two texts change against
    their hub alike doesn't part them, so they share at least half of
    excess(a) + excess(b) changes, where excess is a text's number of changes
    less r times its size. Sorted by rarity, the changes that anyone shares are
    then cut to so many of the rarest that such a pair still has one in common.
    The text with less excess is looked up by these, the other one looks.
    """
    share = similarity / 100
    rate = (1 - share) / (1 + share)
    near = compared.where("size(added) + size(removed) > 0").select(
        "hub",
        "doc",
        "n_doc",
        (~_similar(similarity)).alias("far"),
        (F.size("added") + F.size("removed") - rate * F.col("n_doc")).alias("excess"),
        (rate * F.col("n_hub")).alias("least_far"),
        F.concat("added", "removed").alias("changes"),
    )
    changes = near.select("hub", "doc", F.explode("changes").alias("change")).select("hub", "doc", F.xxhash64("hub", "change").alias("key"))
    shared = saved(changes.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "shared-changes")
    alike = join_groups(changes, shared, "key", "texts", F.col("doc")).groupBy("hub", "doc").agg(
        F.array_sort(F.collect_list(F.struct("texts", "key"))).alias("alike")
    )
    rows = near.drop("changes").join(alike, ["hub", "doc"]).withColumn("n_alike", F.size("alike"))

    def rarest(least_shared: Column) -> Column:
        """The keys to join on if a pair shares at least so many changes; none if the text hasn't as many."""
        kept = F.col("n_alike") - F.greatest(F.ceil(least_shared - _ROUNDING), F.lit(1)) + 1
        return F.slice("alike.key", 1, F.greatest(kept, F.lit(0)).cast("int"))

    sides = "hub", "doc", "n_doc", "excess", "n_alike"
    rows = saved(
        rows.select(
            *sides,
            rarest(F.greatest("excess", (F.col("excess") + F.col("least_far")) / 2)).alias("found_by"),
            F.when(F.col("far"), rarest(F.col("excess") - rate / share * F.col("n_doc"))).alias("looks_for"),
        ),
        "rare-changes",
    )
    looking = rows.select(*sides, F.explode("looks_for").alias("key")).alias("a")
    found = rows.select(*sides, F.explode("found_by").alias("key")).alias("b")
    order = F.struct("a.excess", "a.doc") > F.struct("b.excess", "b.doc")
    enough = F.col("a.excess") + F.col("b.excess") <= 2 * F.least("a.n_alike", "b.n_alike") + _ROUNDING
    sizes = F.least("a.n_doc", "b.n_doc") >= share * F.greatest("a.n_doc", "b.n_doc") - _ROUNDING
    pairs = looking.join(found, (F.col("a.key") == F.col("b.key")) & order & enough & sizes)
    return pairs.select(F.greatest("a.doc", "b.doc").alias("hub"), F.least("a.doc", "b.doc").alias("doc")).distinct()


def _similar(percent: int) -> Column:
    return F.lit(100) * F.col("shared") >= F.lit(percent) * (F.col("n_hub") + F.col("n_doc") - F.col("shared"))


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document.

    Documents are linked when the sets of their five-word shingles have a
    Jaccard similarity of ``similarity`` percent or more; component_id is the smallest doc_id
    that links reach, and one row with that doc_id is kept. A text without words
    is linked with nothing and kept. A null doc_id counts as the smallest.
    """
    docs = with_id(docs)
    chunks = _chunks(similarity)
    sketches = docs.mapInArrow(lambda batches: _sketch(batches, chunks), "id long, n_shingles long, content binary, keys array<long>")
    sketches = saved(sketches.withColumn("row", F.monotonically_increasing_id()), "sketches")
    sets = saved(
        sketches.where("n_shingles > 0")
        .groupBy("content")
        .agg(F.min(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys"))
        .withColumn("id", F.col("keep.id")),
        "shingle-sets",
    )
    keys = sets.select("content", F.explode("keys").alias("key"))
    shared = saved(keys.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "shared-keys")
    members = saved(join_groups(keys, shared, "key", "texts", F.col("content")), "key-members")
    reach = members.groupBy("content").agg(F.sum("texts").alias("reach"))
    texts = docs.withColumn("content", content_of("text")).join(
        members.select("content").distinct().join(sets, "content").select("content", "id"), ["content", "id"], "left_semi"
    )
    texts = saved(texts.select("content", "text"), "compared-texts")
    compared = _compared(_hub_pairs(members.drop("texts").join(reach, "content")), texts, "hub-comparisons")
    centred = _compared(_centres(compared), texts, "centre-comparisons")
    more = _compared(_candidates(centred, similarity), texts, "other-comparisons")
    links = compared.union(centred).union(more).where(_similar(similarity)).select(F.col("hub").alias("src"), F.col("doc").alias("dst"))
    labels = components(links).withColumnRenamed("node", "content")
    sets = saved(sets.select("content", "keep", "copies").join(labels, "content", "left"), "labelled-sets")
    linked = sets.where("label is not null")
    lowest = saved(linked.groupBy("label").agg(F.min("keep").alias("keep"), F.count(F.lit(1)).alias("texts")), "lowest-ids")
    groups = join_groups(linked.drop("keep"), lowest, "label", "texts", F.col("content")).select("content", "copies", "keep")
    groups = groups.union(sets.where("label is null").select("content", "copies", "keep"))
    named = join_groups(
        sketches.where("n_shingles > 0").drop("keys"), saved(groups, "near-groups"), "content", "copies", F.col("id")
    )
    wordless = sketches.where("n_shingles = 0").select("id", "n_shingles", "content", F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    kept = (F.col("row") == F.col("keep.row")).alias("kept")
    named = named.select("id", "n_shingles", "content", F.col("keep.id").alias("component_id"), kept).union(wordless)
    return named.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif("component_id", F.lit(NO_ID)).alias("component_id"),
        "kept",
        "content",
    )


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group of near duplicates; columns as given."""
    kept = near_duplicates(docs, similarity).where("kept and content is not null")
    kept = kept.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "content").distinct().withColumn("one", F.lit(True))
    rows = docs.select(
        F.struct("*").alias("doc"), F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("id"), content_of(docs["text"]).alias("content")
    )
    rows = rows.join(kept, ["id", "content"], "left").where("content is null or one")
    # Rows with equal id and content are alike, so any one of them can stay; each text without words stays.
    rows = rows.withColumn("wordless", F.when(F.col("content").isNull(), F.monotonically_increasing_id()))
    place = F.row_number().over(Window.partitionBy("id", "content", "wordless").orderBy("wordless"))
    return rows.withColumn("place", place).where("place = 1").select("doc.*")
