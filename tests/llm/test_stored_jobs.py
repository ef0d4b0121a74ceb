"""Jobs on a stored table of made-up documents, each column against plain Python."""

import hashlib
import zlib

from hoaxtrail.llm import jobs

TEXTS = {3: "a", 1: "a", 9: "a ", 4: None, 6: "", 8: "é\n", 12: "é\n", 7: "a", 20: "x" * 5000}
TEXTS |= {k: f"text {k % 150}" for k in range(100, 500)}


def stored(spark, folder):
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_every_document_names_the_copy_that_stays(spark, tmp_path):
    groups = {}
    for doc, text in TEXTS.items():
        groups.setdefault(text or "", []).append(doc)
    want = {
        (doc, max(docs), len(docs), doc == max(docs), hashlib.sha256(text.encode()).hexdigest()) for text, docs in groups.items() for doc in docs
    }
    rows = [tuple(r) for r in jobs.exact_duplicates(spark, stored(spark, tmp_path)).collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_documents_have_gapless_places_in_shards_that_stay_when_one_is_added(spark, tmp_path):
    rows = jobs.document_shards(spark, stored(spark, tmp_path)).collect()
    assert len(rows) == len(TEXTS)
    slots = {}
    for r in rows:
        text = (TEXTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert r["grown_shard"] in (r["shard"], 16)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r["grown_shard"] == 16 for r in rows) < len(rows) / 6
