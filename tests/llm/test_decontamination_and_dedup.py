"""Benchmark leaks and equal texts on small made-up rows."""

from hoaxtrail.llm.decontamination import contaminated_documents, without_benchmark
from hoaxtrail.llm.exact_dedup import drop_exact_duplicates

SCHEMA = "doc_id long, text string, kept string, coverage int"


def test_reordered_items_are_found_and_clean_texts_left(spark):
    item = [f"q{k}" for k in range(40)]
    other = [f"o{k}" for k in range(60)]
    texts = {
        1: [*other, *item, *other],
        2: [*item[20:], *other, *item[:20]],  # the halves in another order
        3: [*item[:20], *other],  # half an item
        4: other,
        5: [w for k in range(0, 40, 4) for w in (*item[k : k + 4], "x")],  # runs that are too short
    }
    rows = [(d, " ".join(t).upper(), "", 0) for d, t in texts.items()] + [(6, None, None, None), (7, "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (None, "a b c d e f"), (7, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in contaminated_documents(docs, items).collect()} == {(1, 9, 1.0), (2, 9, 1.0)}
    left = without_benchmark(docs, items)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {3, 4, 5, 6, 7}
    assert without_benchmark(docs.where("doc_id = 4"), items).count() == 1
    assert without_benchmark(docs, items.limit(0)).count() == 7 and without_benchmark(docs.limit(0), items).count() == 0


def test_one_of_each_text_stays(spark):
    rows = [(1, "a"), (5, "a"), (3, "A"), (4, None), (6, ""), (5, "a"), (None, "b"), (None, "b"), (7, "a ")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    expected = [(None, "b"), (3, "A"), (5, "a"), (6, ""), (7, "a ")]
    for bits in (27, 1):  # a filter that is too small changes nothing
        left = drop_exact_duplicates(docs, filter_bits=bits)
        assert left.columns == docs.columns
        assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=lambda r: r[0] or 0) == expected
    assert drop_exact_duplicates(docs.limit(0)).count() == 0
