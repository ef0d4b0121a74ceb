"""Near-duplicate posts: copy-paste campaigns, found with MinHash and LSH bands.

A post's shingles are its runs of three consecutive words (a shorter text is
one shingle). Posts with identical shingle sets are grouped first, so a
campaign of a thousand identical copies is one signature. Signatures get
``bands * rows`` MinHash values (the minimum over shingles of a seeded
``xxhash64``), and two signatures become a candidate when all values of one
band agree.
Candidates are checked with the exact Jaccard similarity, and only pairs at
or above the threshold are reported. The probability that a pair with
similarity ``s`` becomes a candidate is ``1 - (1 - s**rows) ** bands``:
with 10 bands of 4 rows, 0.99998 at ``s = 0.9`` and 0.995 at ``s = 0.8``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoaxtrail.functions.text import words

BANDS = 10
ROWS_PER_BAND = 4
THRESHOLD = 0.8


def shingles(word_list: Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` consecutive words; a shorter text is one shingle.

    Takes a column of words (see :func:`hoaxtrail.functions.text.words`),
    not the text: inside the lambda a text expression would be split again
    for every run.
    """
    n = F.size(word_list)
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - (size - 1), F.lit(1))),
        lambda i: F.array_join(F.slice(word_list, i, size), " "),
    )
    return F.array_sort(F.array_distinct(F.when(n < size, F.array(F.array_join(word_list, " "))).otherwise(runs)))


def minhash_signatures(sets: DataFrame, n_hashes: int) -> DataFrame:
    """(sig, m0..m{n-1}): per shingle set, the minimum of each seeded hash.

    Shingles are exploded to rows and hashed once; the ``n_hashes`` minima
    are ordinary aggregates, so the whole step is compiled code with a
    partial aggregate before the shuffle.
    """
    hashed = sets.select("sig", F.explode("sh").alias("s")).select("sig", F.xxhash64("s").alias("h"))
    return hashed.groupBy("sig").agg(*[F.min(F.xxhash64("h", F.lit(i))).alias(f"m{i}") for i in range(n_hashes)])


def near_duplicates(posts: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs (tweet_a < tweet_b) of posts whose shingle sets have Jaccard >= threshold.

    ``posts`` has ``tweet_id`` and ``body``, one row per tweet.
    """
    with_words = posts.select("tweet_id", words(F.col("body")).alias("w"))
    with_sh = with_words.select("tweet_id", shingles(F.col("w")).alias("sh"))
    # Written once to the checkpoint folder: every later branch reads it
    # instead of parsing and shingling the posts again.
    with_sig = with_sh.withColumn("sig", F.xxhash64("sh")).checkpoint()
    groups = with_sig.groupBy("sig").agg(F.first("sh").alias("sh"), F.count(F.lit(1)).alias("n"))
    signatures = minhash_signatures(groups, bands * rows)
    band_keys = signatures.select(
        "sig",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("band"),
                        F.xxhash64(*[F.col(f"m{b * rows + j}") for j in range(rows)]).alias("bucket"),
                    )
                    for b in range(bands)
                ]
            )
        ).alias("k"),
    ).select("sig", "k.band", "k.bucket")
    a = band_keys.select("band", "bucket", F.col("sig").alias("sig_a"))
    b = band_keys.select("band", "bucket", F.col("sig").alias("sig_b"))
    candidates = a.join(b, ["band", "bucket"]).filter(F.col("sig_a") < F.col("sig_b")).select("sig_a", "sig_b").distinct()
    sh_a = groups.select(F.col("sig").alias("sig_a"), F.col("sh").alias("sh_a"))
    sh_b = groups.select(F.col("sig").alias("sig_b"), F.col("sh").alias("sh_b"))
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    jac = inter / (F.size("sh_a") + F.size("sh_b") - inter)
    similar = (
        candidates.join(sh_a, "sig_a").join(sh_b, "sig_b").select("sig_a", "sig_b", jac.alias("jaccard"))
        .filter(F.col("jaccard") >= threshold)
    )
    # Identical signatures pair with each other at similarity 1.
    same = groups.filter("n > 1").select(
        F.col("sig").alias("sig_a"), F.col("sig").alias("sig_b"), F.lit(1.0).alias("jaccard")
    )
    sig_pairs = similar.unionByName(same)
    ta = with_sig.select(F.col("sig").alias("sig_a"), F.col("tweet_id").alias("t1"))
    tb = with_sig.select(F.col("sig").alias("sig_b"), F.col("tweet_id").alias("t2"))
    pairs = sig_pairs.join(ta, "sig_a").join(tb, "sig_b").filter(F.col("t1") != F.col("t2"))
    return pairs.select(
        F.least("t1", "t2").alias("tweet_a"), F.greatest("t1", "t2").alias("tweet_b"), "jaccard"
    ).distinct()
