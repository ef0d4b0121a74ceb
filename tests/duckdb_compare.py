"""Run expected-result SQL in DuckDB over the same Parquet tables and compare with a job."""

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(spark_df, con, sql: str, columns=None):
    """Return (missing_in_spark, extra_in_spark) as Counters; both empty when equal.

    Only the columns the SQL returns are compared.
    """
    rel = con.sql(sql)
    want_rows = rel.fetchall()
    names = [d[0] for d in rel.description]
    cols = columns or [c for c in spark_df.columns if c in names]
    got = normalize_rows(spark_rows(spark_df.select(*cols)))
    idx = [names.index(c) for c in cols]
    want = normalize_rows([tuple(r[i] for i in idx) for r in want_rows])
    return want - got, got - want
