"""Locating and reading the stored tables.

A table is one Parquet file or folder named ``<name>.parquet`` under a
tables folder. Every reader returns a lazy DataFrame, so Spark prunes
columns and pushes filters into the scan.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None):
    """A table as a streaming source, whether it is one file or a folder of files.

    Files that land later, in the folder or beside it (``<name>-<part>.parquet``),
    are picked up by later micro-batches, each exactly once.
    """
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, streaming checkpoints and lineage cuts.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which
    on a cluster must name shared storage. In local mode, when none is set,
    a fresh folder under the system temporary folder is used, since local
    mode has a single machine.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: only the configuration is visible.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running hoaxtrail jobs")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            import tempfile

            sc.setCheckpointDir(tempfile.mkdtemp(prefix="hoaxtrail-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running hoaxtrail jobs")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of a job under the work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"

