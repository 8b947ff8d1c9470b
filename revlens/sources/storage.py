"""Versioned table folders with all-or-nothing visibility.

A table is a folder of versions.  Each version is written by one Spark job
into its own sub-folder; Spark's commit writes ``_SUCCESS`` only when every
task has committed, so a version without it is an interrupted attempt and
is never read.  The current version is the committed one with the highest
number.  Writers never modify the version being read, which makes reruns
safe on any Hadoop-compatible file system without transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def committed_versions(spark: SparkSession, table: str, prefix: str = "v=") -> list[str]:
    """Names of committed version folders of ``table``, in ascending order."""
    fs, p, jvm = _fs(spark, table)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            name = status.getPath().getName()
            if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def version_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1][2:]


def current_version(spark: SparkSession, table: str) -> str | None:
    versions = committed_versions(spark, table)
    return f"{table.rstrip('/')}/{versions[-1]}" if versions else None


def next_version_path(spark: SparkSession, table: str) -> str:
    versions = committed_versions(spark, table)
    n = int(versions[-1][2:]) + 1 if versions else 1
    return f"{table.rstrip('/')}/v={n:08d}"


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None, fmt: str = "parquet",
                  version: str | None = None) -> str:
    """Write ``df`` as the next version of ``table`` and return its path.

    ``version`` names the version explicitly (names must sort in version
    order, e.g. ISO dates); by default versions are numbered.
    ``partition_by`` lays files out by value (partition pruning on read);
    ``sort_within`` clusters rows inside each file for min/max skipping.
    """
    spark = df.sparkSession
    path = f"{table.rstrip('/')}/v={version}" if version else next_version_path(spark, table)
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)  # a value with many rows is split over several tasks
    if sort_within:
        out = out.sortWithinPartitions(*((partition_by or []) + sort_within))
    writer = out.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_mart(df: DataFrame, table: str, partition_by: list[str] | None = None,
               cluster_by: list[str] | None = None) -> str:
    """Replace a mart: write it as a new committed version, laid out by
    ``partition_by`` and clustered (sorted within files) on ``cluster_by``."""
    return write_version(df, table, partition_by=partition_by, sort_within=cluster_by)


def append_csv_run(df: DataFrame, folder: str, run_column: str) -> None:
    """Add one run's rows to a headed-CSV export folder partitioned by ``run_column``.

    Dynamic partition overwrite keeps earlier runs and replaces the rows of a
    rerun of the same run value, so the export never holds a run twice.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).partitionBy(run_column).csv(folder))
