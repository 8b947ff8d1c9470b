"""Declared column and table tests, run as Spark jobs.

A table's row-level tests (not NULL, accepted values, inclusive ranges) are
folded into one aggregate of conditional counts -- one scan per table
however many tests it declares, or none if they are counted while the table
is written.  Uniqueness is a grouped count and
relationships an anti join.  Failing rows can be stored: every failing row
is tagged with the tests it fails and the table's failures are written in
one job, partitioned by test.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@dataclass
class Check:
    """One declared test: ``kind`` is not_null, unique, accepted, range,
    relationship or row_count."""
    column: str
    kind: str
    values: list = field(default_factory=list)
    lo: float | None = None
    hi: float | None = None
    parent: DataFrame | None = None
    parent_key: str | None = None
    repeated: DataFrame | None = None  # stored values that are not unique, see store_repeated_values

    @property
    def name(self) -> str:
        return f"{self.column}__{self.kind}"


def _row_failure(c: Check):
    col = F.col(c.column)
    if c.kind == "not_null":
        return col.isNull()
    if c.kind == "accepted":
        return col.isNotNull() & ~col.isin(c.values)
    if c.kind == "range":
        v = col.cast("double")
        return v.isNotNull() & ~v.between(c.lo, c.hi)
    return None


def _summary_row(table: str, c: Check, failures) -> DataFrame:
    return failures.select(F.lit(table).alias("table_name"), F.lit(c.column).alias("column_name"),
                           F.lit(c.kind).alias("test"), F.col("failures").cast("bigint").alias("failures"))


def _repeated_values(df: DataFrame, c: Check) -> DataFrame:
    if c.repeated is not None:
        return c.repeated
    return df.filter(F.col(c.column).isNotNull()).groupBy(c.column).count().filter(F.col("count") > 1).select(c.column)


def store_repeated_values(df: DataFrame, checks: list[Check], path: str) -> list[Check]:
    """The checks, with the repeated values of each ``unique`` one stored under ``path``.

    The table is grouped once for the count and for the failing rows, and as
    Spark knows the size of the stored values, it need not shuffle the table
    to find the rows of a few.
    """
    def stored(c: Check) -> Check:
        values = f"{path}/{c.column}"
        _repeated_values(df, c).write.mode("overwrite").parquet(values)
        return replace(c, repeated=df.sparkSession.read.parquet(values))

    return [stored(c) if c.kind == "unique" else c for c in checks]


def run_checks(df: DataFrame, table: str, checks: list[Check]) -> DataFrame:
    """One row per check: table_name, column_name, test, failures, status.

    Failures count NULL rows (not_null), distinct repeated values (unique),
    distinct values outside the list (accepted), rows without a parent
    (relationship), rows outside the range (range), and 0 or 1 for a row
    count outside its bounds (row_count).
    """
    row_level = [c for c in checks if _row_failure(c) is not None]
    parts = []
    if row_level:
        aggs = []
        for i, c in enumerate(row_level):
            cond = _row_failure(c)
            if c.kind == "accepted":
                aggs.append(F.count_distinct(F.when(cond, F.col(c.column))).alias(f"f{i}"))
            else:
                aggs.append(F.count_if(cond).alias(f"f{i}"))
        folded = df.agg(*aggs)
        long = folded.select(F.explode(F.array(*[
            F.struct(F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("test"),
                     F.col(f"f{i}").cast("bigint").alias("failures")) for i, c in enumerate(row_level)])).alias("x"))
        parts.append(long.select(F.lit(table).alias("table_name"), "x.*"))
    for c in checks:
        if c.kind == "unique":
            parts.append(_summary_row(table, c, _repeated_values(df, c).agg(F.count(F.lit(1)).alias("failures"))))
        elif c.kind == "relationship":
            keys = c.parent.select(F.col(c.parent_key).alias(c.column)).distinct()
            orphans = df.filter(F.col(c.column).isNotNull()).join(keys, c.column, "left_anti")
            parts.append(_summary_row(table, c, orphans.agg(F.count(F.lit(1)).alias("failures"))))
        elif c.kind == "row_count":
            n = df.agg(F.count(F.lit(1)).alias("n"))
            parts.append(_summary_row(table, c, n.select(
                (~F.col("n").between(c.lo, c.hi)).cast("bigint").alias("failures"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def watch_checks(df: DataFrame, table: str, checks: list[Check]) -> tuple[DataFrame, Callable[[], list[tuple]]]:
    """Count the failures of row-level and row-count checks while ``df`` is written.

    Returns the rows to write, and a function that gives the summary rows of
    ``run_checks`` once they are written.  All failing rows are counted, for
    accepted values too.
    """
    watched = [c for c in checks if c.kind == "row_count" or _row_failure(c) is not None]
    if not watched:
        return df, list
    seen = Observation(f"{table} checks")
    counts = [F.count(F.lit(1)) if c.kind == "row_count" else F.count_if(_row_failure(c)) for c in watched]

    def summary() -> list[tuple]:
        found = [seen.get[f"f{i}"] for i in range(len(watched))]
        failures = [int(not c.lo <= n <= c.hi) if c.kind == "row_count" else n for c, n in zip(watched, found)]
        return [(table, c.column, c.kind, n, "fail" if n else "pass") for c, n in zip(watched, failures)]

    return df.observe(seen, *[count.alias(f"f{i}") for i, count in enumerate(counts)]), summary


def failing_rows(df: DataFrame, checks: list[Check]) -> DataFrame | None:
    """Every row failing at least one check, once per failed check (column
    ``failed_test``); None when no check is row-level."""
    tags = [F.when(_row_failure(c), F.lit(c.name)) for c in checks if _row_failure(c) is not None]
    parts = []
    if tags:
        parts.append(df.select("*", F.explode(F.array_compact(F.array(*tags))).alias("failed_test")))
    for c in checks:
        if c.kind == "unique":
            parts.append(df.join(_repeated_values(df, c), c.column, "left_semi").withColumn("failed_test", F.lit(c.name)))
        elif c.kind == "relationship":
            keys = c.parent.select(F.col(c.parent_key).alias(c.column)).distinct()
            parts.append(df.filter(F.col(c.column).isNotNull()).join(keys, c.column, "left_anti")
                         .withColumn("failed_test", F.lit(c.name)))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_failing_rows(df: DataFrame, checks: list[Check], path: str) -> None:
    """Write the failing rows of ``checks`` to ``path``, one folder per test
    (nothing is written for tables whose checks are all table-level)."""
    rows = failing_rows(df, checks)
    if rows is not None:
        rows.write.mode("overwrite").partitionBy("failed_test").parquet(path)
