"""Typed scans of the shop tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet`` read with its
declared schema, so that column pruning and filter pushdown reach the scan and a
file with a drifted schema fails loudly instead of being inferred.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schema import LOAD_LIMITS, REQUIRED, SCHEMAS, STORED_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy mapping of table name to DataFrame for one data folder.

    Tables are read on first use; ``with_tables`` returns a copy with some
    tables replaced, which is how the bulk jobs hand on their results.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        return name in self._frames

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)

    def loaded(self) -> dict[str, DataFrame]:
        return dict(self._frames)


def load_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read every stored table with its schema."""
    return {n: read_table(spark, folder, n) for n in (names or STORED_TABLES)}


def schema_violations(name: str, df: DataFrame) -> DataFrame:
    """Rows breaking the schema of ``name``, with the first failed rule.

    A row breaks the schema when a required column is null or a text value is
    longer (in characters) than its declared limit.
    """
    rules = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in REQUIRED[name]]
    rules += [F.when(F.char_length(F.col(c)) > n, F.lit(f"too_long:{c}"))
              for c, n in LOAD_LIMITS.get(name, {}).items()]
    return (df.withColumn("failed_rule", F.coalesce(*rules))
              .filter(F.col("failed_rule").isNotNull()))


def load_report(spark: SparkSession, folder: str, names: list[str] | None = None,
                out_folder: str | None = None) -> DataFrame:
    """Row and bad-row counts of every table; optionally write typed copies.

    With ``out_folder`` each table is written as typed Parquet to
    ``<out_folder>/<name>.parquet`` and its bad rows to
    ``<out_folder>/_quarantine/<name>.parquet`` with the failed rule. The counts
    are one aggregation pass per table (partial counts, no shuffle of rows).
    """
    reports = []
    for name, df in load_tables(spark, folder, names).items():
        checks = [F.col(c).isNull() for c in REQUIRED[name]]
        checks += [F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
                   for c, n in LOAD_LIMITS.get(name, {}).items()]
        bad = reduce(lambda a, b: a | b, checks) if checks else F.lit(False)
        reports.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                              F.count(F.when(bad, 1)).alias("bad_rows"))
                         .select(F.lit(name).alias("table_name"), "row_count", "bad_rows"))
        if out_folder:
            df.write.mode("errorifexists").parquet(table_path(out_folder, name))
            (schema_violations(name, df).write.mode("errorifexists")
             .parquet(table_path(f"{out_folder.rstrip('/')}/_quarantine", name)))
    return reduce(DataFrame.unionByName, reports)
