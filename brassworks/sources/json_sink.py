"""JSON export of results: one object per row, null fields kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def export_json(df: DataFrame, folder: str) -> None:
    """Write ``df`` as JSON lines under a new ``folder``.

    Every field is present in every object (nulls written as null); decimals
    keep their scale; text is UTF-8. The folder must not exist yet.
    """
    (df.write.mode("errorifexists")
       .option("ignoreNullFields", "false")
       .option("encoding", "UTF-8")
       .json(folder))


def read_json_records(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines written by ``export_json`` back with the given schema."""
    return spark.read.schema(schema).json(folder)
