"""Publishing several tables together.

The tables are written one by one to a folder that nobody reads yet. A list of them, written last
and in one piece, makes them visible. A load that stops before leaves nothing to be seen, and can be
run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LIST = "_published.parquet"


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    """Write ``tables`` under ``folder``, which must not have published tables yet."""
    base, run = folder.rstrip("/"), f"run-{uuid.uuid4().hex}"
    paths = {name: f"{run}/{name}.parquet" for name in tables}
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{base}/{paths[name]}")
    listed = spark.createDataFrame(list(paths.items()), "table_name string, path string")
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{base}/{LIST}")


def read_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables published under ``folder``."""
    base = folder.rstrip("/")
    return {r.table_name: spark.read.parquet(f"{base}/{r.path}") for r in spark.read.parquet(f"{base}/{LIST}").collect()}
