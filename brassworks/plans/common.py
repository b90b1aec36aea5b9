"""Shared pieces of the bulk jobs: outcomes, rejects and writing results."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schema import SCHEMAS

ACCEPTED, REJECTED = "accepted", "rejected"


@dataclass
class JobResult:
    """What a bulk job returns.

    ``report`` is the job's main result rows, ``outcomes`` one row per request
    (request_id, status, reason, ...), ``tables`` the new versions of the changed
    tables, ``rejects`` the rejected requests with their reason.
    """

    report: DataFrame
    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None

    def write(self, folder: str) -> str:
        """Write the changed stored tables, the report and the quarantine under a new ``folder``.

        Existing output is never overwritten: a job's result goes to a fresh
        path. Working tables (new rows only, per-request effects) are not
        written. Returns the path of the written report.
        """
        base = folder.rstrip("/")
        for name, df in self.tables.items():
            if name in SCHEMAS:
                df.write.mode("errorifexists").parquet(f"{base}/{name}.parquet")
        self.report.write.mode("errorifexists").parquet(f"{base}/_report.parquet")
        if self.rejects is not None:
            self.rejects.write.mode("errorifexists").parquet(f"{base}/_quarantine.parquet")
        return f"{base}/_report.parquet"


def first_failure(*rules: tuple[Column, str]) -> Column:
    """Reason of the first rule whose condition holds, else null.

    Conditions are made null-safe: an unknown condition does not fail.
    """
    return F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for cond, reason in rules])


def status_of(reason: Column | str = "reason") -> Column:
    r = F.col(reason) if isinstance(reason, str) else reason
    return F.when(r.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def outcomes(df: DataFrame, *extra: str) -> DataFrame:
    """request_id, status, reason and ``extra`` columns (null for rejected requests)."""
    cols = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in extra]
    return df.select("request_id", status_of().alias("status"), "reason", *cols)


def rejects(df: DataFrame) -> DataFrame:
    """Rejected requests with their route or command, body and reason, for quarantine."""
    target = "command" if "command" in df.columns else "route"
    return df.filter(F.col("reason").isNotNull()).select("request_id", target, "body", "reason")


def mark_first(df: DataFrame, key_cols: list[str], candidate: Column, flag: str,
               order_col: str = "request_id") -> DataFrame:
    """Add boolean ``flag``: the row is the first candidate (lowest ``order_col``) of its key.

    Uses a grouped minimum joined back on the key, so a key with very many
    requests is reduced by partial aggregation rather than held in one window.
    """
    firsts = (df.filter(candidate).groupBy(*key_cols).agg(F.min(order_col).alias("_first_seq")))
    return (df.join(firsts, key_cols, "left")
              .withColumn(flag, F.coalesce(candidate & (F.col(order_col) == F.col("_first_seq")), F.lit(False)))
              .drop("_first_seq"))


def last_per_key(df: DataFrame, key_cols: list[str], value_cols: list[str],
                 order_col: str = "request_id") -> DataFrame:
    """The row with the largest ``order_col`` per key (partial aggregation via ``max_by``)."""
    return (df.groupBy(*key_cols)
              .agg(F.max_by(F.struct(*value_cols, order_col), F.col(order_col)).alias("_w"))
              .select(*key_cols, *[F.col(f"_w.{c}").alias(c) for c in value_cols + [order_col]]))
