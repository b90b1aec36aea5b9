"""Session helpers: building a session and cutting lineage safely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_session(master: str | None = None, app_name: str = "brassworks",
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one with adaptive execution on.

    On a cluster the master, shuffle partitions and checkpoint folder come from
    the cluster's own configuration; only local runs need ``master``.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be on storage every executor can reach; it is read from the
    session and never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared "
                           "checkpoint folder to cut lineage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder.

    Used between rounds of iterative jobs so that a lost executor recomputes
    from the checkpoint, not from the first round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
