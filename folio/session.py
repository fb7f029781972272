"""Session construction and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Settings every folio job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed join partitions (hot
# products and reviewers); dates are compared in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "folio",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings folio jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts (``materialize``), stream checkpoints and job scratch space go there,
    so they survive the loss of any executor. The folder must be set up front.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; folio needs a shared folder "
                           "for checkpoints and job scratch space")
    return folder


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/folio-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint`` but computes the rows only
    once (a checkpoint computes them for its count and again for its files), and the
    files survive the loss of any executor.
    """
    path = scratch_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def at_once(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """The results of ``steps``, which run Spark jobs and do not depend on each other.

    They run side by side, so that the jobs of one use the tasks that those of another leave free.
    If one fails, the others still end before its error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


# Written rows up to this many are sent to every task of a join, if they hold little more than keys.
BROADCAST_ROWS = 500_000


def broadcast_if_small(written: DataFrame) -> DataFrame:
    """Rows read from files, marked for a broadcast join if there are few enough of them."""
    return F.broadcast(written) if written.count() <= BROADCAST_ROWS else written


# Rows of a task where the number of tasks follows from the number of rows.
TASK_ROWS = 1_000_000


def in_small_tasks(rows: DataFrame, count: int, *columns: str) -> DataFrame:
    """``rows``, about ``count`` of them, dealt over tasks by ``columns``: the more rows, the more tasks.

    A grouping by these columns that follows needs no other shuffle, and its tasks stay small.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, -(-count // TASK_ROWS)), *columns)


# Ids are numbered within so many groups by hash, so that no task sees them all.
ID_GROUPS = 4096


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``, each with a whole ``<column>_number`` of its own."""
    group = F.pmod(F.xxhash64(column), F.lit(ID_GROUPS))
    place = F.row_number().over(Window.partitionBy("group").orderBy(column)) - 1
    return materialize(rows.select(column).distinct().withColumn("group", group)
                       .select(column, (place * ID_GROUPS + F.col("group")).cast("int").alias(f"{column}_number")))


# Keys with more rows than this are joined without a shuffle.
POPULAR_ROWS = 1_000_000


def join_popular(rows: DataFrame, table: DataFrame, key: str, popular_rows: int = POPULAR_ROWS) -> DataFrame:
    """Inner join of ``rows`` with ``table``, where a few keys may hold a large share of ``rows``.

    A shuffle by key would gather and sort all rows of such a key in one task. There can only be
    few of them, so their part of ``table`` is sent to every task instead. The others are looked
    up in their share of ``table``, which should be the smaller side, without sorting ``rows``.
    """
    popular = F.broadcast(materialize(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                                      .where((F.col("n") > popular_rows) & F.col(key).isNotNull()).select(key)))
    usual = rows.join(popular, key, "left_anti").join(table.hint("shuffle_hash"), key)
    return usual.unionByName(rows.join(F.broadcast(table.join(popular, key, "left_semi")), key))
