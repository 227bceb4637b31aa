"""Spark session setup and helpers for materializing intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordweir.functions.sql import Sql

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Services rebuild the same plans for every micro-batch; these two settings reduce the overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_materialized: WeakSet[DataFrame] = WeakSet()


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session tuned for this library. The tuning does not affect results."""
    builder = SparkSession.builder.appName("wordweir").config(
        map=_DEFAULT_SPARK_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="wordweir-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for the tables of a single job run."""
    return f"{get_shared_dir(spark)}/wordweir-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` once to the shared directory, so the result survives executor loss."""
    if rows not in _materialized:
        get_shared_dir(rows.sparkSession)
        rows = mark_materialized(rows.checkpoint())
    return rows


def mark_materialized(rows: DataFrame) -> DataFrame:
    """Mark a scan of immutable files as materialized, so that ``materialize`` doesn't copy it."""
    _materialized.add(rows)
    return rows


def write_and_read(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so that Spark estimates their size from the files.

    Use this instead of ``materialize`` in iterative jobs. A checkpoint inherits its plan's size
    estimate, and joins multiply those estimates. Across iterations their number of digits grows
    exponentially, until planning takes longer than execution.
    """
    if rows in _materialized and rows.inputFiles():
        return rows
    path = new_workspace_path(rows.sparkSession)
    rows.write.parquet(path)
    return mark_materialized(rows.sparkSession.read.schema(rows.schema).parquet(path))


def run_with_metrics(
    action: Callable[[DataFrame], Any], rows: DataFrame, /, **aggregates: Sql
) -> tuple[Any, dict[str, Any]]:
    """Run ``action`` on ``rows``, and compute ``aggregates`` over them in the same pass."""
    observation = Observation()
    metric_exprs = (F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    result = action(rows.observe(observation, *metric_exprs))
    return result, observation.get


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that none waits on another's stragglers."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
