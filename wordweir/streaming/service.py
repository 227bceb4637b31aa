"""Base classes for streaming services: micro-batches over several sources with one checkpoint.

The services never drop late data, so they use no watermark. They look up events in stored
tables, to which each micro-batch appends the rows derived from its input. Per-key aggregates are
kept in Spark's state store instead.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordweir.frames import empty_df
from wordweir.sources.files import HadoopPath
from wordweir.sources.stored import BatchTable

# Subdirectory of a service's checkpoint that holds its companion's checkpoint.
COMPANION = "companion"

# RocksDB keeps state on executor disks; with changelog checkpointing, only changes are uploaded.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = Lock()


class ServiceHandle:
    """A handle to the streaming queries of a started service."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def catch_up(self) -> None:
        """Block until all data currently available in the sources has been processed."""
        # Call twice, because the first call may return based on a stale source listing.
        for query in 2 * self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


class Service(ABC):
    """A streaming job that stores its tables under ``output``."""

    # An optional service that runs alongside this one and consumes its first source.
    companion: "Service | None" = None

    def __init__(self, spark: SparkSession, output: str | None):
        self.spark = spark
        self.output = output

    @abstractmethod
    def process(self, batch_id: int, *inputs: DataFrame) -> DataFrame | None:
        """Process one micro-batch from each source. Must be idempotent per ``batch_id``."""

    def start(
        self, *sources: DataFrame, checkpoint: str, interval: str | None = None
    ) -> ServiceHandle:
        """Start the service on ``sources``, given in the order that ``process`` expects.

        With a trigger ``interval`` such as ``"10 seconds"`` it runs until stopped; otherwise it
        processes the available data and terminates. Either way it resumes from ``checkpoint``.
        """
        is_resuming = HadoopPath(self.spark, checkpoint).has_child("metadata")
        if (
            self.output
            and not is_resuming
            and HadoopPath(self.spark, self.output).holds_files()
        ):
            raise ValueError(f"{self.output} was written under another checkpoint")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Cache the batch, or each use of one input would re-read all sources.
            batch.persist()
            try:
                self.process(batch_id, *unpack_tables(batch))
            finally:
                batch.unpersist()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            pack_tables(*sources)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        handle = ServiceHandle(
            [writer.start(outputMode="update", checkpointLocation=checkpoint)]
        )
        if self.companion:
            companion_options = {
                "checkpoint": f"{checkpoint}/{COMPANION}",
                "interval": interval,
            }
            try:
                handle.queries += self.companion.start(
                    sources[0], **companion_options
                ).queries
            except BaseException:
                handle.stop()
                raise
        return handle

    def run(
        self, *sources: DataFrame, checkpoint: str, interval: str | None = None
    ) -> Self:
        """Process all currently available data, at most one batch per ``interval``, then stop."""
        handle = self.start(*sources, checkpoint=checkpoint, interval=interval)
        try:
            if interval:
                handle.catch_up()
            else:
                handle.wait()
        finally:
            handle.stop()
        return self


class RunningTotals(Service):
    """A table with one row per key, upserted from one stream and kept in Spark's state store.

    A batch reads and writes only the keys it touches, regardless of table size. The state is part
    of the stream's checkpoint, so a reader that didn't start the service must pass ``checkpoint``.
    ``changes`` receives each batch's inserted and updated rows, for systems that mirror the table.
    """

    keys: str
    totals: str

    def __init__(self, spark: SparkSession, output: str, checkpoint: str | None = None):
        super().__init__(spark, output)
        self.changes = BatchTable(
            spark, f"{output}/changes", f"{self.keys}, {self.totals}"
        )
        self._checkpoint = checkpoint

    @abstractmethod
    def aggregate(self, source: DataFrame) -> DataFrame:
        """Group the stream by ``keys``. Each of ``totals`` must be a plain count, sum, min or max."""

    def process(self, batch_id: int, updated_rows: DataFrame) -> None:
        # State is only updated when the batch is evaluated, so force evaluation on retries too.
        updated_rows.write.save(format="noop", mode="append")
        self.changes.append(updated_rows, batch_id)

    def start(
        self, source: DataFrame, *, checkpoint: str, interval: str | None = None
    ) -> ServiceHandle:
        self._checkpoint = checkpoint
        with _apply_default_settings(source.sparkSession, _STATE_STORE_CONF):
            return super().start(
                self.aggregate(source), checkpoint=checkpoint, interval=interval
            )

    def read(self) -> DataFrame:
        """Return the table as of the latest committed batch. Safe while the service is running."""
        if self._checkpoint is None:
            raise ValueError("start the service first, or name its checkpoint")
        if not HadoopPath(self.spark, self._checkpoint).children(
            r"\d+", within="commits"
        ):
            return empty_df(self.spark, self.changes.schema)
        state = self.spark.read.load(self._checkpoint, "statestore").selectExpr(
            f"CAST(key AS struct<{self.keys}>)", f"CAST(value AS struct<{self.totals}>)"
        )
        return state.select("key.*", "value.*")


def pack_tables(*tables: DataFrame) -> DataFrame:
    """Union tables into one, with a struct column per table that is null in other tables' rows."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True),
        (table.selectExpr(f"struct(*) AS source{i}") for i, table in enumerate(tables)),
    )


def unpack_tables(packed: DataFrame) -> list[DataFrame]:
    """Split the output of ``pack_tables`` back into the original tables."""
    return [
        packed.filter(f"{name} IS NOT NULL").select(f"{name}.*")
        for name in packed.columns
    ]


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` unset in the session, for a stream to copy at startup."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
