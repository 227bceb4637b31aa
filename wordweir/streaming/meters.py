"""Per-worker throughput metrics in ten-second windows, updated after every batch."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import aggregate_by, with_columns
from wordweir.functions.clock import timestamp_literal
from wordweir.functions.sql import Sql, quote
from wordweir.operators.throughput import format_samples, window_number, explode_windows
from wordweir.session import materialize
from wordweir.sources.event_log import EventLog, hour_of
from wordweir.sources.stored import PartitionedTable
from wordweir.sources.topics import Topic
from wordweir.streaming.search import AllTermsSearch
from wordweir.streaming.service import Service

_WORKER_BUCKETS = 8


class ThroughputReadings:
    """Stores a reading for every window from each worker's first to its last, including idle ones.

    The table has one row per worker and window. It is partitioned by hour, and also by engine if
    ``by_engine`` is set. A batch rewrites only the partitions in which it upserts a reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        counts: list[str],
        by_engine: bool = False,
    ):
        engine_partition = {"engine string": "engine"} if by_engine else {}
        worker_ddl = ", ".join([*engine_partition, "worker_id bigint"])
        self._worker = [*engine_partition.values(), "worker_id"]
        self._counts = counts
        counts_ddl = ", ".join(f"{column} bigint" for column in counts)
        self._table = PartitionedTable(
            spark,
            f"{output}/readings",
            f"{worker_ddl}, window_no bigint, window_start timestamp, {counts_ddl}, sample_text string",
            {**engine_partition, "hour bigint": hour_of("window_start")},
        )
        self.spans = PartitionedTable(
            spark,
            f"{output}/spans",
            f"{worker_ddl}, first bigint, last bigint",
            {"worker_bucket bigint": f"pmod(xxhash64(worker_id), {_WORKER_BUCKETS})"},
        )

    def add(self, counts_df: DataFrame, batch_id: int) -> None:
        """Merge rows with a worker, ``window_no`` and counts into the readings. Null counts as 0."""
        batch_totals = materialize(self._summed(counts_df))
        batch_spans = batch_totals.selectExpr(
            *self._worker, "window_no AS first", "window_no AS last"
        )
        previous_spans = with_columns(
            self.spans.read(), old_first="first", old_last="last"
        )
        all_spans = previous_spans.unionByName(batch_spans, allowMissingColumns=True)
        merged_spans = self._widest(
            all_spans, old_first="min(old_first)", old_last="max(old_last)"
        )
        new_ranges = merged_spans.selectExpr(
            *self._worker,
            "stack(2, first, coalesce(old_first - 1, last), old_last + 1, last) AS (first, last)",
        )
        changes = batch_totals.unionByName(
            explode_windows(new_ranges), allowMissingColumns=True
        )
        # Merge the readings first, because idle windows are derived from the previous spans.
        self._table.merge(changes, batch_id, self._summed)
        self.spans.merge(batch_spans, batch_id, self._widest)

    def read(
        self,
        engine: str | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Return the stored readings. The result is valid only until a batch modifies them.

        Optionally filter by ``engine`` and by window start, from ``since`` (inclusive) to
        ``until`` (exclusive). Partitions for other engines and hours are pruned.
        """
        return _format_readings(self._scan(engine, since, until))

    def read_now(
        self,
        engine: str | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Like ``read``, as of the latest completed batch. Safe while the service is running."""
        return self._table.read_between_batches(
            _format_readings, partial(self._scan, engine, since, until)
        )

    def _scan(
        self, engine: str | None, since: datetime | None, until: datetime | None
    ) -> DataFrame:
        conditions = []
        if engine is not None:
            if "engine" not in self._worker:
                raise ValueError("these readings aren't kept by engine")
            conditions.append(f"coalesce(engine, '') = {quote(engine)}")
        if since:
            conditions.append(f"window_start >= {timestamp_literal(since)}")
            conditions.append(f"hour >= {hour_of(timestamp_literal(since))}")
        if until:
            conditions.append(f"window_start < {timestamp_literal(until)}")
            conditions.append(
                f"hour <= {hour_of(timestamp_literal(until - until.resolution))}"
            )
        return self._table.read(where=" AND ".join(conditions))

    def _summed(self, df: DataFrame) -> DataFrame:
        aggregations = {
            column: f"coalesce(sum({column}), 0)" for column in self._counts
        }
        return format_samples(
            aggregate_by(_named(df), [*self._worker, "window_no"], **aggregations)
        )

    def _widest(self, spans: DataFrame, **extra_aggs: Sql) -> DataFrame:
        return aggregate_by(
            spans, self._worker, first="min(first)", last="max(last)", **extra_aggs
        )


class ThroughputRecorder(Service):
    """Maintains throughput ``readings`` from worker log entries, partitioned by engine."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "entry_id bigint, engine string, worker_id bigint, handled_at timestamp"
        )
        self._entries = EventLog(
            spark, f"{output}/entries", schema, "handled_at", ["entry_id"]
        )
        self.readings = ThroughputReadings(spark, output, ["n_handled"], by_engine=True)

    def process(self, batch_id: int, worker_log: DataFrame) -> None:
        new_entries = self._entries.unseen(
            worker_log.select(self._entries.schema.names), "entry_id"
        )
        stored = self._entries.append_and_read(new_entries.rows, batch_id)
        counts_df = with_columns(
            stored, window_no=window_number("handled_at"), n_handled="1"
        )
        self.readings.add(counts_df, batch_id)


class MeteredSearch(AllTermsSearch):
    """The main search service, with per-worker ``readings`` of handled and published records.

    Each partition of the document topic counts as a worker. It handles its own records and, since
    any query may match them, every record of the query topic.
    """

    published_columns = f"{AllTermsSearch.published_columns}, partition_no int"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: Collection[str],
        forward_to: Topic | None = None,
    ):
        super().__init__(spark, output, stop_words, forward_to)
        self.readings = ThroughputReadings(spark, output, ["n_handled", "n_published"])

    def process(
        self, batch_id: int, queries: DataFrame, documents: DataFrame
    ) -> DataFrame:
        published = super().process(batch_id, queries, documents)
        window_expr = f"{window_number('arrived_at')} AS window_no"
        worker_expr = "bigint(partition_no) AS worker_id"
        handled = self.archive.read_batch(batch_id).selectExpr(
            worker_expr, window_expr, "1 AS n_handled"
        )

        # Safe to collect: one row per topic partition.
        stored_spans = self.readings.spans.read().collect()
        batch_spans = aggregate_by(
            handled, ["worker_id"], first="min(window_no)", last="max(window_no)"
        )
        spans = stored_spans + batch_spans.collect()
        workers = {span.worker_id for span in spans}

        def count_for_workers(records: DataFrame, worker_ids: set[int]) -> DataFrame:
            counts = aggregate_by(records, [window_expr], n_handled="count(*)")
            return with_columns(counts, worker_id=_build_explode_sql(worker_ids))

        parts = [
            published.selectExpr(worker_expr, window_expr, "1 AS n_published"),
            count_for_workers(self.query_log.read_batch(batch_id), workers),
        ]
        if new_workers := workers - {span.worker_id for span in stored_spans}:
            parts.append(
                count_for_workers(self.query_log.read(before=batch_id), new_workers)
            )
        if spans:
            # Pad the readings so that all workers cover the same time range.
            bounds = {
                min(span.first for span in spans),
                max(span.last for span in spans),
            }
            boundary_windows = self.spark.range(1).selectExpr(
                f"{_build_explode_sql(bounds)} AS window_no"
            )
            parts.append(
                with_columns(boundary_windows, worker_id=_build_explode_sql(workers))
            )
        for part in parts:
            handled = handled.unionByName(part, allowMissingColumns=True)
        self.readings.add(handled, batch_id)
        return published


def _build_explode_sql(numbers: set[int]) -> str:
    return (
        f"explode(CAST(array({', '.join(map(str, sorted(numbers)))}) AS array<bigint>))"
    )


def _format_readings(readings: DataFrame) -> DataFrame:
    return _named(readings).drop("window_no")


def _named(readings: DataFrame) -> DataFrame:
    """Restore empty engine names, since an empty partition value is read back as null."""
    return readings.fillna("")
