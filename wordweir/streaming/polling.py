"""Inbox polling by users while the alert service runs."""

from collections.abc import Collection
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import with_columns
from wordweir.functions.clock import time_bucket_index, time_bucket_start
from wordweir.functions.sql import Sql
from wordweir.operators.alerts import build_poll_responses
from wordweir.scaling.placement import gathered_if_needed
from wordweir.session import run_concurrently
from wordweir.sources.files import HadoopPath
from wordweir.sources.stored import BatchTable
from wordweir.sources.tables import stream_parquet
from wordweir.sources.user_store import UserTable
from wordweir.streaming.delivery import AlertDelivery
from wordweir.streaming.service import pack_tables, unpack_tables

_TRIGGER_INTERVAL = "100 milliseconds"
# Small files let all cores read a window in parallel, even if a single task wrote it.
_WINDOW_WRITE_OPTIONS = {
    "partitionBy": "window",
    "compression": "zstd",
    "maxRecordsPerFile": 20_000,
}


class PolledAlerts(AlertDelivery):
    """An alert service that also tracks its users and records their poll responses in ``polls``."""

    def __init__(self, spark: SparkSession, output: str, stop_words: Collection[str]):
        super().__init__(spark, output, stop_words)
        self.users = UserTable(spark, f"{output}/users", "user_id string")
        self.polls = BatchTable(
            spark,
            f"{output}/polls",
            "polled_at timestamp, user_id string, n_subscriptions bigint, n_stored bigint, "
            "page array<bigint>",
        )

    def process(
        self,
        batch_id: int,
        queries: DataFrame,
        documents: DataFrame,
        actions: DataFrame,
    ) -> None:
        run_concurrently(
            self.spark,
            partial(super().process, batch_id, queries, documents, actions),
            partial(self.users.add, actions, batch_id),
        )

    def poll(self, poll_no: int, polled_at: Sql = "current_timestamp()") -> None:
        """Record a response for every user from the stored tables. Idempotent per ``poll_no``."""
        responses = build_poll_responses(
            self.users.read(), self.subscriptions.active(), self.alerts()
        )
        self.polls.append(with_columns(responses, polled_at=polled_at), poll_no)


class WindowedReplay:
    """Replays recorded tables as streams, releasing one time window of rows on demand.

    ``time_columns`` names each table's event-time column. The rows are partitioned by window under
    ``folder`` once. A restart reuses those partitions, and released windows stay released.
    """

    def __init__(
        self,
        tables: list[DataFrame],
        time_columns: list[str],
        length: timedelta,
        folder: str,
    ):
        spark = tables[0].sparkSession
        packed = pack_tables(*tables)
        schema = packed.schema.toNullable().toDDL()
        event_time = (
            f"coalesce({', '.join(map('{}.{}'.format, packed.columns, time_columns))})"
        )
        windowed = gathered_if_needed(
            with_columns(packed, window=time_bucket_index(event_time, length)), "window"
        )
        staging_table = BatchTable(
            spark, folder, f"{schema}, window bigint", **_WINDOW_WRITE_OPTIONS
        )
        self._waiting = staging_table.append(windowed, 0).folder
        self._location = HadoopPath(spark, folder)
        self._location.make_child_folder("released")
        self.streams = unpack_tables(
            stream_parquet(spark, f"{folder}/released", schema)
        )

    def windows(self) -> list[int]:
        """Return the indexes of the non-empty windows, counted from the epoch, oldest first."""
        listings = (
            self._location.children(r"window=-?\d+", subdir)
            for subdir in (self._waiting, "released")
        )
        return sorted(
            int(name.partition("=")[2]) for names in listings for name in names
        )

    def release(self, window: int) -> None:
        if self._location.has_child(staged_path := f"{self._waiting}/window={window}"):
            self._location.rename_child(staged_path, f"released/window={window}")


def replay_with_polls(
    queries: DataFrame,
    documents: DataFrame,
    actions: DataFrame,
    stop_words: Collection[str],
    folder: str,
    interval: timedelta,
) -> DataFrame:
    """Run the alert service over recorded traffic and return the users' poll responses.

    The service receives one epoch-aligned ``interval`` at a time. After each non-empty interval,
    all users seen so far poll. Calling this again with the same ``folder`` resumes the replay.
    """
    time_columns = ["arrived_at", "arrived_at", "acted_at"]
    replay = WindowedReplay(
        [queries, documents, actions], time_columns, interval, f"{folder}/input"
    )
    service = PolledAlerts(queries.sparkSession, f"{folder}/output", stop_words)
    handle = service.start(
        *replay.streams, checkpoint=f"{folder}/checkpoint", interval=_TRIGGER_INTERVAL
    )
    try:
        for poll_no, window in list(enumerate(replay.windows()))[
            service.polls.next_batch_id() :
        ]:
            replay.release(window)
            handle.catch_up()
            service.poll(poll_no, time_bucket_start(f"{window + 1}L", interval))
    finally:
        handle.stop()
    return service.polls.read()
