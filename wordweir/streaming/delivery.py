"""Streaming delivery of matches: to subscribed users, to a listener, or to a handler."""

from collections.abc import Callable, Collection, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import with_columns
from wordweir.operators import subscriptions
from wordweir.operators.alerts import highlight, inbox_pages, join_active_periods
from wordweir.scaling.joins import measure, semi_join
from wordweir.scaling.placement import gathered_if_needed
from wordweir.session import run_concurrently, materialize
from wordweir.sources.event_log import EventLog
from wordweir.sources.stored import REPEATED_TEXT_WRITE_OPTIONS, Batch, BatchTable
from wordweir.sources.user_store import PRECEDES_CLEAR, DeleteSpec, UserTable
from wordweir.streaming.archive import from_starts_on
from wordweir.streaming.followers import Followers, deliveries
from wordweir.streaming.search import AllTermsSearch
from wordweir.streaming.service import Service

_SUBSCRIPTION_KEY = ["user_id", "query_id"]
_ALERTS_PER_FILE = 20_000


class SubscriptionTracker(Service):
    """Tracks query subscriptions from user actions, which may arrive out of order.

    ``events`` holds each user's latest clear event and the subscribe events after it.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.events = UserTable(spark, f"{output}/events", subscriptions.EVENT_SCHEMA)
        schema = "user_id string, query_id string, started_at timestamp, previous_start timestamp"
        self._moves = BatchTable(spark, f"{output}/moves", schema)

    def process(self, batch_id: int, actions: DataFrame) -> DataFrame:
        """Apply actions and return the subscriptions whose start changed (null means inactive)."""
        if not self.events.finish(batch_id):
            new_events = materialize(subscriptions.build_subscription_events(actions))
            previous_events = self.events.of_users(new_events)
            current_events = subscriptions.compact_events(
                previous_events.unionByName(new_events)
            )
            before, after = map(
                subscriptions.active_subscriptions, (previous_events, current_events)
            )
            before = before.withColumnRenamed("started_at", "previous_start")
            joined = after.join(before, _SUBSCRIPTION_KEY, "full")
            # Write the changes first: they can't be recomputed once the events are updated.
            self._moves.append(
                joined.filter("NOT started_at <=> previous_start"), batch_id
            )
            clears = measure(
                subscriptions.get_latest_clears(new_events.filter("query_id IS NULL"))
            )
            delete_spec = DeleteSpec(clears, ["user_id"], PRECEDES_CLEAR)
            self.events.update(
                batch_id, delete_spec, current_events.subtract(previous_events)
            )
        return self._moves.read_batches([Batch(batch_id)])

    def active(self) -> DataFrame:
        """Return the active subscriptions: ``user_id, query_id, started_at``."""
        return subscriptions.active_subscriptions(self.events.read())


class ChannelRegistry(Followers):
    """Stores the text of every user-submitted query, effective from its first submission."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "query_id string, query_text string", order="query_id"
        )

    def open(self, actions: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the active periods added by accepted submissions."""
        accepted = subscriptions.parse_submissions(actions).filter("accepted")
        starts = measure(
            accepted.selectExpr("query_id", "query_text", "acted_at AS started_at")
        )
        return self.add(starts.rows, starts, batch_id)

    def of(self, matches: DataFrame) -> DataFrame:
        """Return the active periods of the channels that appear in ``matches``."""
        return _filter_by_matched_channels(matches, self.read())


class AlertTable(UserTable):
    """Stores highlighted alerts, which repeat a match's text for each subscriber.

    A large batch is written by the tasks that produced it, so the copies aren't shuffled and each
    file stores a text once. Small files limit how much a task sorts when a clear rewrites them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_id string, query_id string, msg_id bigint, alerted_at timestamp, html string"
        super().__init__(
            spark,
            path,
            schema,
            maxRecordsPerFile=_ALERTS_PER_FILE,
            **REPEATED_TEXT_WRITE_OPTIONS,
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        with_partition_columns = with_columns(
            df.select(self.schema.names), **self._partitions
        )
        return gathered_if_needed(with_partition_columns, *self._partitions)


class AlertDelivery(Service):
    """End-to-end alerting. Consumes the query topic, the document topic and user actions.

    Each batch uses only the subscriptions and query texts of its matched channels. A batch that
    contains a clear also deletes the cleared alerts from the ``alerts`` table, for all readers,
    by rewriting the affected user buckets.
    """

    def __init__(self, spark: SparkSession, output: str, stop_words: Collection[str]):
        super().__init__(spark, output)
        self.search = AllTermsSearch(spark, f"{output}/search", stop_words)
        self.companion = self.search.registrar
        self.subscriptions = SubscriptionTracker(spark, f"{output}/subscriptions")
        self._channels = ChannelRegistry(spark, f"{output}/lookup")
        self._alerts = AlertTable(spark, f"{output}/alerts")

    def process(
        self,
        batch_id: int,
        queries: DataFrame,
        documents: DataFrame,
        actions: DataFrame,
    ) -> None:
        matches, start_changes, _ = run_concurrently(
            self.spark,
            partial(self.search.process, batch_id, queries, documents),
            partial(self.subscriptions.process, batch_id, actions),
            partial(self._channels.open, actions, batch_id),
        )
        new_periods = start_changes.withColumnRenamed(
            "previous_start", "ended_at"
        ).filter("started_at < ended_at OR ended_at IS NULL")
        backfill = partial(_get_missed_matches, self.search.matches, batch_id)
        # A clear ends a subscription, or advances its start to the next subscribe event.
        new_alerts, cleared = run_concurrently(
            self.spark,
            partial(
                deliveries,
                self._deliver,
                matches,
                self._subscribers,
                new_periods,
                backfill,
            ),
            partial(
                measure,
                start_changes.filter(
                    "started_at IS NULL OR started_at > previous_start"
                ),
            ),
        )
        is_cleared = (
            "previous_start IS NOT NULL AND (alerted_at >= started_at) IS NOT TRUE"
        )
        self._alerts.update(
            batch_id, DeleteSpec(cleared, _SUBSCRIPTION_KEY, is_cleared), new_alerts
        )

    def alerts(self) -> DataFrame:
        """Return the stored alerts, i.e. those that users haven't cleared."""
        return self._alerts.read()

    def inboxes(self, users: DataFrame | None = None) -> DataFrame:
        """Return each user's latest alerts. Safe to call while the service is running.

        Given ``users`` with a ``user_id`` column, read only their buckets and build only their pages.
        """
        read_user_alerts = (
            None if users is None else partial(self._alerts.of_users, users)
        )
        return self._alerts.read_between_batches(inbox_pages, read_user_alerts)

    def _subscribers(self, matches: DataFrame) -> DataFrame:
        subscribe_events = _filter_by_matched_channels(
            matches, self.subscriptions.events.read()
        )
        active = subscriptions.active_subscriptions(subscribe_events)
        return with_columns(active, ended_at="timestamp(NULL)")

    def _deliver(self, published: DataFrame, periods: DataFrame) -> DataFrame:
        published = materialize(published)
        lookup = self._channels.of(published).filter("ended_at IS NULL")
        highlighted = highlight(
            published.withColumnRenamed("channel", "query_id"), lookup
        )
        alerts = join_active_periods(
            highlighted.drop("doc_id", "text", "n_marks"), periods
        )
        return alerts.withColumnRenamed("arrived_at", "alerted_at")


class SubscriberFeed(Service):
    """A listener that subscribes permanently to each query's channel on its first submission.

    Consumes the query topic, the document topic and user actions. Channels are added while the
    stream runs, and each match on them is written to ``feed`` once.
    """

    def __init__(self, spark: SparkSession, output: str, stop_words: Collection[str]):
        super().__init__(spark, output)
        self.search = AllTermsSearch(spark, f"{output}/search", stop_words)
        self.companion = self.search.registrar
        self._joined = ChannelRegistry(spark, f"{output}/channels")
        schema = "channel string, msg_id bigint, text string, received_at timestamp"
        self.feed = BatchTable(
            spark, f"{output}/feed", schema, **REPEATED_TEXT_WRITE_OPTIONS
        )

    def process(
        self,
        batch_id: int,
        queries: DataFrame,
        documents: DataFrame,
        actions: DataFrame,
    ) -> DataFrame:
        """Search, subscribe to new channels and return the matches delivered in this batch."""
        matches, new_periods = run_concurrently(
            self.spark,
            partial(self.search.process, batch_id, queries, documents),
            partial(self._joined.open, actions, batch_id),
        )

        def deliver(published: DataFrame, periods: DataFrame) -> DataFrame:
            messages = with_columns(
                published, query_id="channel", received_at="arrived_at"
            )
            return join_active_periods(
                messages, periods.select("query_id", "started_at", "ended_at")
            )

        backfill = partial(_get_missed_matches, self.search.matches, batch_id)
        received = deliveries(deliver, matches, self._joined.of, new_periods, backfill)
        return self.feed.append_and_read(received, batch_id)


class CallbackFeed(SubscriberFeed):
    """Calls ``handler(channel, text)`` on the executors for every match of the subscriber feed.

    ``receipts`` gets one row per match, with the handler's return value or the error it raised;
    a failed call doesn't block the others. A batch with receipts is never handled again, but an
    interrupted batch is retried, so side effects have at-least-once semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: Collection[str],
        handler: Callable[[str, str], object],
    ):
        super().__init__(spark, output, stop_words)
        schema = "channel string, msg_id bigint, result string, error string"
        self.receipts = BatchTable(
            spark, f"{output}/receipts", schema, compression="zstd"
        )
        self._handler = handler

    def process(
        self,
        batch_id: int,
        queries: DataFrame,
        documents: DataFrame,
        actions: DataFrame,
    ) -> DataFrame:
        handler = self._handler

        def call_handler(channel: str, text: str) -> tuple[str | None, str | None]:
            try:
                result = handler(channel, text)
            except Exception as error:
                return None, repr(error)
            return None if result is None else str(result), None

        def handle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                outcomes = list(
                    map(
                        call_handler,
                        batch["channel"].to_pylist(),
                        batch["text"].to_pylist(),
                    )
                )
                yield (
                    batch.select(["channel", "msg_id"])
                    .append_column(
                        "result", pa.array([r for r, _ in outcomes], pa.string())
                    )
                    .append_column(
                        "error", pa.array([e for _, e in outcomes], pa.string())
                    )
                )

        received = super().process(batch_id, queries, documents, actions)
        receipts = received.drop("received_at").mapInArrow(
            handle_batches, self.receipts.schema
        )
        self.receipts.append(receipts, batch_id)
        return received


def _filter_by_matched_channels(matches: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows whose ``query_id`` is a channel in ``matches``, filtering during the scan."""
    channels = measure(matches.selectExpr("channel AS query_id").distinct())
    return semi_join(df, channels, ["query_id"])


def _get_missed_matches(
    log: EventLog, batch_id: int, stretches: DataFrame
) -> DataFrame | None:
    """Return earlier batches' matches on the channels in ``stretches``, from ``started_at`` on."""
    starts = stretches.selectExpr("query_id AS channel", "started_at")
    return from_starts_on(log, starts, "channel", batch_id)
