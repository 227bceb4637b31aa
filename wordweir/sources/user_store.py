"""Persistent user state: history, subscriptions, query texts and alerts."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import aggregate_by, with_columns
from wordweir.functions.sql import Sql
from wordweir.operators.subscriptions import (
    ACTION_ORDER,
    EVENT_SCHEMA,
    get_latest_clears,
    build_subscription_periods,
)
from wordweir.scaling.joins import Measured, lookup_join, measure, semi_join
from wordweir.session import run_concurrently
from wordweir.sources.files import HadoopPath
from wordweir.sources.stored import BatchTable, PartitionedTable
from wordweir.sources.topics import Topic

USER_BUCKETS = "spark.wordweir.userBuckets"
# True for actions that precede the user's ``last_clear`` and are therefore deleted by it.
PRECEDES_CLEAR = f"{ACTION_ORDER} < last_clear"


class DeleteSpec(NamedTuple):
    """Rows to delete: those that satisfy ``condition`` when joined to ``requests`` by ``on``."""

    requests: Measured
    on: list[str]
    condition: Sql

    def mark(self, df: DataFrame) -> DataFrame:
        """Add an ``is_cleared`` column that flags the rows to delete."""
        joined = lookup_join(df, self.requests, self.on, "left")
        return joined.selectExpr(
            *df.columns, f"({self.condition}) IS TRUE AS is_cleared"
        )


class UserTable(PartitionedTable):
    """A table hash-bucketed by ``user_id``, so that deletes rewrite only the affected buckets.

    The bucket count is fixed at creation by the ``USER_BUCKETS`` setting (default: one per core).
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, **options):
        existing_buckets = HadoopPath(spark, path).children(r"user_bucket=\d+-of-\d+")
        configured_count = spark.conf.get(
            USER_BUCKETS, str(spark.sparkContext.defaultParallelism)
        )
        n_buckets = int(
            existing_buckets[0].rpartition("-")[2]
            if existing_buckets
            else configured_count
        )
        bucket_expr = f"pmod(xxhash64(user_id), {n_buckets}) || '-of-{n_buckets}'"
        partitions = {"user_bucket string": bucket_expr}
        super().__init__(spark, path, schema, partitions, ["user_id"], **options)

    def of_users(self, df: DataFrame) -> DataFrame:
        """Return the stored rows for the users that appear in ``df``."""
        if not self.existing(["."]):
            return self.read()
        bucket_expr = self._partitions["user_bucket"]
        users = measure(
            df.select("user_id").distinct(), buckets=f"collect_set({bucket_expr})"
        )
        return semi_join(
            self.read(map(self.folder_of, users.facts["buckets"])), users, ["user_id"]
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Deduplicate ``df`` and append the rows that are not already in the table."""
        if not self.finish(batch_id):
            incoming_df = df.select(self.schema.names)
            self.append(
                self.gathered(incoming_df.subtract(self.of_users(incoming_df))),
                batch_id,
            )

    def update(
        self, batch_id: int, delete_spec: DeleteSpec, inserts: DataFrame | None = None
    ) -> None:
        """Apply deletes and inserts in one batch, rewriting only the buckets with deleted rows.

        The rewrite avoids a shuffle unless the delete requests are too large to broadcast.
        """
        if self.finish(batch_id):
            return
        affected_buckets = []
        if delete_spec.requests.facts["n_rows"] and self.existing(["."]):
            candidates = self.read(self.folders_of(delete_spec.requests.rows))
            affected_buckets = self.folders_of(
                delete_spec.mark(candidates).filter("is_cleared")
            )
        df = self.read(affected_buckets)
        if affected_buckets:
            df = delete_spec.mark(df).filter("NOT is_cleared")
            if not delete_spec.requests.is_small:
                df = self.gathered(df)
        if inserts is not None:
            columns = self.schema.names
            df = df.select(columns).union(self.gathered(inserts).select(columns))
        self.append(df, batch_id, replacing=affected_buckets)


class UserStore:
    """User state tables, updated by idempotent batches with increasing IDs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.lookup = BatchTable(
            spark, f"{path}/lookup", "query_id string, query_text string"
        )
        self.subscriptions = UserTable(spark, f"{path}/subscriptions", EVENT_SCHEMA)
        self.history = UserTable(
            spark,
            f"{path}/history",
            f"{EVENT_SCHEMA}, query_text string, accepted boolean",
        )
        self.alerts = UserTable(
            spark,
            f"{path}/alerts",
            "user_id string, query_id string, msg_id bigint, alerted_at timestamp",
        )
        self._reports = BatchTable(
            spark,
            f"{path}/clears",
            "user_id string, n_clears bigint, last_cleared_at timestamp, n_history_removed bigint, "
            "n_subscriptions_removed bigint, n_alerts_removed bigint, n_alerts_kept bigint",
        )

    def submit(
        self, submissions: DataFrame, batch_id: int, topic: Topic | None = None
    ) -> None:
        """Record all submissions; publish the accepted ones and subscribe their users."""
        accepted = submissions.filter("accepted")
        if topic:
            messages = accepted.selectExpr(
                "action_id AS line_id",
                "'search-box' AS file_name",
                "action_id AS line_no",
                "acted_at AS arrived_at",
                "payload",
            )
            topic.publish(messages, f"{self.path}/{batch_id}")
        query_texts = accepted.select(self.lookup.schema.names).distinct()
        new_queries = query_texts.join(self.lookup.read(), "query_id", "anti")
        run_concurrently(
            self.spark,
            partial(self.lookup.append, new_queries, batch_id),
            partial(self.subscriptions.add, accepted, batch_id),
            partial(self.history.add, submissions, batch_id),
        )

    def clear(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Delete each user's rows that precede their latest clear request; return per-user counts.

        Deleted rows are also hidden from external readers of the table directories. Queries stay
        registered and in the lookup table, since other users may subscribe to them.
        """
        cutoffs = measure(get_latest_clears(requests))
        user_key = ["user_id"]
        delete_specs = {
            self.history: DeleteSpec(cutoffs, user_key, PRECEDES_CLEAR),
            self.subscriptions: DeleteSpec(cutoffs, user_key, PRECEDES_CLEAR),
            self.alerts: DeleteSpec(
                cutoffs, user_key, "alerted_at < last_clear.acted_at"
            ),
        }
        history, subscribe_events, alerts = (
            spec.mark(table.read(table.folders_of(cutoffs.rows)))
            for table, spec in delete_specs.items()
        )
        ended_subscriptions = build_subscription_periods(
            subscribe_events.filter("is_cleared")
            .select(*requests.columns, "query_id")
            .unionByName(requests, allowMissingColumns=True)
        )
        report = with_columns(cutoffs.rows, last_cleared_at="last_clear.acted_at")
        for counts in (
            aggregate_by(history, user_key, n_history_removed="count_if(is_cleared)"),
            aggregate_by(
                ended_subscriptions, user_key, n_subscriptions_removed="count(*)"
            ),
            aggregate_by(
                alerts,
                user_key,
                n_alerts_removed="count_if(is_cleared)",
                n_alerts_kept="count_if(NOT is_cleared)",
            ),
        ):
            report = report.join(counts, user_key, "left")
        # Write the report first, because it can't be recomputed once the rows are deleted.
        stored_report = self._reports.append_and_read(report.fillna(0), batch_id)
        updates = (
            partial(table.update, batch_id, spec)
            for table, spec in delete_specs.items()
        )
        run_concurrently(self.spark, *updates)
        return stored_report
