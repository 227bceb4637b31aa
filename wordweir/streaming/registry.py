"""The query registry, kept up to date from the query topic."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from wordweir.frames import aggregate_by
from wordweir.operators.queries import parse_queries
from wordweir.operators.records import line_to_payload
from wordweir.scaling.joins import lookup_join, measure
from wordweir.session import materialize
from wordweir.sources.stored import BatchTable
from wordweir.streaming.service import RunningTotals

QUARANTINE_SCHEMA = "msg_id bigint, arrived_at timestamp, payload string, status string"


class QueryRegistrar(RunningTotals):
    """Maintains one row per valid query, keyed by content-based ``query_id`` and never deleted."""

    keys = "query_id string, terms array<string>, min_match int"
    totals = "registered_at timestamp, last_seen_at timestamp, n_registrations bigint"

    def aggregate(self, queries: DataFrame) -> DataFrame:
        records = queries.select("msg_id", "arrived_at", "payload").dropDuplicates(
            ["msg_id"]
        )
        return aggregate_by(
            parse_queries(records).filter("status = 'ok'"),
            ["query_id", "terms", "min_match"],
            registered_at="min(arrived_at)",
            last_seen_at="max(arrived_at)",
            n_registrations="count(*)",
        )
