"""Route published matches to users and build highlights, inboxes and delivery reports.

Matches have ``query_id``, ``msg_id`` and ``arrived_at``. Subscription periods have ``query_id``,
``started_at`` and ``ended_at``, which is null while the subscription is active.
"""

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns
from wordweir.functions import markup
from wordweir.functions.clock import (
    HOUR,
    MILLISECOND,
    elapsed_units,
    time_bucket_index,
    slot_start,
)
from wordweir.scaling.joins import lookup_join, measure, narrowed
from wordweir.scaling.ordering import add_running_aggregates, top_k_per_group
from wordweir.session import materialize

# An inbox page covers positions 0 to 100 inclusive.
INBOX_SIZE = 101

IS_IN_PERIOD = (
    "started_at <= arrived_at AND (ended_at IS NULL OR arrived_at < ended_at)"
)

_SHORT_PERIOD_MAX_HOURS = 24
_LONG_PERIOD_BUCKET = -(1 << 62)


def join_active_periods(matches: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each match to its query's subscription periods that were active when it arrived.

    Short periods are bucketed by each hour they overlap, so past subscribers of a popular
    query are compared only with the matches from those hours.
    """
    start_hour = time_bucket_index("started_at", HOUR)
    end_hour = time_bucket_index("ended_at", HOUR)
    bucketed_periods = with_columns(
        periods,
        _hour=f"""explode(if({end_hour} - {start_hour} < {_SHORT_PERIOD_MAX_HOURS},
                             sequence({start_hour}, {end_hour}), array({_LONG_PERIOD_BUCKET})))""",
    )
    match_buckets = (
        f"array({time_bucket_index('arrived_at', HOUR)}, {_LONG_PERIOD_BUCKET})"
    )
    bucketed_matches = with_columns(matches, _hour=f"explode({match_buckets})")
    period_lookup = measure(bucketed_periods)
    join_keys = ["query_id", "_hour"]
    joined = lookup_join(
        narrowed(bucketed_matches, period_lookup, join_keys),
        period_lookup,
        join_keys,
        costly=True,
    )
    return joined.filter(IS_IN_PERIOD).drop("_hour")


def route_alerts(matches: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one alert per match and user who was subscribed at the time.

    ``alerted_at`` is the document's arrival time; ``is_cleared`` is true if the user has since
    cleared the subscription.
    """
    alerts = join_active_periods(matches, periods).withColumnRenamed(
        "arrived_at", "alerted_at"
    )
    return with_columns(alerts, is_cleared="ended_at IS NOT NULL")


def highlight(matches: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``html`` and ``n_marks`` to the matches whose ``query_text`` is in ``lookup``."""
    pattern = markup.highlight_pattern("query_text")
    patterns = measure(lookup.selectExpr("query_id", f"{pattern} AS _pattern"))
    prefiltered_matches = narrowed(matches, patterns, ["query_id"])
    return with_columns(
        lookup_join(prefiltered_matches, patterns, ["query_id"], costly=True),
        html=markup.highlight("text", "_pattern"),
        n_marks=markup.count_marks("text", "_pattern"),
    ).drop("_pattern")


def inbox_pages(alerts: DataFrame, size: int = INBOX_SIZE) -> DataFrame:
    """Return each user's latest alerts with a zero-based ``inbox_pos``."""
    page = top_k_per_group(
        alerts, ["user_id"], ["alerted_at DESC", "msg_id DESC", "query_id"], size
    )
    return with_columns(page, inbox_pos="rank_no - 1").drop("rank_no")


def build_poll_responses(
    users: DataFrame, subscriptions: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return each user's ``n_subscriptions``, ``n_stored`` alerts and ``page`` of latest message IDs."""
    user_key = ["user_id"]
    ordered_msg_ids = "sort_array(collect_list((inbox_pos, msg_id))).msg_id"
    # A page lists only documents, so the order of a document's queries doesn't affect the result.
    pages = inbox_pages(with_columns(alerts, query_id="''"))
    for user_aggregate in (
        aggregate_by(subscriptions, user_key, n_subscriptions="count(*)"),
        aggregate_by(alerts, user_key, n_stored="count(*)"),
        aggregate_by(pages, user_key, page=ordered_msg_ids),
    ):
        users = users.join(user_aggregate, user_key, "left")
    return with_columns(users.fillna(0), page="coalesce(page, array())")


def build_current_inboxes(
    matches: DataFrame, periods: DataFrame, size: int = INBOX_SIZE
) -> DataFrame:
    """Return ``inbox_pages`` for uncleared alerts without routing every match.

    An open period receives every match since its start, so only a query's latest ``size`` matches
    can appear on any page.
    """
    latest_matches = top_k_per_group(
        matches, ["query_id"], ["arrived_at DESC", "msg_id DESC"], size
    )
    return inbox_pages(
        route_alerts(latest_matches, periods.filter("ended_at IS NULL")), size
    )


def compute_document_fanout(
    documents: DataFrame, matches: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return each document's match, alert and user counts and earliest-registered matching query."""
    materialized_matches = materialize(matches)
    match_stats = aggregate_by(
        materialized_matches,
        ["msg_id"],
        n_matches="count(*)",
        first_query_id="min((registered_at, query_id)).query_id",
    )
    alert_stats = aggregate_by(
        route_alerts(materialized_matches, periods),
        ["msg_id"],
        n_alerts="count(*)",
        n_users="count(DISTINCT user_id)",
    )
    msg_ids = documents.select("msg_id")
    return (
        msg_ids.join(match_stats, "msg_id", "left")
        .join(alert_stats, "msg_id", "left")
        .fillna(0)
    )


def find_orphan_channels(matches: DataFrame, periods: DataFrame) -> DataFrame:
    """Return queries that matched while they had no subscribers, with dropped and delivered counts.

    Uses a running count of open periods over each query's timeline, which avoids the fan-out of
    joining matches to subscribers.
    """
    subscription_deltas = periods.selectExpr(
        "query_id",
        "stack(2, started_at, 1, ended_at, -1) AS (moment, change)",
        "0 AS n",
    )
    timeline = aggregate_by(
        subscription_deltas.dropna().union(
            matches.selectExpr("query_id", "arrived_at", "0", "1")
        ),
        ["query_id", "moment"],
        change="sum(change)",
        n="sum(n)",
        has_period="bool_or(change <> 0)",
    )
    running_counts = add_running_aggregates(
        timeline, ["query_id"], ["moment"], n_open=("sum", "change")
    )
    return aggregate_by(
        with_columns(running_counts, dropped="if(n_open + change = 0, n, 0)"),
        ["query_id"],
        n_dropped="sum(dropped)",
        n_delivered="sum(n - dropped)",
        last_dropped_at="max(if(dropped > 0, moment, NULL))",
        ever_subscribed="bool_or(has_period)",
    ).filter("n_dropped > 0")


def build_hourly_digest(alerts: DataFrame) -> DataFrame:
    """Count alerts, distinct documents and queries per user and UTC hour, and find the top query."""
    group_keys = ["user_id", "hour_start"]
    query_and_document_counts = (
        with_columns(alerts, hour_start=slot_start("alerted_at", HOUR))
        .groupingSets(
            [[*group_keys, "query_id"], [*group_keys, "msg_id"]],
            *group_keys,
            "query_id",
            "msg_id",
        )
        .count()
    )
    return aggregate_by(
        query_and_document_counts,
        group_keys,
        n_alerts="sum(count) FILTER (WHERE query_id IS NOT NULL)",
        n_documents="count(msg_id)",
        n_queries="count(query_id)",
        top_query_id="min_by(query_id, (-count, query_id)) FILTER (WHERE query_id IS NOT NULL)",
    )


def compute_time_to_first_alert(matches: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each period's alert count, time to first alert and outcome.

    The alert count is the number of matches since the period's start minus the number since its
    end. Both are running counts over the query's timeline in reverse order, so individual alerts
    are never generated.
    """
    signed_periods = with_columns(periods, sign="explode(array(1, -1))")
    boundaries = with_columns(
        signed_periods, moment="if(sign = 1, started_at, ended_at)"
    )
    match_counts = aggregate_by(
        matches, ["query_id", "arrived_at AS moment"], n="count(*)"
    )
    running_counts = add_running_aggregates(
        boundaries.filter("moment IS NOT NULL").unionByName(
            match_counts, allowMissingColumns=True
        ),
        ["query_id"],
        ["moment DESC", "sign IS NOT NULL", "action_id"],
        n_from_here=("sum", "n"),
        next_match_at=("min", "if(n > 0, moment, NULL)"),
    )
    period_stats = aggregate_by(
        running_counts.filter("sign IS NOT NULL"),
        ["action_id", "user_id", "started_at", "ended_at"],
        n_alerts="sum(sign * n_from_here)",
        first_at="min(next_match_at)",
    )
    return period_stats.selectExpr(
        "action_id",
        "user_id",
        "n_alerts",
        f"if(n_alerts > 0, {elapsed_units('started_at', 'first_at', MILLISECOND)}, NULL) AS wait_ms",
        """CASE WHEN n_alerts > 0 THEN 'alerted'
                WHEN ended_at IS NOT NULL THEN 'gave_up'
                ELSE 'waiting' END AS outcome""",
    )
