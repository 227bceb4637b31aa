"""Derive query submissions, subscriptions and search history from user actions."""

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_expensive_columns
from wordweir.functions import payloads
from wordweir.scaling.joins import lookup_join, measure
from wordweir.scaling.ordering import add_running_aggregates
from wordweir.session import materialize

# An event is either an accepted subscribe or, if ``query_id`` is null, a clear.
EVENT_SCHEMA = "action_id bigint, user_id string, acted_at timestamp, query_id string"
# A user's actions are ordered by time, then by id.
ACTION_ORDER = "struct(acted_at, action_id)"


def parse_submissions(actions: DataFrame) -> DataFrame:
    """Convert each submitted search into a query message with a content-based id.

    The text is lowercased and split on single spaces, keeping empty terms. All terms are
    required. ``accepted`` indicates whether the message was published to the topic.
    """
    action_columns = ["action_id", "user_id", "acted_at"]
    searches = (
        actions.filter("action_kind = 'subscribe' AND input_text IS NOT NULL")
        .selectExpr(
            *action_columns,
            "lower(input_text) AS query_text",
            "published IS TRUE AS accepted",
        )
        .distinct()
        .selectExpr("*", "split(query_text, ' ') AS terms")
    )
    return with_expensive_columns(
        searches, payload=payloads.build_query_payload("terms")
    ).selectExpr(
        *action_columns,
        "query_text",
        "size(terms) AS min_match",
        "payload",
        f"{payloads.message_id('payload')} AS query_id",
        "accepted",
    )


def get_clear_requests(actions: DataFrame) -> DataFrame:
    """Return the deduplicated clear requests as ``action_id, user_id, acted_at``."""
    clear_requests = actions.filter("action_kind = 'clear'")
    return clear_requests.select("action_id", "user_id", "acted_at").distinct()


def build_subscription_events(
    actions: DataFrame, submissions: DataFrame | None = None
) -> DataFrame:
    """Return the actions that change subscriptions, in ``EVENT_SCHEMA``.

    Pass ``submissions`` to reuse an existing result of ``parse_submissions``.
    """
    accepted = (
        parse_submissions(actions) if submissions is None else submissions
    ).filter("accepted")
    subscribe_events = accepted.select("action_id", "user_id", "acted_at", "query_id")
    return subscribe_events.unionByName(
        get_clear_requests(actions), allowMissingColumns=True
    )


def build_query_lookup(submissions: DataFrame) -> DataFrame:
    """Return each accepted query's text, first submission time and distinct user count."""
    return aggregate_by(
        submissions.filter("accepted"),
        ["query_id", "query_text"],
        first_submitted_at="min(acted_at)",
        n_users="count(DISTINCT user_id)",
    )


def get_latest_clears(clear_requests: DataFrame) -> DataFrame:
    """Return ``last_clear`` (comparable with ``ACTION_ORDER``) and ``n_clears`` per user who cleared."""
    return aggregate_by(
        clear_requests,
        ["user_id"],
        last_clear=f"max({ACTION_ORDER})",
        n_clears="count(*)",
    )


def filter_since_last_clear(actions: DataFrame, clear_requests: DataFrame) -> DataFrame:
    """Keep the actions at or after each user's last clear, or all if the user never cleared."""
    cutoffs = measure(get_latest_clears(clear_requests).drop("n_clears"))
    joined = lookup_join(actions, cutoffs, ["user_id"], "left", costly=True)
    return joined.filter(f"({ACTION_ORDER} < last_clear) IS NOT TRUE").select(
        *actions.columns
    )


def build_subscription_periods(events: DataFrame) -> DataFrame:
    """Build subscription periods per user and query, from a subscribe to the next clear, if any.

    Repeated subscribes to a query before the same clear merge into one period that starts at the
    earliest of them.
    """
    with_next_clear = add_running_aggregates(
        events,
        ["user_id"],
        ["acted_at DESC", "action_id DESC"],
        next_clear=("min", f"if(query_id IS NULL, {ACTION_ORDER}, NULL)"),
    )
    periods = aggregate_by(
        with_next_clear.filter("query_id IS NOT NULL"),
        ["user_id", "query_id", "next_clear"],
        opening=f"min({ACTION_ORDER})",
    )
    return periods.selectExpr(
        "opening.action_id",
        "user_id",
        "query_id",
        "opening.acted_at AS started_at",
        "next_clear.acted_at AS ended_at",
    )


def compact_events(events: DataFrame) -> DataFrame:
    """Compact the event log to each user's last clear and the subscribes after it.

    Repeated subscribes are retained because a late-arriving clear may fall between them.
    """
    distinct_events = materialize(events.distinct())
    return filter_since_last_clear(
        distinct_events, distinct_events.filter("query_id IS NULL")
    )


def active_subscriptions(standing: DataFrame) -> DataFrame:
    """Return active subscriptions as ``user_id, query_id, started_at`` from ``compact_events`` output."""
    subscribe_events = standing.filter("query_id IS NOT NULL")
    return aggregate_by(
        subscribe_events, ["user_id", "query_id"], started_at="min(acted_at)"
    )


def with_subscriber_counts(subscriptions: DataFrame) -> DataFrame:
    """Add ``n_subscribers``, the number of rows with the same ``query_id``."""
    measured = measure(subscriptions)
    counts = aggregate_by(measured.rows, ["query_id"], n_subscribers="count(*)")
    return lookup_join(measured.rows, measured.derive(counts), ["query_id"])


def build_query_history(actions: DataFrame) -> DataFrame:
    """Return each user's searches since their last clear.

    ``entry_no`` numbers all searches from 1, oldest first. Accepted searches also have a
    ``query_id`` and an ``id_pos``, which numbers them from 0, newest first.
    """
    submissions = parse_submissions(actions).drop("payload", "min_match")
    entries = measure(filter_since_last_clear(submissions, get_clear_requests(actions)))
    totals = aggregate_by(entries.rows, ["user_id"], n_accepted="count_if(accepted)")
    with_running_counts = add_running_aggregates(
        entries.rows,
        ["user_id"],
        ["acted_at", "action_id"],
        n_before=("sum", "1"),
        n_accepted_before=("sum", "int(accepted)"),
    )
    return lookup_join(
        with_running_counts, entries.derive(totals), ["user_id"], costly=True
    ).selectExpr(
        "user_id",
        "int(n_before + 1) AS entry_no",
        "query_text",
        "if(accepted, query_id, NULL) AS query_id",
        "if(accepted, int(n_accepted - n_accepted_before - 1), NULL) AS id_pos",
    )
