"""Jobs for user queries, subscriptions and the delivery of matches as alerts."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wordweir.operators import alerts, subscriptions
from wordweir.operators.matching import IS_LIVE, FormIndex, match_all_terms
from wordweir.operators.presearch import materialize_documents
from wordweir.plans.inputs import JobInputs
from wordweir.scaling.joins import lookup_join, measure
from wordweir.session import run_concurrently, materialize
from wordweir.sources.topics import FolderTopic
from wordweir.sources.user_store import UserStore
from wordweir.streaming import delivery, polling

POLL_INTERVAL = timedelta(hours=6)


def submit_user_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert user searches into query messages, publish them and subscribe the users."""
    inputs = JobInputs(spark, data_dir)
    submissions = materialize(_load_submissions(inputs))
    topic = FolderTopic(spark, f"{inputs.output}/queries")
    UserStore(spark, f"{inputs.output}/users").submit(submissions, 0, topic)
    return submissions


def query_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each channel to its query text and flag whether the query is in the registry."""
    inputs = JobInputs(spark, data_dir)
    registered = inputs.registry().selectExpr("query_id", "true AS is_registered")
    return (
        _load_query_lookup(inputs)
        .join(registered, "query_id", "left")
        .fillna({"is_registered": False})
    )


def query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's searches since their last clear, numbered in submission order."""
    return subscriptions.build_query_history(
        JobInputs(spark, data_dir).read("user_actions")
    )


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each user was subscribed to each query."""
    return _load_subscription_periods(JobInputs(spark, data_dir))


def stream_active_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user actions and return each channel's subscribers at the end of the stream."""
    inputs = JobInputs(spark, data_dir)
    tracker = delivery.SubscriptionTracker(spark, inputs.output)
    tracker.run(inputs.stream("user_actions"), checkpoint=inputs.checkpoint)
    return subscriptions.with_subscriber_counts(tracker.active()).selectExpr(
        "user_id", "query_id", "started_at AS since", "n_subscribers"
    )


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each published match to the users who were subscribed at that time."""
    routed_alerts = _alerts(JobInputs(spark, data_dir))
    return routed_alerts.select(
        "user_id", "query_id", "msg_id", "alerted_at", "is_cleared"
    )


def highlight_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highlight the user's query terms in the text of each published match."""
    highlighted = alerts.highlight(
        *_load_subscribed_matches(JobInputs(spark, data_dir), _load_query_texts, "text")
    )
    return highlighted.select("query_id", "msg_id", "html", "n_marks")


def fetch_inboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's inbox page: the latest highlighted alerts since their last clear."""
    inputs = JobInputs(spark, data_dir)
    actions = inputs.read("user_actions")

    def load_submissions_and_periods() -> tuple[DataFrame, DataFrame]:
        submissions = materialize(_load_submissions(inputs).drop("payload"))
        events = subscriptions.build_subscription_events(actions, submissions)
        return submissions, materialize(
            subscriptions.build_subscription_periods(events)
        )

    (submissions, periods), registry, documents = run_concurrently(
        spark,
        load_submissions_and_periods,
        lambda: materialize(inputs.registry("registered_at")),
        lambda: materialize_documents(inputs.tokenized("arrived_at", "text")),
    )
    periods = periods.filter("ended_at IS NULL")
    matches = _find_live_matches(inputs, documents, registry, periods, ["arrived_at"])
    inboxes = measure(alerts.build_current_inboxes(matches, periods))
    inboxes_with_text = lookup_join(
        documents.select("msg_id", "text"), inboxes, ["msg_id"]
    )
    return alerts.highlight(
        inboxes_with_text, subscriptions.build_query_lookup(submissions)
    ).select("user_id", "inbox_pos", "query_id", "msg_id", "alerted_at", "html")


def clear_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store user submissions and alerts, apply the clear requests and report what was deleted."""
    inputs = JobInputs(spark, data_dir)
    store = UserStore(spark, inputs.output)
    run_concurrently(
        spark,
        lambda: store.submit(materialize(_load_submissions(inputs)), 0),
        lambda: store.alerts.add(_alerts(inputs), 0),
    )
    return store.clear(subscriptions.get_clear_requests(inputs.read("user_actions")), 1)


def document_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's first matching query and its fanout to channels and users."""
    inputs = JobInputs(spark, data_dir)
    index, periods = run_concurrently(
        spark,
        lambda: FormIndex(
            inputs.forms("registered_at"), inputs.tokenized("arrived_at")
        ),
        lambda: materialize(_load_subscription_periods(inputs)),
    )
    matches = index.matches(["arrived_at"]).filter(IS_LIVE)
    return alerts.compute_document_fanout(index.documents, matches, periods)


def orphan_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the channels where matches were published while there were no subscribers."""
    inputs = JobInputs(spark, data_dir)
    matches, periods = run_concurrently(
        spark, inputs.matches, lambda: materialize(_load_subscription_periods(inputs))
    )
    return alerts.find_orphan_channels(matches.filter(IS_LIVE), periods)


def user_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts per user and hour, including the query that triggered the most."""
    return alerts.build_hourly_digest(_alerts(JobInputs(spark, data_dir)))


def time_to_first_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscription's time to first alert, or whether the user cleared it first."""
    return alerts.compute_time_to_first_alert(
        *_load_subscribed_matches(
            JobInputs(spark, data_dir), _load_subscription_periods
        )
    )


def stream_deliver_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run alerting end to end over the three streams and return the remaining alerts."""
    inputs = JobInputs(spark, data_dir)
    service = delivery.AlertDelivery(spark, inputs.output, inputs.analyzer_stop_words)
    service.run(
        *inputs.topics(), inputs.stream("user_actions"), checkpoint=inputs.checkpoint
    )
    return service.alerts()


def stream_poll_inboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay inputs to the alert service in six-hour batches, polling all inboxes between them."""
    inputs = JobInputs(spark, data_dir)
    sources = map(inputs.read, ("query_messages", "document_messages", "user_actions"))
    stop_words = inputs.analyzer_stop_words
    return polling.replay_with_polls(
        *sources, stop_words, inputs.workspace, POLL_INTERVAL
    )


def stream_subscriber_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed of a subscriber that joins each channel when its query is first submitted."""
    inputs = JobInputs(spark, data_dir)
    service = delivery.SubscriberFeed(spark, inputs.output, inputs.analyzer_stop_words)
    service.run(
        *inputs.topics(), inputs.stream("user_actions"), checkpoint=inputs.checkpoint
    )
    return service.feed.read()


def stream_match_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass each delivered match to a callback that formats a notification; return the receipts."""

    def format_notification(channel: str, text: str) -> str:
        return f"[{channel}] {text}"

    inputs = JobInputs(spark, data_dir)
    service = delivery.CallbackFeed(
        spark, inputs.output, inputs.analyzer_stop_words, format_notification
    )
    service.run(
        *inputs.topics(), inputs.stream("user_actions"), checkpoint=inputs.checkpoint
    )
    return service.receipts.read()


def _load_submissions(inputs: JobInputs) -> DataFrame:
    return subscriptions.parse_submissions(inputs.read("user_actions"))


def _load_query_lookup(inputs: JobInputs) -> DataFrame:
    return subscriptions.build_query_lookup(_load_submissions(inputs))


def _load_query_texts(inputs: JobInputs) -> DataFrame:
    return _load_query_lookup(inputs).select("query_id", "query_text")


def _load_subscription_periods(inputs: JobInputs) -> DataFrame:
    events = subscriptions.build_subscription_events(inputs.read("user_actions"))
    return subscriptions.build_subscription_periods(events)


def _alerts(inputs: JobInputs) -> DataFrame:
    return alerts.route_alerts(
        *_load_subscribed_matches(inputs, _load_subscription_periods)
    )


def _load_subscribed_matches(
    inputs: JobInputs,
    load_subscribed_queries: Callable[[JobInputs], DataFrame],
    *columns: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the live matches of subscribed queries and the result of ``load_subscribed_queries``."""
    document_columns = ["arrived_at", *columns]
    subscribed_queries, registry, documents = run_concurrently(
        inputs.spark,
        lambda: materialize(load_subscribed_queries(inputs)),
        lambda: materialize(inputs.registry("registered_at")),
        lambda: materialize_documents(inputs.tokenized(*document_columns)),
    )
    return (
        _find_live_matches(
            inputs, documents, registry, subscribed_queries, document_columns
        ),
        subscribed_queries,
    )


def _find_live_matches(
    inputs: JobInputs,
    documents: DataFrame,
    registry: DataFrame,
    subscribed_queries: DataFrame,
    document_columns: list[str],
) -> DataFrame:
    filtered_registry = registry.join(
        subscribed_queries.select("query_id").distinct(), "query_id", "semi"
    )
    return match_all_terms(
        documents, filtered_registry, inputs.analyzer_stop_words, document_columns
    ).filter(IS_LIVE)
