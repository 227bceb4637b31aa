"""Streaming services give the same result regardless of batching, input order and restarts."""

import os
import random
import time
from datetime import timedelta

import pytest
from tests.comparison import assert_same_rows, get_expected_result
from wordweir.functions.stop_words import ANALYZER_STOP_WORDS
from wordweir.operators.subscriptions import with_subscriber_counts
from wordweir.sources.tables import SCHEMAS, InputTables, stream_parquet
from wordweir.streaming import delivery, feeds, polling, registry, replay

TOPICS = ["query_messages", "document_messages"]
TOPICS_AND_ACTIONS = [*TOPICS, "user_actions"]
N_DELIVERIES = 3


def assert_matches_expected(job, result_df, data_dir):
    expected = get_expected_result(job, data_dir)
    assert_same_rows(result_df.select(*expected.column_names), expected)


def inject_crash_after_write(service):
    original_process = service.process

    def process_then_crash(*args):
        original_process(*args)
        raise RuntimeError("lost before the batch was committed")

    service.process = process_then_crash
    return service


def test_polling_resumes_after_interruption_before_or_after_poll(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_poll = polling.PolledAlerts.poll

    def run_replay():
        sources = map(InputTables(spark, odd_dir).read, TOPICS_AND_ACTIONS)
        interval = timedelta(hours=6)
        return polling.replay_with_polls(
            *sources, ANALYZER_STOP_WORDS, str(tmp_path), interval
        )

    def interrupt(*args):
        raise InterruptedError

    for failing_poll in (interrupt, lambda *args: interrupt(original_poll(*args))):
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(polling.PolledAlerts, "poll", failing_poll)
            run_replay()
    assert_matches_expected("stream_poll_inboxes", run_replay(), odd_dir)


def test_running_service_handles_sources_arriving_out_of_order(
    spark, odd_dir, tmp_path
):
    for table in TOPICS_AND_ACTIONS:
        (tmp_path / table).mkdir()
    sources = [
        stream_parquet(spark, str(tmp_path / t), SCHEMAS[t]) for t in TOPICS_AND_ACTIONS
    ]
    service = delivery.SubscriberFeed(
        spark, str(tmp_path / "output"), ANALYZER_STOP_WORDS
    )
    running_service = service.start(
        *sources, checkpoint=str(tmp_path / "checkpoint"), interval="1 second"
    )
    try:
        for table in ("document_messages", "query_messages", "user_actions"):
            (tmp_path / table / "all.parquet").hardlink_to(f"{odd_dir}/{table}.parquet")
            running_service.catch_up()
    finally:
        running_service.stop()
    assert_matches_expected("stream_subscriber_feed", service.feed.read(), odd_dir)


def test_feed_ingestor_requires_destination(spark):
    with pytest.raises(ValueError, match="destination"):
        feeds.FeedIngestor(spark)


def test_rejects_output_written_with_different_checkpoint(spark, odd_dir, tmp_path):
    source = InputTables(spark, odd_dir).stream("query_messages")
    registrar = registry.QueryRegistrar(spark, str(tmp_path / "output"))
    registrar.run(source, checkpoint=str(tmp_path / "first"))
    with pytest.raises(ValueError, match="another checkpoint"):
        registrar.run(source, checkpoint=str(tmp_path / "second"))


def test_rate_limited_stream_emits_every_line_once_in_batches(spark, odd_dir, tmp_path):
    lines = InputTables(spark, odd_dir).read("feed_lines")
    batches = []
    (
        replay.create_rate_limited_stream(
            lines, str(tmp_path / "input"), batch_size=100
        )
        .writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path / "checkpoint"))
        .awaitTermination()
    )
    assert len(batches) == 4 and max(map(len, batches)) == 100
    assert sorted(row for batch in batches for row in batch) == sorted(lines.collect())


def test_handler_errors_are_recorded_without_blocking_other_calls(
    spark, odd_dir, tmp_path
):
    def raise_on_toast(channel, text):
        if "toast" in text:
            raise ValueError("toast")

    service = delivery.CallbackFeed(
        spark, str(tmp_path), ANALYZER_STOP_WORDS, raise_on_toast
    )
    tables = InputTables(spark, odd_dir)
    received_df = service.process(0, *map(tables.read, TOPICS_AND_ACTIONS))
    outcomes = received_df.join(
        service.receipts.read(), ["channel", "msg_id"], "full"
    ).collect()
    assert {("toast" in row.text, row.error) for row in outcomes} == {
        (True, "ValueError('toast')"),
        (False, None),
    }
