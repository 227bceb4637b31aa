"""Test that micro-batches are bounded and their cost scales with new data, not with history."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.comparison import assert_same_rows, get_expected_result
from tests.helpers import create_df, collect_sorted
from wordweir.frames import aggregate_by
from wordweir.functions.stop_words import ANALYZER_STOP_WORDS
from wordweir.operators import alerts
from wordweir.plans.inputs import JobInputs
from wordweir.scaling.joins import measure
from wordweir.sources import tables
from wordweir.sources.tables import LINE_SCHEMA, MESSAGE_SCHEMA, SCHEMAS, stream_parquet
from wordweir.streaming import delivery, meters, registry, replay


def at(hours: int):
    return made_up.START + timedelta(hours=hours)


def records(rows) -> list[tuple]:
    """Build message rows from ``(msg_id, hour, payload)`` tuples."""
    return [
        (msg_id, "", 0, msg_id, "", json.dumps(payload), at(hour))
        for msg_id, hour, payload in rows
    ]


def create_messages_df(spark, rows):
    return create_df(spark, MESSAGE_SCHEMA, records(rows))


def list_visible_files(table_path: Path) -> set[Path]:
    """Return the data files visible to a plain Parquet read of a partitioned table."""
    return set(table_path.glob("*=*/**/part-*"))


def make_terms_query(*terms):
    return {"type": "terms-query", "terms": terms, "minimum-match": len(terms)}


def spy_on(monkeypatch, target, name) -> list[tuple]:
    calls, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        calls.append((*args, *kwargs.values()))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def test_small_batches_write_only_registry_changes(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    registrar = registry.QueryRegistrar(session, f"{tmp_path}/output")

    def ingest_and_get_total_bytes(ids_by_file: dict[int, range]) -> int:
        for file_no, ids in ids_by_file.items():
            rows = records((i, 0, make_terms_query(f"w{i % 30_030}")) for i in ids)
            made_up.write(
                tmp_path / "topic" / f"{file_no}.parquet", "query_messages", rows
            )
        topic = stream_parquet(
            session, f"{tmp_path}/topic", MESSAGE_SCHEMA, files_per_batch=1
        )
        registrar.run(topic, checkpoint=f"{tmp_path}/checkpoint")
        # Exclude state store snapshots, which are uploaded on a timer.
        files = [
            *tmp_path.glob("output/**/part-*"),
            *tmp_path.glob("checkpoint/**/*.changelog"),
        ]
        return sum(file.stat().st_size for file in files)

    initial_bytes = ingest_and_get_total_bytes({0: range(30_000)})
    final_bytes = ingest_and_get_total_bytes(
        {i + 1: range(30_000 + 2 * i, 30_002 + 2 * i) for i in range(25)}
    )
    # Each batch writes only two rows and a Parquet footer, while the full registry is megabytes.
    assert (
        registrar.changes.next_batch_id() == 26
        and final_bytes - initial_bytes < 25 * 3000 < initial_bytes / 30
    )
    reader = registry.QueryRegistrar(
        spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint"
    )
    assert collect_sorted(reader.read().groupBy("n_registrations").count()) == [
        (1, 30_010),
        (2, 20),
    ]
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_late_entry_rewrites_only_its_engine_and_hour_partition(spark, tmp_path):
    def create_log_df(*rows):
        entries = [
            (entry_id, 0, engine, 1, "", 0, at(hour)) for entry_id, engine, hour in rows
        ]
        return create_df(spark, SCHEMAS["worker_log"], entries)

    recorder = meters.ThroughputRecorder(spark, str(tmp_path))
    recorder.process(0, create_log_df((0, "a", 0), (1, "a", 3), (2, "", 1), (3, "", 2)))
    files_before = list_visible_files(tmp_path / "readings")
    recorder.process(1, create_log_df((4, "a", 1), (2, "", 1), (5, "", 2)))
    hour = int(made_up.START.timestamp()) // 3600
    changed_partitions = {
        file.parts[-4:-2]
        for file in list_visible_files(tmp_path / "readings") ^ files_before
    }
    assert sorted(hour_dir for _, hour_dir in changed_partitions) == [
        f"hour={hour + 1}",
        f"hour={hour + 2}",
    ]

    raw_df = spark.read.parquet(f"{tmp_path}/readings")
    assert (
        raw_df.count()
        == raw_df.select("engine", "window_start").distinct().count()
        == 4 * 360 + 2
    )
    max_handled = recorder.readings.read().groupBy("engine").max("n_handled")
    assert collect_sorted(max_handled) == [("", 2), ("a", 1)]


def test_clear_deletes_stored_alerts_immediately_and_rewrites_one_bucket(
    spark, tmp_path
):
    def create_actions_df(rows):
        return create_df(spark, SCHEMAS["user_actions"], rows)

    empty_df = create_messages_df(spark, [])
    service = delivery.AlertDelivery(spark, str(tmp_path), ANALYZER_STOP_WORDS)
    service.process(
        0,
        create_messages_df(spark, [(0, 0, make_terms_query("tea"))]),
        create_messages_df(spark, [(hour, hour, {"text": "tea"}) for hour in (1, 4)]),
        create_actions_df(
            [(i, f"user{i}", "subscribe", "tea", True, at(0)) for i in range(20)]
        ),
    )
    files_before = list_visible_files(tmp_path / "alerts")
    clear = (20, "user7", "clear", None, None, at(2))
    resubscribe = (21, "user7", "subscribe", "tea", True, at(3))
    service.process(1, empty_df, empty_df, create_actions_df([clear, resubscribe]))

    raw_df = spark.read.parquet(f"{tmp_path}/alerts").select(service.alerts().columns)
    assert (
        collect_sorted(raw_df) == collect_sorted(service.alerts())
        and raw_df.count() == 39
    )
    assert collect_sorted(raw_df.filter("user_id = 'user7'").select("msg_id")) == [(4,)]
    assert (
        len(
            {
                file.parts[-3]
                for file in list_visible_files(tmp_path / "alerts") ^ files_before
            }
        )
        == 1
    )
    events = spark.read.parquet(f"{tmp_path}/subscriptions/events").filter(
        "user_id = 'user7'"
    )
    assert collect_sorted(events.select("action_id")) == [(20,), (21,)]


def test_delivery_materializes_only_rows_for_matched_channels(
    spark, tmp_path, monkeypatch
):
    queries = create_messages_df(
        spark, [(i, 0, make_terms_query(f"w{i}")) for i in range(50)]
    )
    rows = [(i, f"user{i}", "subscribe", f"w{i}", True, at(0)) for i in range(50)]
    actions = create_df(spark, SCHEMAS["user_actions"], rows)
    service = delivery.AlertDelivery(spark, str(tmp_path), ANALYZER_STOP_WORDS)
    service.process(0, queries, create_messages_df(spark, []), actions)

    measure_calls = spy_on(monkeypatch, alerts, "measure")
    post = create_messages_df(spark, [(1, 1, {"text": "w7"})])
    service.process(1, queries.limit(0), post, actions.limit(0))
    assert [df.count() for (df,) in measure_calls] == [1, 1]
    assert collect_sorted(service.alerts().select("user_id")) == [("user7",)]
    assert spark.read.parquet(f"{tmp_path}/alerts").count() == 1


def test_rate_limited_stream_caps_batch_size_regardless_of_partitioning(
    spark, tmp_path
):
    lines = create_df(
        spark, LINE_SCHEMA, [(i, "f", i + 1, "") for i in range(1010)]
    ).repartition(2)
    batch_sizes = []
    (
        replay.create_rate_limited_stream(
            lines, str(tmp_path / "input"), batch_size=100
        )
        .writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path / "checkpoint"))
        .awaitTermination()
    )
    assert max(batch_sizes) == 100 and sum(batch_sizes) == 1010


def test_replay_resumes_after_failure_without_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    inputs = JobInputs(spark, odd_dir)
    original_process = replay.LineSearch.process

    def run_replay():
        lines = inputs.read("feed_lines")
        queries = inputs.registry()
        return replay.replay_through_search(
            lines, queries, ANALYZER_STOP_WORDS, str(tmp_path), 110
        )

    def process_then_fail(service, batch_id, lines):
        original_process(service, batch_id, lines)
        if batch_id == 1:
            raise RuntimeError("killed halfway")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="halfway"
    ):
        patch.setattr(replay.LineSearch, "process", process_then_fail)
        run_replay()
    assert len(list(tmp_path.glob("matches/batch=*"))) == 2
    hits = aggregate_by(
        run_replay(),
        ["query_id"],
        n_matches="count(*)",
        n_files="count(DISTINCT file_name)",
    )
    assert_same_rows(hits, get_expected_result("replay_file_through_search", odd_dir))
