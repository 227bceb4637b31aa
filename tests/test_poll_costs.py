"""Test that traffic replay, inbox clears and polling do not shuffle text unnecessarily.

All users, posts and alerts are synthetic.
"""

from datetime import timedelta

from tests.helpers import create_df, sort_rows, sum_plan_metric, collect_sorted
from tests.test_batch_costs import spy_on
from wordweir.operators.alerts import INBOX_SIZE, build_poll_responses
from wordweir.scaling.joins import measure
from wordweir.sources.stored import BatchTable
from wordweir.sources.user_store import DeleteSpec, UserTable
from wordweir.streaming.polling import WindowedReplay


def get_shuffle_metric(df, metric_name: str = "shuffleRecordsWritten") -> int:
    df.collect()
    return sum_plan_metric(df, "Exchange", metric_name)


def test_replay_repartitions_by_window_only_to_avoid_small_files(
    spark, tmp_path, monkeypatch
):
    append_calls = spy_on(monkeypatch, BatchTable, "append")
    posts = spark.range(0, 16_000, 1, 4).selectExpr(
        "id", "timestamp(id % 20 * 3600) AS at"
    )
    for hours in (10, 1):
        replay = WindowedReplay(
            [posts], ["at"], timedelta(hours=hours), f"{tmp_path}/{hours}"
        )
        assert replay.windows() == list(range(20 // hours))
        assert (
            spark.read.parquet(f"{tmp_path}/{hours}/batch=00000000").count() == 16_000
        )
    assert [get_shuffle_metric(df) for _, df, _ in append_calls] == [0, 16_000]


def test_clear_does_not_shuffle_retained_rows(spark, tmp_path, monkeypatch):
    table = UserTable(spark, str(tmp_path), "user_id string, msg_id bigint")
    df = spark.range(1010).selectExpr("'user' || id % 100 AS user_id", "id AS msg_id")
    table.add(df.filter("msg_id < 1000"), 0)
    shuffle_counts, original_append = [], table.append

    def append_spy(output_df, *args, **kwargs):
        shuffle_counts.append(get_shuffle_metric(output_df))
        original_append(output_df, *args, **kwargs)

    monkeypatch.setattr(table, "append", append_spy)
    delete_keys = measure(df.filter("msg_id < 20").selectExpr("user_id", "1 AS gone"))
    table.update(
        1, DeleteSpec(delete_keys, ["user_id"], "gone = 1"), df.filter("msg_id >= 1000")
    )
    assert collect_sorted(table.read()) == collect_sorted(
        df.filter("msg_id % 100 >= 20 OR msg_id >= 1000")
    )
    assert shuffle_counts == [10]


def test_poll_keeps_duplicates_without_shuffling_query_ids(spark):
    alerts = spark.range(0, 20_000, 1, 1).selectExpr(
        "'user' || id div 200 AS user_id",
        "sha2(string(id), 512) AS query_id",
        "id % 200 div 2 AS msg_id",
        "timestamp(0) AS alerted_at",
    )
    users = create_df(spark, "user_id string", [f"user{i}" for i in range(100)])
    responses = build_poll_responses(users, users, alerts)
    expected_page = [99 - i // 2 for i in range(INBOX_SIZE)]
    assert get_shuffle_metric(responses, "dataSize") < 100 * INBOX_SIZE * 128
    assert collect_sorted(responses) == sort_rows(
        (f"user{i}", 1, 200, expected_page) for i in range(100)
    )
