"""Tests for files, topics and stored tables: lossless round trips, retries and overwrites."""

import gzip
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.errors import PySparkException

from tests import made_up
from tests.comparison import assert_same_rows, get_expected_result
from tests.helpers import create_df, sort_rows, collect_sorted
from wordweir.frames import aggregate_by
from wordweir.operators import subscriptions
from wordweir.operators.queries import build_registry
from wordweir.plans import intake
from wordweir.sources.collection import DocumentCollection
from wordweir.sources.files import HadoopPath
from wordweir.sources.lines import read_lines
from wordweir.sources.stored import BatchTable, PartitionedTable, SnapshotTable
from wordweir.sources.tables import LINE_SCHEMA, SCHEMAS, InputTables
from wordweir.sources.user_store import USER_BUCKETS, UserTable


def test_read_lines_preserves_line_numbers_across_splits_and_files(spark, tmp_path):
    lines_by_file = {
        "a.txt": [f"line {i} é" if i % 7 else "" for i in range(900)],
        "b.txt.gz": ["x", "y"],
    }
    (tmp_path / "a.txt").write_text("\n".join(lines_by_file["a.txt"]), encoding="utf-8")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"x\r\ny\r\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = sorted(read_lines(session, str(tmp_path), first_id=5).collect())
    assert [row.line_id for row in lines] == list(range(5, 907))
    assert [
        (r.file_name.rpartition("/")[2], r.line_no, r.line_text) for r in lines
    ] == [
        (name, line_no, text)
        for name, texts in lines_by_file.items()
        for line_no, text in enumerate(texts, 1)
    ]


def test_published_lines_preserve_order_within_partitions(spark, small_dir):
    records = intake.publish_file_to_topic(spark, small_dir).collect()
    lines = {
        row.line_id: row
        for row in InputTables(spark, small_dir).read("feed_lines").collect()
    }
    assert sorted(record.line_id for record in records) == sorted(lines)
    chunk_partitions = defaultdict(set)
    partition_lines = defaultdict(list)
    for record in sorted(records, key=lambda record: record.msg_offset):
        line = lines[record.line_id]
        assert record[1:4] == (line.file_name, (line.line_no - 1) // 100, "documents")
        assert record.payload == line.line_text + "\n"
        assert record.msg_offset == len(partition_lines[record.partition_no])
        chunk_partitions[line.file_name, record.chunk_no].add(record.partition_no)
        partition_lines[record.partition_no].append((line.file_name, line.line_no))
    assert sorted(partition_lines) == list(range(5)) and all(
        len(ids) == 1 for ids in chunk_partitions.values()
    )
    assert all(
        sorted(keys, key=lambda line: line[0]) == sorted(keys)
        for keys in partition_lines.values()
    )


def test_files_are_published_on_arrival_and_then_republished(spark, odd_dir):
    records = sorted(
        intake.publish_files_again(spark, odd_dir).collect(), key=lambda r: r.msg_id
    )
    assert sorted((*record[:4], record.payload) for record in records) == [
        (load_no, line_id, file_name, (line_no - 1) // 100, f"{text}\n")
        for load_no in (1, 2)
        for line_id, file_name, line_no, text in made_up.tables()["feed_lines"]
    ]
    for _, partition in groupby(records, key=lambda record: record.partition_no):
        offsets, loads = zip(
            *((record.msg_offset, record.load_no) for record in partition)
        )
        assert list(offsets) == list(range(len(offsets))) and list(loads) == sorted(
            loads
        )


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().collect() == []
    table.append(spark.range(1), 0)
    with pytest.raises(PySparkException, match="halfway"):
        table.append(
            spark.range(9).filter("id < 8 OR raise_error('halfway') IS NULL"), 1
        )
    assert collect_sorted(table.append_and_read(spark.range(5), 0)) == [(0,)]
    table.append(spark.range(7, 8))
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.read.parquet(table.path).select("id"))
        == [(0,), (7,)]
    )
    assert collect_sorted(table.read_batches(table.batches()[:1])) == [(0,)]


def test_replace_exposes_latest_snapshot_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(3))
    table.replace(spark.range(1))
    assert collect_sorted(table.read()) == [(0,)] and (tmp_path / "notes.txt").exists()


def create_totals_table(spark, path) -> PartitionedTable:
    return PartitionedTable(
        spark, str(path), "name string, n bigint", {"name string": "name"}
    )


def merge_counts(
    table: PartitionedTable, batch_id: int, names: list[str | None]
) -> None:
    increments_df = create_df(
        table.spark, "name string, n bigint", [(name, 1) for name in names]
    )
    table.merge(
        increments_df, batch_id, lambda df: aggregate_by(df, ["name"], n="sum(n)")
    )


def test_merge_overwrites_only_affected_partitions_with_special_values(spark, tmp_path):
    table = create_totals_table(spark, tmp_path)
    names = ["007", "a/b: c", "{x,y}", "é%20*", None]
    merge_counts(table, 0, [*names, "untouched"])
    for _ in range(2):
        merge_counts(table, 1, names)
    expected = sort_rows([*((name, 2) for name in names), ("untouched", 1)])
    assert collect_sorted(table.read()) == expected
    assert (
        collect_sorted(spark.read.parquet(table.path).select("name", "n")) == expected
    )
    assert [batch_dir.name for batch_dir in tmp_path.glob("name=untouched/*")] == [
        "batch=00000000"
    ]


@pytest.mark.parametrize("n_renames", range(5))
def test_merge_interrupted_at_any_rename_is_applied_exactly_once_on_retry(
    spark, tmp_path, monkeypatch, n_renames
):
    table = create_totals_table(spark, tmp_path)
    original_rename = HadoopPath.rename_child
    completed_renames = []
    merge_counts(table, 0, ["a", "b"])

    def failing_rename(*args):
        if len(completed_renames) == n_renames:
            raise OSError("cut short")
        completed_renames.append(original_rename(*args))

    with monkeypatch.context() as patched, pytest.raises(OSError, match="cut short"):
        patched.setattr(HadoopPath, "rename_child", failing_rename)
        merge_counts(table, 1, ["a", "b"])
    merge_counts(table, 1, ["a", "b"])
    assert collect_sorted(table.read()) == [("a", 2), ("b", 2)]


def test_read_retries_when_files_are_replaced_concurrently(spark, tmp_path):
    table = create_totals_table(spark, tmp_path)
    batch_ids = [2, 1]
    merge_counts(table, 0, ["a", "b"])

    def merge_during_read(df):
        if batch_ids:
            merge_counts(table, batch_ids.pop(), ["a" if batch_ids else "c"])
        return df

    assert collect_sorted(table.read_between_batches(merge_during_read)) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]


def test_user_table_keeps_initial_bucket_count(spark, tmp_path):
    users = [f"user{i}" for i in range(40)]
    reconfigured_session = spark.newSession()
    reconfigured_session.conf.set(USER_BUCKETS, "9")
    for batch_id, session in enumerate([spark, reconfigured_session]):
        table = UserTable(session, str(tmp_path), "user_id string")
        table.add(
            create_df(session, "user_id string", users[: 20 + 20 * batch_id]), batch_id
        )
    assert collect_sorted(table.read()) == sort_rows(zip(users))
    assert len(list(tmp_path.glob("user_bucket=*"))) == 4


def test_collection_keeps_existing_documents_and_updates_index(spark, tmp_path):
    collection = DocumentCollection(spark, str(tmp_path))
    assert collection.count() == 0
    collection.add("\u3000Tea and tea\t")
    collection.append(
        create_df(spark, LINE_SCHEMA, [(5, "f", 1, " "), (6, "f", 2, "toast")])
    )
    assert collection.index().count() == 3
    collection.add("more tea")
    assert collect_sorted(collection.read().select("line_id", "text")) == sort_rows(
        [(0, "Tea and tea"), (5, ""), (6, "toast"), (7, "more tea")]
    )
    postings = collection.index().filter("token = 'tea'")
    assert collect_sorted(postings) == [("tea", 0, 2, [0, 2], 3), ("tea", 7, 1, [1], 2)]


def test_line_tables_with_colliding_ids_load_as_separate_documents(spark, tmp_path):
    collection = DocumentCollection(spark, str(tmp_path / "collection"))
    for text in ("green tea", "black coffee"):
        made_up.write(
            tmp_path / f"{text[0]}.parquet", "text_lines", [(0, "f", 1, text)]
        )
        collection.load(str(tmp_path / f"{text[0]}.parquet"))
    hits = collection.search(
        create_df(spark, SCHEMAS["search_requests"], [(1, "tea coffee")])
    )
    assert collect_sorted(hits.select("line_id")) == [(0,), (1,)]


def test_search_batch_with_many_tokens_returns_same_hits(spark, odd_dir, tmp_path):
    tables = InputTables(spark, odd_dir)
    collection = DocumentCollection(spark, str(tmp_path))
    collection.append(tables.read("text_lines"))
    unmatched_requests = spark.range(1000, 2500).selectExpr("id", "'unheard' || id")
    hits = collection.search(tables.read("search_requests").union(unmatched_requests))
    assert_same_rows(hits, get_expected_result("search_text_index", odd_dir))
