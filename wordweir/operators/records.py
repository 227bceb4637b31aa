"""Topic record utilities: payload creation, offset assignment, formatting, retention and auditing."""

from datetime import timedelta

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns
from wordweir.functions.clock import floor_div, to_micros
from wordweir.functions.sql import Sql
from wordweir.scaling.ordering import add_row_numbers, add_running_aggregates

CHUNK_SIZE = 100
# How long a topic retains its records.
RETENTION = timedelta(hours=1)

# Formats a record as a human-readable string.
RECORD_TEXT = """format_string('%s:%d:%d: key=%s value=%s', topic, partition_no, msg_offset,
                               coalesce(msg_key, 'None'), coalesce(payload, 'None'))"""


def line_to_payload(line: Sql) -> Sql:
    """Convert a file line to a topic payload by appending a newline."""
    return rf"concat({line}, '\n')"


def with_chunk_no(lines: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``chunk_no``, the zero-based index of each line's chunk within its file."""
    return with_columns(lines, chunk_no=floor_div("line_no - 1", chunk_size))


def assign_offsets(
    lines: DataFrame, n_partitions: int, chunk_size: int, first_partition: int = 0
) -> DataFrame:
    """Add ``chunk_no``, ``partition_no`` and ``msg_offset`` to numbered file lines.

    Chunks are assigned to partitions round-robin. Offsets are contiguous from 0 and preserve each
    file's line order. They are computed from a running total over chunks rather than over lines.
    """
    chunk_keys = ["file_name", "chunk_no"]
    chunked = with_chunk_no(lines, chunk_size)
    chunk_sizes = add_row_numbers(
        aggregate_by(chunked, chunk_keys, n_lines="count(*)"), chunk_keys, "turn"
    )
    chunk_offsets = add_running_aggregates(
        with_columns(
            chunk_sizes,
            partition_no=f"int((turn - 1 + {first_partition}) % {n_partitions})",
        ),
        ["partition_no"],
        ["turn"],
        first_offset=("sum", "n_lines"),
    )
    position_in_chunk = (
        "row_number() OVER (PARTITION BY file_name, chunk_no ORDER BY line_no, line_id)"
    )
    return chunked.join(chunk_offsets.hint("merge"), chunk_keys).selectExpr(
        *chunked.columns,
        "partition_no",
        f"first_offset + {position_in_chunk} - 1 AS msg_offset",
    )


def time_before_latest(records: DataFrame, interval: timedelta) -> Sql:
    """Return a constant timestamp expression for the latest ``arrived_at`` minus ``interval``."""
    latest_micros = records.selectExpr("unix_micros(max(arrived_at))").first()[0] or 0
    return f"timestamp_micros({latest_micros - to_micros(interval)})"


def audit_offsets(records: DataFrame, *group_by: str) -> DataFrame:
    """Count redelivered, missing and out-of-order records per ``group_by``, topic and partition."""
    keys = [*group_by, "topic", "partition_no"]
    # Records that share an offset are sorted by time, so they are never out of order with each other.
    order_by = ["msg_offset", "arrived_at", "msg_id"]
    with_running_max = add_running_aggregates(
        aggregate_by(records, [*keys, *order_by], n_deliveries="count(*)"),
        keys,
        order_by,
        latest_before=("max", "arrived_at"),
        offset_before=("max", "msg_offset"),
    )
    return aggregate_by(
        with_running_max,
        keys,
        n_records="count(*)",
        n_redelivered="sum(n_deliveries - 1)",
        first_offset="min(msg_offset)",
        last_offset="max(msg_offset)",
        n_missing="sum(greatest(msg_offset - offset_before - 1, 0))",
        n_out_of_order="count_if(arrived_at < latest_before)",
    )
