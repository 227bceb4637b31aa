"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned on a histogram of piece lengths,
whose size is bounded by the sequence capacity regardless of corpus size. Each piece is then
assigned a position based on its length and its rank among the pieces of that length.
"""

from collections import Counter
from collections.abc import Iterator
from math import prod
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from wordweir.frames import aggregate_by
from wordweir.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from wordweir.llm.blocks import (
    Batches,
    select_id_and_text,
    map_batches,
    iter_text_blocks,
)
from wordweir.llm.tokenizing import shared_encoder
from wordweir.scaling.joins import measure
from wordweir.session import write_and_read

# Maps each piece length to the number of pieces of that length.
PieceCounts = dict[int, int]

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary, rank_in_task long"
_SLOT_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, "
    "first_offset long"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize every document and pack its pieces into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token IDs followed by ``end_id``, and is split only if it exceeds
    ``capacity``. Returns one row per piece: ``doc_id``, ``piece``, ``start`` in the document,
    ``length``, ``token_ids`` as little-endian 32-bit integers, ``sequence_id`` and ``offset`` in
    that sequence.

    Null or empty text yields only the end token, and long texts are not truncated. Every row is
    packed, including duplicates and rows with null IDs. Pieces of equal length are placed in input
    order. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    pieces = write_and_read(_split_into_pieces(docs, tokenizer_path, capacity, end_id))
    task_counts = measure(
        aggregate_by(pieces, ["task", "length"], n_pieces="count(*)").selectExpr(
            "*",
            "sum(n_pieces) OVER (PARTITION BY length ORDER BY task) - n_pieces AS n_earlier",
        )
    )
    histogram = dict(task_counts.rows.groupBy("length").sum("n_pieces").collect())
    return (
        pieces.join(task_counts.join_side(), ["task", "length"])
        .withColumn("rank", expr("n_earlier + rank_in_task"))
        .join(broadcast(_slots(spark, histogram, capacity)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            "length",
            "token_ids",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and its ``pieces`` for attention masking.

    Takes the output of ``pack_documents``. Pieces with null or duplicate IDs stay separate,
    other columns are ignored, and empty input returns no rows.
    """
    return aggregate_by(
        pieces,
        ["sequence_id"],
        token_ids="listagg(token_ids) WITHIN GROUP (ORDER BY offset)",
        pieces="sort_array(collect_list(struct(offset, length, doc_id, piece)))",
    )


def plan_sequences(
    histogram: PieceCounts, capacity: int
) -> list[tuple[PieceCounts, int]]:
    """Return packing patterns that cover ``histogram``, each with its number of sequences.

    The choice among equally full patterns determines which pieces remain, and no strategy is always
    best. Planning is cheap, so up to three are tried and the plan with the fewest sequences is kept.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = {}
    for strategy in ({}, {"plentiful_first": True}, {"open_with_longest": False}):
        plan = list(minimum_bin_slack(histogram, capacity, **strategy))
        plans.setdefault(sum(n_sequences for _, n_sequences in plan), plan)
        if lower_bound in plans:
            break
    return plans[min(plans)]


def minimum_bin_slack(
    histogram: PieceCounts,
    capacity: int,
    open_with_longest: bool = True,
    plentiful_first: bool = False,
) -> Iterator[tuple[PieceCounts, int]]:
    """Fill each sequence in turn as tightly as the remaining pieces allow (Gupta and Ho, 1999).

    Starting each with the longest piece (Fleszar and Hindi, 2002) avoids leaving long pieces
    unpaired. Ties favor longer pieces or, with ``plentiful_first``, the lengths with the most total
    tokens. A pattern stays optimal until its pieces run out, so it is yielded once with its count.
    """
    remaining = dict(sorted(histogram.items()))
    while remaining:
        initial = Counter([max(remaining)] if open_with_longest else [])
        free_space = capacity - sum(initial)
        fitting = [
            (length, n - initial[length])
            for length, n in remaining.items()
            if length <= free_space
        ]
        candidates = dict(sorted(fitting, key=prod) if plentiful_first else fitting)
        pattern = initial + Counter(solve_subset_sum(candidates, free_space))
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        yield pattern, n_sequences
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(piece_counts: PieceCounts, capacity: int) -> PieceCounts:
    """Return the pieces with the largest total length up to ``capacity``; ties favor later entries.

    Reachable sums are tracked in a bitset: bit ``n`` is set if some of the pieces so far sum to ``n``.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, history = 1, []
    for length, count in piece_counts.items():
        history.append(reachable)
        n_remaining = min(count, capacity // length)
        step = 1
        while n_remaining and reachable != capacity_mask:
            step = min(step, n_remaining)
            reachable |= (reachable << length * step) & capacity_mask
            n_remaining, step = n_remaining - step, 2 * step

    target, selected = reachable.bit_length() - 1, {}
    for length, prev_reachable in zip(reversed(piece_counts), reversed(history)):
        if length <= target:
            count = min(piece_counts[length], target // length)
            while not prev_reachable >> (target - count * length) & 1:
                count -= 1
            if count:
                selected[length] = count
                target -= count * length
    return selected


def _slots(spark: SparkSession, histogram: PieceCounts, capacity: int) -> DataFrame:
    """Build the lookup table from piece length and rank range to sequence and offset.

    Each pattern reduces the pieces of some length to less than half, and to fewer than fill a
    sequence. That allows about two patterns per length, so the capacity alone bounds the table size.
    """
    slots = []
    next_rank = dict.fromkeys(histogram, 0)
    sequence_id = 0
    for pattern, n_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            first_rank = next_rank[length]
            next_rank[length] += count * n_sequences
            slots.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += count * length
        sequence_id += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, 6).T
    return spark.createDataFrame(
        pa.table(list(columns), _SLOT_SCHEMA.split()[::2]), _SLOT_SCHEMA
    )


def _split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces, ranked within each ``task`` and length."""
    tokenizer_definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = shared_encoder(tokenizer_definition.value)
        running_counts = np.zeros(capacity + 1, np.int64)
        for block in iter_text_blocks(batches):
            token_ids, offsets = encoder.encode(block["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            row_idx = offsets_to_row_indices(piece_offsets)
            piece_idx = np.arange(len(row_idx)) - piece_offsets[row_idx]
            lengths = np.minimum(doc_lengths[row_idx] - piece_idx * capacity, capacity)
            length_counts = np.bincount(lengths, minlength=capacity + 1)
            ranks = np.empty_like(lengths)
            ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
                running_counts, length_counts
            )
            running_counts += length_counts
            ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "token_ids": to_binary_array(
                        ids_with_eos, lengths_to_offsets(lengths)
                    ),
                    "rank_in_task": ranks,
                }
            )

    return map_batches(
        select_id_and_text(docs), tokenize_and_split, _PIECE_SCHEMA
    ).withColumn("task", spark_partition_id())
