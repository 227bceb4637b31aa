"""Parse raw messages and captured lines into documents, tokens and postings.

Throughout the library, documents that are ready for matching have a unique key column and
``tokens``, their distinct tokens. Phrase matching also needs ``sequence``, all tokens in order.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from wordweir.frames import (
    repartition_small_input,
    aggregate_by,
    with_columns,
    with_expensive_columns,
)
from wordweir.functions import payloads
from wordweir.functions.sql import Sql, is_in, quote
from wordweir.functions.text import distinct_tokens, tokenize, remove_words
from wordweir.scaling.bloom import BloomFilter
from wordweir.scaling.joins import measure


def read_text(df: DataFrame, payload_col: str) -> DataFrame:
    """Add ``status`` (``ok``, ``no_text`` or ``bad_json``) and ``text``, null unless ``ok``."""
    parsed = with_expensive_columns(
        df,
        _message=payloads.parse_message(payload_col),
        _valid=payloads.is_json_object("_message", payload_col),
        text=f"if(_valid, {payloads.get_json_string_field('_message', 'text')}, NULL)",
    )
    status = "CASE WHEN NOT _valid THEN 'bad_json' WHEN text IS NULL THEN 'no_text' ELSE 'ok' END"
    return parsed.selectExpr(*df.columns, f"{status} AS status", "text")


def read_documents(messages: DataFrame) -> DataFrame:
    """Add ``status``, ``text`` and ``doc_id`` to topic records."""
    return with_columns(
        read_text(messages, "payload"), doc_id=payloads.message_id("payload")
    )


def parse_documents(messages: DataFrame, *columns: str) -> DataFrame:
    """Return ``msg_id``, ``text`` and ``columns`` for valid documents, deduplicating redeliveries.

    ``columns`` may include ``doc_id`` and any record column. Duplicate IDs are found by shuffling
    only the IDs. Only records that pass a Bloom filter of those IDs are shuffled with their text
    and deduplicated; false positives have no duplicate and are retained.
    """

    def parse_records(records: DataFrame) -> DataFrame:
        return filter_with_text(read_documents(records)).select(
            "msg_id", "text", *columns
        )

    records = messages.select(
        [x for x in messages.columns if x in ("msg_id", "payload", *columns)]
    )
    if (repartitioned := repartition_small_input(records, "msg_id")) is not records:
        # The input had too few files to use all cores; repartitioning has co-located the duplicates.
        return parse_records(repartitioned.distinct())
    delivery_counts = aggregate_by(records, ["msg_id"], n="count(*)")
    duplicate_ids = measure(delivery_counts.filter("n > 1").select("msg_id"))
    if not duplicate_ids.facts["n_rows"]:
        return parse_records(records)
    bloom_filter = BloomFilter.of(
        duplicate_ids.rows, ["msg_id"], duplicate_ids.facts["n_rows"]
    )
    return parse_records(
        bloom_filter.others(records).union(bloom_filter.suspects(records).distinct())
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and ``text`` to every line of JSON-lines captures."""
    return read_text(lines, "line_text")


def filter_with_text(df: DataFrame) -> DataFrame:
    """Return the records or lines with non-null ``text``."""
    return df.filter("text IS NOT NULL")


def filter_feed_by_language(lines: DataFrame, language: str = "en") -> DataFrame:
    """Return the feed lines in ``language`` that have a ``text`` field, regardless of its value."""
    return (
        with_expensive_columns(lines, _message=payloads.parse_message("line_text"))
        .filter(payloads.is_json_object("_message", "line_text"))
        .filter(f"{payloads.get_json_field('_message', 'text')} IS NOT NULL")
        .filter(
            f"{payloads.get_json_string_field('_message', 'lang')} <=> {quote(language)}"
        )
        .drop("_message")
    )


def analyze(
    documents: DataFrame,
    stop_words: Collection[str],
    tokenizer: Callable[[Sql], Sql] = tokenize,
) -> DataFrame:
    """Return one row per token occurrence: ``msg_id, pos, token, is_stop``."""
    tokens = documents.selectExpr(
        "msg_id", f"posexplode({tokenizer('text')}) AS (pos, token)"
    )
    return with_columns(tokens, is_stop=is_in("token", stop_words))


def tokenized(documents: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the distinct ``tokens`` of ``text`` for term matching."""
    return documents.selectExpr(*columns, f"{distinct_tokens('text')} AS tokens")


def sequenced(
    documents: DataFrame, stop_words: Collection[str], *columns: str
) -> DataFrame:
    """Select ``columns``, ``sequence`` and ``tokens``; ``tokens`` omits stop words, which never match."""
    with_sequence = documents.selectExpr(*columns, f"{tokenize('text')} AS sequence")
    return with_columns(
        with_sequence, tokens=remove_words("array_distinct(sequence)", stop_words)
    )


def build_postings(documents: DataFrame, *columns: str) -> DataFrame:
    """Return one row per document and distinct token: ``columns`` and ``token``."""
    return documents.selectExpr(*columns, "explode(tokens) AS token")


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return each distinct token with its document ``frequency``."""
    return aggregate_by(build_postings(documents), ["token"], frequency="count(*)")


def sample_by_key(df: DataFrame, key: str, one_in: int, seed: int = 0) -> DataFrame:
    """Sample keys with probability ``1 / one_in``, deterministically across runs and retries."""
    return df.filter(f"pmod(xxhash64({key}, {seed}), {one_in}) = 0")
