from collections import Counter
from itertools import batched
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from tests.llm.corpus import table
from wordweir.llm import byte_bpe
from wordweir.llm.byte_bpe import SPLIT_PATTERN, decode, encode, parse_ranks
from wordweir.llm.parcels import pack
from wordweir.llm.tokenizing import get_tokenizer_path

pytestmark = pytest.mark.usefixtures("vocabularies")


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, documents, name):
    # Add a text with more tokens than fit in a single decode batch.
    documents, path = [
        *documents,
        (99, "é 1 " * 80_000),
        (98, "after it"),
    ], get_tokenizer_path(name)
    ranks = parse_ranks(Path(path).read_bytes())
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = decode(encode(table(spark, documents), path), path).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in rows
    ) == Counter(
        (doc_id, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in documents
    )


def test_encoding_matches_tiktoken_for_every_code_point(spark):
    path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    ranks = parse_ranks(Path(path).read_bytes())
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # Whether "'s" stays one token shows how the split pattern classifies the preceding character.
    code_points = (code for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    texts = [
        "".join(f"{chr(code)}'s" for code in batch)
        for batch in batched(code_points, 512)
    ]
    encoded = encode(table(spark, enumerate(texts)), path).toArrow().sort_by("doc_id")
    assert encoded["ids"].to_pylist() == reference.encode_ordinary_batch(texts)


def test_token_ids_are_unchanged_with_fewer_buckets_than_partitions(
    relaying_spark, docs, documents
):
    path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    actual, expected = (
        encode(df, path).collect() for df in (table(relaying_spark, documents), docs)
    )
    assert Counter((x.doc_id, *x.ids) for x in actual) == Counter(
        (x.doc_id, *x.ids) for x in expected
    )


def test_word_cache_eviction_does_not_change_results(spark, monkeypatch):
    ranks = spark.sparkContext.broadcast(
        Path(get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes()
    )
    packets = [
        {"block": i, "columns": pack(np.frombuffer(words, np.uint8), np.int32([4, 4]))}
        for i, words in enumerate([b" one two", b" two six", b" six one"])
    ]
    expected = list(byte_bpe._encode_bucket(ranks, 0, packets))
    monkeypatch.setattr(byte_bpe, "_MAX_KNOWN_WORDS", 1)
    assert list(byte_bpe._encode_bucket(ranks, 0, packets)) == expected


def test_encode_reuses_exchange_to_split_texts_once(docs):
    encoded_df = encode(docs, get_tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded_df.collect()
    assert (
        "ReusedExchange" in encoded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_corpus_without_words_preserves_documents(spark, no_docs):
    path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    rows = encode(table(spark, [(1, None), (2, "")]), path).collect()
    assert sorted(map(tuple, rows)) == [(1, []), (2, [])]
    assert decode(encode(no_docs, path), path).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    invalid_rows = [(1, None), (2, [64, None, -5, 65])]
    encoded_df = spark.createDataFrame(invalid_rows, "doc_id long, ids array<int>")
    rows = decode(encoded_df, get_tokenizer_path("byte_bpe_50k.tiktoken")).collect()
    assert {row.doc_id: row.decoded for row in rows} == {1: b"", 2: b"ab"}
