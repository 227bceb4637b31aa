"""Test the jobs on the provided tables against reference SQL or plain Python implementations."""

import re
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm import test_quality
from wordweir.llm import queries, statements
from wordweir.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from wordweir.llm.license_templates import KEY_PHRASES
from wordweir.llm.tokenizing import get_tokenizer_path

pytestmark = pytest.mark.usefixtures("vocabularies")

EXACT_JOBS = {
    queries.substring_dedup: statements.REPEATED_PASSAGES,
    queries.embedding_near_dedup: statements.SIMILAR_VECTOR_GROUPS,
    queries.minhash_near_dedup: statements.NEAR_DUPLICATE_GROUPS,
    queries.exact_dedup: statements.IDENTICAL_TEXT_GROUPS,
}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture
def results(spark, small_dir, texts):
    """Return a function that runs a one-row-per-document job and pairs each row with its text."""

    def run_job(job):
        rows = job(spark, small_dir).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return [(row, texts[row.doc_id]) for row in rows]

    return run_job


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(spark, small_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.register(table, pq.read_table(f"{small_dir}/{table}.parquet"))
        assert_same_rows(
            job(spark, small_dir), connection.sql(EXACT_JOBS[job]).to_arrow_table()
        )


def test_packs_all_tokens_into_near_minimal_number_of_sequences(
    spark, small_dir, texts
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    rows = queries.pack_sequences(spark, small_dir).collect()
    n_tokens = sum(map(len, ids.values()))
    assert all(
        zlib.crc32(ids[x.doc_id][x.start : x.start + 2048]) == x.ids_crc32 for x in rows
    )
    assert sum(row.length for row in rows) == n_tokens
    assert len({row.sequence_id for row in rows}) <= n_tokens // 2048 + 2


def test_round_trip_digests_match_tiktoken(results):
    ranks = parse_ranks(Path(get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes())
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row, text in results(queries.byte_bpe_round_trip):
        ids = encoding.encode_ordinary(text)
        assert row[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(text))


def test_quality_predictions_match_labels(results, small_dir):
    labels = {
        x["doc_id"]: x for x in pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    }
    is_correct = []
    for row, text in results(queries.quality_rules):
        assert row[1:7] == test_quality.reference_quality_stats(text) and not (
            row.base_failed and row.kept
        )
        if row.doc_id in labels and not row.base_failed:
            is_correct.append(row.kept == labels[row.doc_id]["quality"])
    assert np.mean(is_correct) > 0.99


def test_license_scan_finds_every_key_phrase(results):
    for row, text in results(queries.license_scan):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.encode().lower().decode())
        matches = {
            position: label
            for phrase, label in KEY_PHRASES.items()
            for position in range(len(words))
            if words[position : position + len(phrase.split())] == phrase.split()
        }
        position_range = (min(matches, default=None), max(matches, default=None))
        assert row[1:6] == (
            len(words),
            len(matches),
            *position_range,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")} and 0 <= row.score <= 1
