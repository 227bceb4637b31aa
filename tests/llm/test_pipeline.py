"""Tests for the corpus pipeline. The documents and the email address in them are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_words, table
from wordweir.llm.tokenizing import get_tokenizer_path
from wordweir.session import write_and_read

pytestmark = pytest.mark.usefixtures("vocabularies")


def write_tables(spark, data_dir, documents, labels):
    docs = table(spark, documents).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {i: " ".join(generate_words(i, 100)) for i in range(40)}
    low_quality = {i: " | ".join(generate_words(i, 100)) for i in range(40, 46)}
    unique_text = " ".join(generate_words(90, 80))
    repeated_passage = " ".join(generate_words(3, 60))
    injected = {
        50: None,
        51: clean[1],
        52: f"{clean[2]} more",
        53: f"{unique_text} {repeated_passage}",
        54: " ".join(
            [*generate_words(91, 30), "someone@example.org", *generate_words(92, 30)]
        ),
    }
    labels = [(i, int(i in clean)) for i in range(10, 44)]
    write_tables(spark, tmp_path, (clean | low_quality | injected).items(), labels)

    expected = clean | {
        53: unique_text,
        54: injected[54].replace("someone@example.org", "[EMAIL]"),
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(
        (x.doc_id, np.frombuffer(x.token_ids, "<u4").tolist()) for x in pieces
    ) == [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 0])
        for doc_id, text in expected.items()
    ]


def test_each_stage_handles_edge_cases_and_preserves_schema(spark, documents, tmp_path):
    docs = write_tables(spark, tmp_path, documents, [(1, None), (None, 1)])
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = write_and_read(stage(spark, docs, str(tmp_path)))
        rows = result.collect()
        assert result.dtypes == docs.dtypes
        assert all(
            row[column] == "own" for row in rows for column in CONFLICTING_COLUMNS
        )
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        dropped[name] = Counter(row[0] for row in documents) - Counter(
            row.doc_id for row in rows
        )
    assert dropped == {
        "quality_rules": Counter([20, 21, 22, 23, 24, 26, 30, 31, 35, 36]),
        "minhash_near_dedup": Counter([5, 24, 29, 33, 35, 35, 2**62]),
        "substring_dedup": Counter([33, 2**62, None]),
        "personal_data": Counter(),
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
