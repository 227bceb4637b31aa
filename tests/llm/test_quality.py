from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import count_rows, generate_words, table, reference_split_words
from wordweir.llm.isolation_forest import IsolationForest
from wordweir.llm.quality import QualityModel

LABEL_SCHEMA = "doc_id long, quality int"
STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_stats(text):
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_outliers_have_higher_anomaly_scores():
    inliers = np.random.default_rng(0).normal(0.2, 0.03, size=(500, 3)) * [1, 1, 0]
    forest = IsolationForest.fit(inliers)
    outliers = np.array([[0.8, 0.2, 0], [0.2, 0.2, 0.6]])
    assert forest.score(outliers).min() > forest.score(inliers).max()


def test_falls_back_to_base_rules_without_labels(spark, docs, documents):
    model = QualityModel.fit(
        docs, spark.createDataFrame([(1, None), (None, 0)], LABEL_SCHEMA)
    )
    assert count_rows(model.assess(docs), "doc_id", *STAT_COLUMNS, "kept") == Counter(
        (doc_id, *stats, not stats[-1])
        for doc_id, text in documents
        for stats in [reference_quality_stats(text)]
    )
    filtered = model.keep(docs)
    assert filtered.columns == docs.columns
    assert count_rows(filtered, "doc_id", "text", "kept") == Counter(
        (*row, "own") for row in documents if not reference_quality_stats(row[1])[-1]
    )


def test_rejects_low_quality_held_out_rows_that_pass_base_rules(spark):
    # Every fourth text is deliberately corrupted in one of four ways.
    corruptions = [" | ".join, "### ".join]
    corruptions += [
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(sorted(words * 2)),
    ]
    formatters = [" ".join if i % 4 else corruptions[i // 4 % 4] for i in range(400)]
    documents = [
        (i, formatter(generate_words(i, 15 + i % 90)))
        for i, formatter in enumerate(formatters)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(200)] + [(1, 0), (2, 1), (5000, 0)]
    docs = table(spark, documents)
    model = QualityModel.fit(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), sample_size=100
    )
    rows = model.assess(docs.filter("doc_id >= 200")).collect()
    assert sum(row.base_failed for row in rows) < 5
    assert np.mean([row.kept == (row.doc_id % 4 > 0) for row in rows]) == pytest.approx(
        1, abs=0.01
    )


def test_empty_input_returns_no_predictions(spark, no_docs):
    model = QualityModel.fit(no_docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert model.assess(no_docs).collect() == []
