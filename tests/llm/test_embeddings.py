from collections import Counter
from itertools import combinations
from math import inf, isfinite, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import count_rows, reference_components
from wordweir.llm import embeddings
from wordweir.llm.embeddings import group_similar_vectors
from wordweir.llm.quantizer import Quantizer

SCHEMA = "vec_id long, embedding array<double>, label int"
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def reference_vector_groups(rows):
    def normalize(vec_id, values, label):
        is_valid = values and all(x is not None and isfinite(x) for x in values)
        if None in (vec_id, label) or not is_valid or not any(values):
            return None
        scaled = np.array(values) / np.abs(values).max()
        return scaled / np.linalg.norm(scaled)

    unit_vectors = {
        i: vector
        for i, row in enumerate(rows)
        if (vector := normalize(*row)) is not None
    }
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(unit_vectors.items(), 2)
        if rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= 0.98
    ]
    degrees = Counter(i for edge in edges for i in edge)
    component_ids = reference_components(
        {row[0] for row in rows}, ((rows[i][0], rows[j][0]) for i, j in edges)
    )
    ids = (row[0] for row in rows)
    return Counter(
        (x, degrees[i], component_ids[x], component_ids[x] == x)
        for i, x in enumerate(ids)
    )


def test_finds_all_pairs_near_threshold_across_inverted_lists_and_slices(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(120, 14))
    # One cluster holds a third of the vectors. Most intra-cluster cosine similarities are near 0.98.
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(120, size=400)])
    vectors = centroids[cluster_ids] + rng.normal(scale=0.14, size=(600, 14))
    ids = rng.permutation(600).tolist()
    rows = list(zip(ids, vectors.tolist(), (cluster_ids % 2).tolist()))
    expected = reference_vector_groups(rows)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 400

    vectors_df = spark.createDataFrame(rows, SCHEMA)
    groups_df = group_similar_vectors(vectors_df, sample_size=150, slice_size=16)
    assert count_rows(groups_df, *COLUMNS) == expected


@pytest.mark.parametrize("max_probes, least_recall", [(None, 1), (2, 0.9)])
def test_shuffles_high_dim_vectors_once_per_cell_and_reranks_only_candidates(
    spark, tmp_path, monkeypatch, max_probes, least_recall
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 768))
    vectors[:200] = vectors[-200:] + rng.normal(scale=0.18, size=(200, 768))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.98).sum(1) - 1
    assert expected.sum() > 390

    shuffle_stats = {}
    original_in_tiles = embeddings._in_tiles

    def spy_in_tiles(assignments_df, key_col, *sizes):
        probe_count_expr = "sum(size(probes)) FILTER (WHERE NOT is_member)"
        shuffle_stats[key_col] = assignments_df.selectExpr(
            "count(embedding) n_vectors", f"{probe_count_expr} n"
        ).first()
        return original_in_tiles(assignments_df, key_col, *sizes)

    monkeypatch.setattr(embeddings, "_in_tiles", spy_in_tiles)
    table = pa.table(
        {"vec_id": range(2000), "embedding": list(vectors), "label": [0] * 2000}
    )
    pq.write_table(table, tmp_path / "vectors.parquet")
    groups_df = group_similar_vectors(
        spark.read.parquet(str(tmp_path)), 0.98, 600, 128, max_probes
    )
    actual = groups_df.sort("vec_id").toArrow()["n_links"].to_numpy()
    assert (actual <= expected).all() and actual.sum() >= least_recall * expected.sum()
    # The quantized codes occupy two cells regardless of the number of probes.
    assert shuffle_stats["cell"].n_vectors <= 2 * 2000
    assert (
        shuffle_stats["cell"].n <= 2 * 2000
        if max_probes
        else shuffle_stats["cell"].n > 20 * 2000
    )
    assert shuffle_stats["list_no"].n_vectors <= 2 * 400


def test_invalid_vectors_are_unmatched_and_duplicates_match(crowded_spark):
    valid_vector = [1.0, 2.0, 3.0]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, nan, 3.0],
        [inf, 2.0, 3.0],
        [*valid_vector, 0.0],
    ]
    rows = [
        (10 + i, values, 1) for i, values in enumerate(edge_cases[:-1] + edge_cases)
    ]
    rows += [
        (5, valid_vector, 1),
        (5, valid_vector, 1),
        (6, valid_vector, 1),
        (4, [1e300, 2e300, 3.1e300], 1),
    ]
    rows += [
        (7, valid_vector, 2),
        (8, valid_vector, None),
        (9, valid_vector, None),
        (None, valid_vector, 1),
    ]
    rows += [(3, [-1.0, -2.0, -3.0], 1)]
    vectors_df = crowded_spark.createDataFrame(rows, SCHEMA)
    vectors_df = vectors_df.selectExpr("*", "0 AS hash_1", "0 AS node")
    assert count_rows(
        group_similar_vectors(vectors_df), *COLUMNS
    ) == reference_vector_groups(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_input_without_valid_vectors_has_no_matches(spark, rows):
    groups_df = group_similar_vectors(spark.createDataFrame(rows, SCHEMA))
    assert count_rows(groups_df, *COLUMNS) == reference_vector_groups(rows)


def test_list_probing_and_distance_tables_prune_most_pairs():
    points = np.random.default_rng(1).normal(size=(3000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    quantizer = Quantizer.fit(points[:2000], 64)
    list_ids, codes, errors = quantizer.encode(points)
    assert quantizer.lists_within(points, list_ids, 0.1).mean() < 0.2

    is_member = list_ids == 0
    approx_distances = quantizer.asymmetric_distances(points, 0, codes[is_member])
    exact_distances = np.linalg.norm(points[is_member, None] - points, axis=2)
    assert (
        np.abs(approx_distances - exact_distances) <= errors[is_member, None] + 1e-3
    ).all()
    assert (approx_distances <= 0.2 + errors[is_member, None]).mean() < 0.001
