"""Near-duplicate embedding detection using product quantisation and exact cosine reranking.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. If two vectors in
different inverted lists are within that radius, one of them is within half the radius of the
boundary between the lists, so probing only those lists finds every pair. The error of an
approximate distance is bounded by the code's known quantisation error, so filtering with the
lookup tables loses no matches either.

The search has two passes. In the first, each task holds the codes of many lists and receives a
query once, regardless of how many of those lists it probes. It emits the vectors that have
candidates rather than the pairs, whose number is quadratic in a large cluster of near-duplicates.
Only those vectors are shuffled for reranking in the second pass.
"""

from functools import partial
from itertools import product
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, expr

from wordweir.frames import repartition_small_input, aggregate_by, with_columns
from wordweir.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    to_list_array,
)
from wordweir.llm.blocks import Batches, map_batches
from wordweir.llm.components import connected_components, local_components
from wordweir.llm.parcels import group_indices_by_bucket
from wordweir.llm.quantizer import SUBSPACE_SIZE, Quantizer
from wordweir.llm.sampling import bounded_sample
from wordweir.scaling.joins import lookup_join, measure, salted_join
from wordweir.session import write_and_read

_IS_VALID_VECTOR = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))
"""
# Allows for rounding error in the single-precision lookup tables.
_TOLERANCE = 2e-3
_SAMPLES_PER_LIST = 8
_VECTORS_PER_CHUNK = 512
_CODES_PER_CHUNK = 4096
# Codes and queries per search task, as multiples of the number of vectors per rerank task.
_CODES_PER_VECTOR, _QUERIES_PER_VECTOR = 16, 4
_VECTOR_KEY_COLUMNS = ["hash_1", "hash_2"]
_SHORTLIST_SCHEMA = "hash_1 long, hash_2 long, list_no int, is_member boolean"
_LINK_SCHEMA = "hash_1 long, hash_2 long, vec_id long, n_links long, linked_id long"


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    sample_size: int = 32_768,
    slice_size: int = 2048,
    max_probes: int | None = None,
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``, and computes similarity in double precision.
    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` (the smallest id in
    the connected component) and ``kept`` (whether the row has that id).

    The quantiser is fitted on ``sample_size`` vectors, which affects only performance. Every
    distinct vector is indexed once. Each task reranks at most about ``slice_size`` vectors against
    the same number of queries.

    By default the search is exact, which can require probing most lists when there are hundreds of
    dimensions. ``max_probes`` limits the lists probed; it may reduce recall but never introduces
    false positives.

    Null, empty, zero and non-finite vectors are never linked, nor are rows with a null id or label,
    nor vectors of different dimensions. Duplicate rows are linked to each other, and rows with the
    same id share a component. Other columns are ignored, and empty input returns no rows.
    """
    if max_probes is not None and max_probes < 1:
        raise ValueError("a vector probes its own list at least")
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "concat(size(embedding), ' ', string(label)) AS peers",
        f"coalesce({_IS_VALID_VECTOR}, false) AS is_comparable",
    )
    rows = with_columns(
        rows,
        **{
            name: f"xxhash64('{name}', is_comparable, peers, embedding)"
            for name in _VECTOR_KEY_COLUMNS
        },
    )
    valid_rows = rows.filter("is_comparable")
    quantizer = vectors.sparkSession.sparkContext.broadcast(
        _fit(valid_rows, sample_size)
    )
    distinct = aggregate_by(
        repartition_small_input(valid_rows, *_VECTOR_KEY_COLUMNS),
        [*_VECTOR_KEY_COLUMNS, "peers", "embedding"],
        vec_id="min(vec_id)",
        n_copies="count(*)",
    )
    schema = f"{distinct.schema.toDDL()}, home int, probes array<int>, code binary, error double"
    encode = partial(_index, quantizer, _cosine_to_radius(threshold), max_probes)
    index = write_and_read(map_batches(distinct, encode, schema))
    candidates = _shortlist_candidates(
        index, quantizer, _cosine_to_radius(threshold), slice_size
    )
    matches = write_and_read(_rerank(candidates, quantizer, threshold, slice_size))

    counts = index.selectExpr(
        *_VECTOR_KEY_COLUMNS, "vec_id", "n_copies - 1 AS n_links"
    ).unionByName(matches.drop("linked_id"))
    totals = aggregate_by(
        counts, _VECTOR_KEY_COLUMNS, first_id="min(vec_id)", n_links="sum(n_links)"
    )
    ids = rows.select(*_VECTOR_KEY_COLUMNS, "vec_id")
    with_counts = write_and_read(salted_join(ids, totals, _VECTOR_KEY_COLUMNS, "left"))
    edges = matches.select("vec_id", "linked_id").union(
        with_counts.select("vec_id", "first_id")
    )
    return with_counts.join(
        connected_components(edges), expr("vec_id = node"), "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "node IS NULL AS kept",
    )


def _cosine_to_radius(threshold: float) -> float:
    return sqrt(max(2 - 2 * threshold, 0)) + _TOLERANCE


def _shortlist_candidates(
    index: DataFrame, quantizer: Broadcast, radius: float, slice_size: int
) -> DataFrame:
    """Return the indexed vectors that have an approximate match, with only the matching ``probes``.

    ``is_candidate`` is true if another vector's query matched this vector's code.
    """
    n_codes = slice_size * _CODES_PER_VECTOR
    n_queries = slice_size * _QUERIES_PER_VECTOR
    # Assign lists to cells round-robin. Cells are half full on average, so few need splitting.
    cell_counts = aggregate_by(
        index, ["peers"], n_cells=f"ceil(2 * count(*) / {n_codes})"
    )
    joined = lookup_join(
        index, measure(cell_counts.filter("n_cells > 1")), ["peers"], "left"
    )
    joined = joined.fillna(1, ["n_cells"])
    common_columns = [*_VECTOR_KEY_COLUMNS, "peers"]
    members = joined.selectExpr(
        *common_columns,
        "home % n_cells AS cell",
        "true AS is_member",
        "home",
        "code",
        "error",
    )
    cell_expr = "explode(array_distinct(transform(probes, no -> no % n_cells)))"
    queries = with_columns(joined, cell=cell_expr).selectExpr(
        *common_columns,
        "cell",
        "false AS is_member",
        "embedding",
        "filter(probes, no -> no % n_cells = cell) AS probes",
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_codes(quantizer.value, radius, tile)

    combined = members.unionByName(queries, allowMissingColumns=True)
    hits = aggregate_by(
        _in_tiles(combined, "cell", n_codes, n_queries).applyInArrow(
            search_tile, _SHORTLIST_SCHEMA
        ),
        _VECTOR_KEY_COLUMNS,
        probes="collect_set(list_no) FILTER (WHERE NOT is_member)",
        is_candidate="bool_or(is_member)",
    )
    return write_and_read(
        lookup_join(index.drop("probes"), measure(hits), _VECTOR_KEY_COLUMNS)
    )


def _rerank(
    candidates: DataFrame, quantizer: Broadcast, threshold: float, slice_size: int
) -> DataFrame:
    """Verify candidates, returning each linked vector's link count and component root per tile."""

    def rerank_tile(tile: pa.Table) -> pa.Table:
        return _link_similar_vectors(quantizer.value, threshold, tile)

    members = candidates.filter("is_candidate").selectExpr(
        "*", "home AS list_no", "true is_member"
    )
    combined = members.union(candidates.selectExpr("*", "explode(probes)", "false"))
    return _in_tiles(combined, "list_no", slice_size, slice_size).applyInArrow(
        rerank_tile, _LINK_SCHEMA
    )


def _in_tiles(
    visits: DataFrame, place: str, n_members: int, n_queries: int
) -> GroupedData:
    """Group rows by ``peers`` and the ``place`` column, splitting skewed groups into bounded tiles.

    Each query-member pair of a group appears in exactly one tile.
    """
    keys = ["peers", place]
    skewed_keys = aggregate_by(
        visits,
        keys,
        member_slices=f"greatest(ceil(count_if(is_member) / {n_members}), 1)",
        query_slices=f"greatest(ceil(count_if(NOT is_member) / {n_queries}), 1)",
    ).filter("member_slices + query_slices > 2")
    sliced = lookup_join(visits, measure(skewed_keys), keys, "left")
    # Replicate each member to every query slice, and each query to every member slice.
    tiles_expr = """if(is_member,
        transform(sequence(0L, query_slices - 1), y -> struct(pmod(hash_2, member_slices) AS x, y)),
        transform(sequence(0L, member_slices - 1), x -> struct(x, pmod(hash_1, query_slices) AS y))
    )"""
    sliced = sliced.fillna(1, ["member_slices", "query_slices"])
    return sliced.selectExpr(*visits.columns, f"inline({tiles_expr})").groupBy(
        *keys, "x", "y"
    )


def _fit(rows: DataFrame, sample_size: int) -> Quantizer | None:
    # Deduplicate before sampling so that frequently repeated vectors are not oversampled.
    group_keys = ["hash_1", "peers", "size(embedding) AS size"]
    distinct = write_and_read(aggregate_by(rows, group_keys, vec_id="min(vec_id)"))
    group_sizes = aggregate_by(distinct, ["peers", "size"], n_vectors="count(*)")
    max_group_size, max_dim = group_sizes.selectExpr(
        "max(n_vectors)", "max(size)"
    ).first()
    if not max_group_size:
        return None
    ids = bounded_sample(distinct.select("hash_1", "vec_id"), "hash_1", sample_size)
    sampled_rows = rows.join(
        broadcast(rows.sparkSession.createDataFrame(ids)), ids.column_names, "semi"
    )
    sample = (
        sampled_rows.select("hash_1", "embedding")
        .orderBy("hash_1")
        .limit(sample_size)
        .toArrow()
    )
    n_lists = max(min(isqrt(max_group_size), len(sample) // _SAMPLES_PER_LIST), 1)
    vectors, norms = _to_padded_matrix(
        sample["embedding"], max_dim + -max_dim % SUBSPACE_SIZE
    )
    return Quantizer.fit(vectors / norms[:, None], n_lists)


def _index(
    quantizer: Broadcast, radius: float, most: int | None, batches: Batches
) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_CHUNK):
            rows = batch[start : start + _VECTORS_PER_CHUNK]
            vectors, norms = _to_padded_matrix(
                rows["embedding"], quantizer.value.centroids.shape[1]
            )
            unit_vectors = vectors / norms[:, None]
            list_ids, codes, errors = quantizer.value.encode(unit_vectors)
            is_probed = quantizer.value.lists_within(
                unit_vectors, list_ids, radius / 2, most
            )
            probes = np.nonzero(is_probed)[1].astype(np.int32)
            index_columns = {
                "home": list_ids.astype(np.int32),
                "probes": to_list_array(probes, lengths_to_offsets(is_probed.sum(1))),
                "code": to_binary_array(
                    codes.ravel(), np.arange(len(rows) + 1) * codes.shape[1]
                ),
                "error": errors,
            }
            yield pa.record_batch(
                dict(zip(rows.schema.names, rows.columns)) | index_columns
            )


def _search_codes(quantizer: Quantizer, radius: float, tile: pa.Table) -> pa.Table:
    """Return the members and probes of a tile that may have a match within ``radius``."""
    rows = pa.concat_batches(tile.to_batches())
    members, queries = rows.filter(rows["is_member"]), rows.filter(
        pc.invert(rows["is_member"])
    )
    member_lists = members["home"].to_numpy()
    probed_lists = pc.list_flatten(queries["probes"]).to_numpy()
    probe_to_query = pc.list_parent_indices(queries["probes"]).to_numpy()
    member_matched = np.zeros(len(member_lists), bool)
    probe_matched = np.zeros(len(probed_lists), bool)
    if len(members) and len(queries):
        vectors, norms = _to_padded_matrix(
            queries["embedding"], quantizer.centroids.shape[1]
        )
        vectors /= norms[:, None]
        codes = from_binary_array(members["code"])[0].reshape(len(members), -1)
        cutoffs = radius + members["error"].to_numpy()
        members_by_list = dict(group_indices_by_bucket(member_lists))
        member_hashes = members["hash_1"].to_numpy()
        query_hashes = queries["hash_1"].to_numpy()
        for list_no, probes in group_indices_by_bucket(probed_lists):
            member_chunks = _split_into_chunks(
                members_by_list.get(list_no, member_lists[:0]), _CODES_PER_CHUNK
            )
            for member_idx, probe_idx in product(
                member_chunks, _split_into_chunks(probes, _VECTORS_PER_CHUNK)
            ):
                query_idx = probe_to_query[probe_idx]
                distances = quantizer.asymmetric_distances(
                    vectors[query_idx], list_no, codes[member_idx]
                )
                is_distinct = member_hashes[member_idx, None] != query_hashes[query_idx]
                is_candidate = is_distinct & (distances <= cutoffs[member_idx, None])
                member_matched[member_idx] |= is_candidate.any(1)
                probe_matched[probe_idx] |= is_candidate.any(0)
    members, queries = (
        side.select([*_VECTOR_KEY_COLUMNS, "is_member"]) for side in (members, queries)
    )
    matched_batches = [
        members.filter(member_matched),
        queries.take(probe_to_query[probe_matched]),
    ]
    list_ids = np.concatenate(
        [member_lists[member_matched], probed_lists[probe_matched]]
    )
    return pa.Table.from_batches(matched_batches).append_column("list_no", [list_ids])


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _link_similar_vectors(
    quantizer: Quantizer, threshold: float, tile: pa.Table
) -> pa.Table:
    """Count the links between a tile's queries and members, and build their spanning forest."""
    rows = pa.concat_batches(tile.sort_by("vec_id").to_batches())
    is_member = rows["is_member"].to_numpy(zero_copy_only=False)
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    vectors, norms = _to_padded_matrix(rows["embedding"], quantizer.centroids.shape[1])
    codes = from_binary_array(rows["code"])[0].reshape(len(rows), -1)[members]
    cutoffs = _cosine_to_radius(threshold) + rows["error"].to_numpy()[members, None]
    hashes, list_ids, n_copies = (
        rows[name].to_numpy() for name in ("hash_1", "home", "n_copies")
    )
    is_probed = np.zeros((len(rows), len(quantizer.centroids)), bool)
    is_probed[
        pc.list_parent_indices(rows["probes"]), pc.list_flatten(rows["probes"])
    ] = True

    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for query_chunk in _split_into_chunks(queries, _VECTORS_PER_CHUNK):
        unit_vectors = vectors[query_chunk] / norms[query_chunk, None]
        distances = quantizer.asymmetric_distances(
            unit_vectors, rows["list_no"][0].as_py(), codes
        )
        member, query = np.nonzero(distances <= cutoffs)
        member = members[member]
        query = query_chunk[query]
        # Vectors that probe each other's lists are paired twice, so keep only one direction.
        is_canonical = (hashes[query] < hashes[member]) | ~is_probed[
            member, list_ids[query]
        ]
        member = member[is_canonical]
        query = query[is_canonical]
        is_link = (
            _pair_dot_products(vectors, member, query) / (norms[member] * norms[query])
            >= threshold
        )
        member, query = member[is_link], query[is_link]
        np.add.at(n_links, member, n_copies[query])
        np.add.at(n_links, query, n_copies[member])
        roots = local_components(len(rows), roots[member], roots[query])[roots]

    columns = {name: rows[name] for name in (*_VECTOR_KEY_COLUMNS, "vec_id")}
    columns |= {"n_links": n_links, "linked_id": rows["vec_id"].take(roots)}
    return pa.table(columns).filter(n_links > 0)


def _pair_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's dot product with one matrix multiplication over the distinct vectors."""
    (rows, row_idx), (columns, column_idx) = np.unique_inverse(left), np.unique_inverse(
        right
    )
    return (vectors[rows] @ vectors[columns].T)[row_idx, column_idx]


def _to_padded_matrix(embeddings: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded float64 matrix and its row norms.

    Each row is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    vectors = np.zeros((len(lengths), size))
    vectors[np.arange(size) < lengths[:, None]] = pc.list_flatten(embeddings).to_numpy()
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return vectors, np.linalg.norm(vectors, axis=1)
