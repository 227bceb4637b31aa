"""Detect redundant queries: equivalent, subsumed, or overlapping in their results."""

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns
from wordweir.functions.sql import Sql, fingerprint
from wordweir.operators.matching import FormIndex
from wordweir.scaling.joins import Measured, lookup_join, measure
from wordweir.session import materialize, write_and_read


def select_canonical_queries(forms: DataFrame) -> DataFrame:
    """Deduplicate queries by ``form``, keeping the lowest ``query_id``."""
    return aggregate_by(forms, ["form"], query_id="min(query_id)")


def group_equivalent_queries(forms: DataFrame) -> DataFrame:
    """Group queries by form and return each query's ``canonical_id`` and ``group_size``."""
    labelled = forms.selectExpr("query_id", f"{fingerprint('form')} AS label")
    return _with_group_id_and_size(labelled).toDF(
        "query_id", "canonical_id", "group_size"
    )


def find_subsumed_queries(forms: DataFrame) -> DataFrame:
    """Find pairs where one canonical form is a proper subset of another.

    Returns ``broad_id, narrow_id, n_extra``. Reuses reverse search by treating each form as a
    document whose tokens are its clauses.
    """
    narrow = materialize(
        select_canonical_queries(forms).selectExpr(
            "query_id AS narrow_id",
            "transform(form, clause -> array_join(clause, ' ')) AS tokens",
            "size(form) AS narrow_size",
        )
    )
    broad = narrow.selectExpr(
        "narrow_id AS broad_id",
        "transform(tokens, clause -> array(clause)) AS form",
        "narrow_size AS broad_size",
    )
    return (
        FormIndex(broad, narrow, "narrow_id")
        .matches(["narrow_size"])
        .selectExpr("broad_id", "narrow_id", "narrow_size - broad_size AS n_extra")
        .filter("n_extra > 0")
    )


def find_overlapping_queries(matches: DataFrame) -> DataFrame:
    """Find all query pairs whose ``msg_id`` sets have a Jaccard similarity of at least 0.5.

    Such sets a and b share at least (|a| + |b|) / 3 documents. With documents sorted by ascending
    match count, at least that many must remain in both sets from their first common document on.
    Candidate pairs are therefore generated only from each query's prefix (prefix filtering), so a
    document that matches many queries sorts too late to pair them all. Candidates are then
    verified by exact counts, using joins on a numeric surrogate key instead of the long query id.
    """
    measured_matches = measure(matches.select("query_id", "msg_id"))
    query_ids = measured_matches.rows.select("query_id").distinct()
    surrogate_keys = measure(
        with_columns(query_ids, no="monotonically_increasing_id()")
    )
    keyed_matches = lookup_join(measured_matches.rows, surrogate_keys, ["query_id"])
    weighted_matches = measure(
        _collapse_equivalent_documents(
            keyed_matches.selectExpr("no AS query_id", "msg_id")
        )
    )
    shared_matches = weighted_matches.rows.filter("fanout > 1")
    small_matches = shared_matches.selectExpr(
        "query_id AS small_id", "msg_id", "weight"
    )
    large_matches = weighted_matches.derive(
        shared_matches.selectExpr("query_id AS large_id", "msg_id")
    )
    candidate_matches = lookup_join(
        small_matches,
        measure(_generate_candidate_pairs(weighted_matches)),
        ["small_id"],
    )
    intersection_sizes = aggregate_by(
        lookup_join(
            candidate_matches,
            large_matches,
            ["large_id", "msg_id"],
            "semi",
            costly=True,
        ),
        ["small_id", "large_id", "both_sizes"],
        n_common="sum(weight)",
    )
    pairs = intersection_sizes.filter("3 * n_common >= both_sizes")
    for side in ("small", "large"):
        id_lookup = surrogate_keys.derive(surrogate_keys.rows.toDF(side, f"{side}_id"))
        pairs = lookup_join(pairs, id_lookup, [f"{side}_id"], costly=True)
    return pairs.selectExpr(
        "least(small, large) AS query_a",
        "greatest(small, large) AS query_b",
        "n_common",
        "both_sizes - n_common AS n_either",
        "n_common / n_either AS jaccard",
    )


def build_overlap_edges(matches: DataFrame) -> DataFrame:
    """Build a smaller edge list with the same connectivity as ``find_overlapping_queries``.

    Queries with identical match sets are linked to one representative (the lowest id) instead of
    pairwise, and only representatives are compared with each other.
    """
    measured_matches = measure(matches)
    fingerprint_aggs = _set_fingerprint_aggs("msg_id")
    fingerprints = aggregate_by(
        measured_matches.rows,
        ["query_id"],
        label=f"({', '.join(fingerprint_aggs.values())})",
    )
    duplicate_edges = materialize(
        _with_group_id_and_size(fingerprints).select("query_id", "lowest_id")
    )
    representatives = measured_matches.reduced(
        duplicate_edges.filter("query_id = lowest_id").select("query_id")
    )
    overlaps = find_overlapping_queries(
        lookup_join(measured_matches.rows, representatives, ["query_id"], "semi")
    )
    return duplicate_edges.union(overlaps.select("query_a", "query_b"))


def find_query_families(queries: DataFrame, edge_list: DataFrame) -> DataFrame:
    """Return the ``family_id`` and ``family_size`` of each query's connected component.

    ``edge_list`` has two columns of query ids. Each iteration merges every node into its
    lowest-ranked neighbour under a new pseudo-random order, which shrinks any graph, including
    long chains, by a constant fraction on average (randomised contraction). Iteration stops when
    no edges remain.
    """
    labels = queries.selectExpr("query_id", "query_id AS label")
    remaining_edges, iteration = edge_list.toDF("a", "b"), 0
    while (
        edges := measure(remaining_edges.filter("a <> b").distinct(), n="count(*)")
    ).facts["n"]:
        ranked_endpoints = ", ".join(
            f"(xxhash64({endpoint}, {iteration}) AS rank, {endpoint} AS node)"
            for endpoint in "ab"
        )
        candidates = edges.rows.selectExpr(
            "explode(array(a, b)) AS node", f"least({ranked_endpoints}) AS offer"
        )
        merges = edges.derive(
            write_and_read(aggregate_by(candidates, ["node"], target="min(offer).node"))
        )
        labels = _relabel(labels, "label", merges)
        remaining_edges = _relabel(_relabel(edges.rows, "a", merges), "b", merges)
        iteration += 1
    return _with_group_id_and_size(labels).toDF("query_id", "family_id", "family_size")


def _relabel(df: DataFrame, column: str, merges: Measured) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    targets = merges.derive(merges.rows.withColumnRenamed("node", column))
    joined = lookup_join(df, targets, [column], "left", costly=True)
    return with_columns(joined, **{column: f"coalesce(target, {column})"}).drop(
        "target"
    )


def _with_group_id_and_size(labelled: DataFrame) -> DataFrame:
    """Return each ``query_id`` with the lowest id and the size of its ``label`` group."""
    measured = measure(labelled)
    groups = aggregate_by(
        measured.rows, ["label"], lowest_id="min(query_id)", size="count(*)"
    )
    joined = lookup_join(measured.rows, measured.derive(groups), ["label"])
    return joined.select("query_id", "lowest_id", "size")


def _set_fingerprint_aggs(column: str) -> dict[str, Sql]:
    """Return two aggregates that form a 128-bit set fingerprint without collecting the set."""
    return {f"half{salt}": f"bit_xor(xxhash64({column}, {salt}))" for salt in (0, 1)}


def _collapse_equivalent_documents(matches: DataFrame) -> DataFrame:
    """Deduplicate documents that match the same set of queries.

    Returns ``query_id, msg_id, fanout, weight``. Each remaining document represents the ``weight``
    documents that match the same ``fanout`` queries.
    """
    measured_matches = measure(matches.select("query_id", "msg_id"))
    fingerprint_aggs = _set_fingerprint_aggs("query_id")
    documents = aggregate_by(
        measured_matches.rows, ["msg_id"], fanout="count(*)", **fingerprint_aggs
    )
    representatives = aggregate_by(
        documents,
        ["fanout", *fingerprint_aggs],
        msg_id="min(msg_id)",
        weight="count(*)",
    )
    return lookup_join(
        measured_matches.rows,
        measured_matches.reduced(representatives.drop(*fingerprint_aggs)),
        ["msg_id"],
    )


def _generate_candidate_pairs(weighted_matches: Measured) -> DataFrame:
    """Generate query pairs whose prefixes share a document, with the smaller query first.

    Documents with equal fanout are bucketed at one position in the sort order. This can only add
    candidates, and each query's window then holds one row per distinct fanout instead of per match.
    """
    bucket_keys = ["query_id", "fanout"]
    prefix_buckets = (
        aggregate_by(weighted_matches.rows, bucket_keys, n="sum(weight)")
        .selectExpr(
            *bucket_keys,
            "sum(n) OVER (PARTITION BY query_id) AS size",
            "sum(n) OVER (PARTITION BY query_id ORDER BY fanout DESC) AS remaining",
        )
        .filter("fanout > 1 AND 2 * remaining >= size")
    )
    joined = lookup_join(
        weighted_matches.rows.filter("fanout > 1"),
        weighted_matches.reduced(prefix_buckets),
        bucket_keys,
    )
    prefixes = materialize(joined.select("msg_id", "query_id", "size", "remaining"))
    small_prefixes = prefixes.filter("3 * remaining >= 2 * size").toDF(
        "msg_id", "small_id", "small_size", "small_remaining"
    )
    return (
        lookup_join(prefixes, weighted_matches.derive(small_prefixes), ["msg_id"])
        .filter("small_size < size OR (small_size = size AND small_id < query_id)")
        .filter("3 * least(small_remaining, remaining) >= small_size + size")
        .selectExpr(
            "small_id", "query_id AS large_id", "small_size + size AS both_sizes"
        )
        .distinct()
    )
