"""Pre-search: generate the candidate queries to verify for each document.

Joining documents and queries on every shared token grows with the product of their row counts,
because common tokens occur in a fixed fraction of both. Each query is therefore indexed only by its
*anchors*, the rarest tokens of which every match must contain one, and is then verified against the
full document. If even the rarest token is a hot anchor shared by many queries, as with frequent
word pairs, those queries are indexed by a composite key of the anchor and a second token.

When the query table is too large to broadcast, the queries with the most candidate documents are
still broadcast, up to the size limit. Only the rest, whose anchors are rare, use a shuffle join.
Before that shuffle, each document is pruned to the tokens that an anchor's queries reference.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from wordweir.frames import (
    Transform,
    aggregate_by,
    with_columns,
    with_expensive_columns,
)
from wordweir.functions.sql import Sql, let
from wordweir.operators.documents import build_postings
from wordweir.operators.queries import terms_to_clauses
from wordweir.scaling.bloom import BloomFilter, with_key_bits
from wordweir.scaling.joins import (
    Measured,
    lookup_join,
    measure,
    narrowed,
    salted_join,
    split_for_broadcast,
)
from wordweir.scaling.ordering import top
from wordweir.session import (
    mark_materialized,
    run_concurrently,
    materialize,
    write_and_read,
)

# Wildcard trigger for queries that can't be pre-filtered by token. It matches every document.
ANY_TOKEN = "''"

_SIGNATURE_HASHES = range(3)
# An anchor with more probes than this is hot. Its probes with few guards are indexed by token pair.
_HOT_ANCHOR_THRESHOLD = 32
_IS_PAIRABLE = "size(guards) BETWEEN 1 AND 8"
# Cap on the broadcast table of hottest anchors. Any others stay indexed by a single token.
_MAX_HOT_ANCHORS = 1_000_000
# One token pair lookup costs about as much as scanning this many probes of an anchor.
_PROBES_PER_PAIR = 2
# Sentinel secondary join keys: one for probes indexed by their anchor only, and one that lets a long
# document scan all pair-indexed probes of an anchor. Real tokens are never empty or a space.
_ALONE, _WHOLE_CROWD = "''", "' '"
# The document array columns that can be pruned, mapped to the token expression for one ``item``.
_TOKEN_EXPR_BY_COLUMN = {"tokens": "item", "occurrences": "item.token"}
# Documents up to the first size are pruned. A pruned document or a probe up to the second is inlined
# in each of its anchor rows. Anything larger is joined by id, which avoids quadratic cost.
_SHORT_DOCUMENT, _FEW_TOKENS = 128, 8


def materialize_search_inputs(
    documents: DataFrame, queries: DataFrame, /, **metrics: Sql
) -> tuple[DataFrame, Measured]:
    """Materialize both search inputs, which are read more than once, and measure the queries."""
    tasks = (
        lambda: materialize_documents(documents),
        lambda: measure(queries, **metrics),
    )
    return tuple(run_concurrently(documents.sparkSession, *tasks))


def materialize_documents(documents: DataFrame) -> DataFrame:
    """Materialize documents, in columnar format if they have ``text`` so token scans can skip it."""
    return (
        write_and_read(documents)
        if "text" in documents.columns
        else materialize(documents)
    )


def join_on_tokens(documents: DataFrame, table: Measured, key: str) -> DataFrame:
    """Join a table with a ``token`` column to the keys of the documents that contain that token."""
    # A salted join reads its input twice.
    source = documents if table.is_small else materialize(documents)
    return lookup_join(build_postings(source, key), table, ["token"])


def with_document_frequencies(
    queries: Measured, key: str, tokens: Sql, documents: DataFrame
) -> DataFrame:
    """Add ``frequency``, a map from each of a query's ``tokens`` to its document frequency.

    Rows with the same ``key`` must be identical and are deduplicated, so each group collects only
    one query's tokens. Queries without tokens are dropped.
    """
    exploded = queries.rows.selectExpr(
        "*", f"posexplode({tokens}) AS (_no, token)"
    ).selectExpr(
        key,
        "token",
        f"if(_no = 0, struct({', '.join(queries.rows.columns)}), NULL) AS query",
    )
    postings = build_postings(documents)
    query_tokens = exploded.select("token")
    query_tokens = (
        queries.derive(query_tokens)
        if queries.is_small
        else measure(query_tokens.distinct())
    )
    if query_tokens.is_small:
        postings = lookup_join(postings, query_tokens, ["token"], "semi")
    else:
        postings = narrowed(postings, query_tokens, ["token"])
    counts = query_tokens.derive(aggregate_by(postings, ["token"], n="count(*)"))
    return aggregate_by(
        lookup_join(exploded, counts, ["token"], "left"),
        [key],
        query="any_value(query, true)",
        frequency="map_from_entries(collect_set((token, coalesce(n, 0))))",
    ).selectExpr("query.*", "frequency")


def total_document_frequency(tokens: Sql) -> Sql:
    """Sum the tokens' document frequencies, an upper bound on the documents their clause matches."""
    return f"aggregate({tokens}, 0L, (total, token) -> total + frequency[token])"


def hits(alternatives: Sql) -> Sql:
    """Check whether the document's ``tokens`` contain any of a clause's alternatives."""
    return f"""if(size({alternatives}) = 1,
                  array_contains(tokens, get({alternatives}, 0)),
                  arrays_overlap(tokens, {alternatives}))"""


def generate_candidates(
    documents: DataFrame,
    probes: Measured,
    key: str,
    referenced_tokens: Sql | None = None,
) -> DataFrame:
    """Return one row per document and probe that share an anchor, with the columns of both.

    A probe has a unique ``form_id``, distinct ``anchors`` and ``guards``, and ``_reach``, the sum
    of its anchors' frequencies. If it has guards, the document must also contain one of them.

    ``referenced_tokens`` lists all tokens a probe depends on, including anchors and guards. If it is
    given, other tokens may be pruned from a pair's ``tokens`` and ``occurrences``.
    """
    splits = split_for_broadcast([probes], "_reach")
    return reduce(
        DataFrame.unionByName,
        (_generate_candidates(documents, x, key, referenced_tokens) for (x,) in splits),
    )


def match_and_join_owners(
    documents: DataFrame,
    probes: Measured,
    owners: Measured,
    verify: Transform,
    key: str,
    output_columns: Sequence[str],
    referenced_tokens: Sql,
) -> DataFrame:
    """Generate candidates, filter them with ``verify``, and join them to their form's ``owners``.

    Returns the key, the owners' columns, and ``output_columns``, which may include columns added by
    ``verify``. If the owner join needs a shuffle, text and array columns are joined back after it.
    """
    if not (probes.is_small and owners.is_small):
        probes, owners = _assign_numeric_form_ids(probes, owners)
    wide_columns = [
        name for name in _variable_width_columns(documents) if name in output_columns
    ]

    def match_split(probes: Measured, owners: Measured) -> DataFrame:
        owners, deferred_columns = owners.derive(owners.rows.drop("_reach")), (
            [] if owners.is_small else wide_columns
        )
        eager_columns = [
            name for name in output_columns if name not in deferred_columns
        ]
        projected = documents.select(
            [
                x
                for x in documents.columns
                if x in (key, *_TOKEN_EXPR_BY_COLUMN, *eager_columns)
            ]
        )
        form_matches = verify(
            _generate_candidates(projected, probes, key, referenced_tokens)
        ).select("form_id", key, *eager_columns)
        joined = lookup_join(form_matches, owners, ["form_id"], costly=True).drop(
            "form_id"
        )
        if deferred_columns:
            measured = measure(joined)
            joined = measured.rows.join(
                _asked_for(documents.select(key, *deferred_columns), measured, key), key
            )
        return joined.select(key, *output_columns, *owners.rows.drop("form_id").columns)

    results = (
        match_split(*split) for split in split_for_broadcast([probes, owners], "_reach")
    )
    return reduce(DataFrame.unionByName, results)


def _assign_numeric_form_ids(
    probes: Measured, owners: Measured
) -> tuple[Measured, Measured]:
    """Replace ``form_id`` with a numeric key to reduce shuffle size, and add ``_reach`` to owners."""

    def replace_form_id(df: DataFrame) -> DataFrame:
        return with_columns(df, form_id="_form_no").drop("_form_no")

    numbered_probes = materialize(
        with_columns(probes.rows, _form_no="monotonically_increasing_id()")
    )
    id_mapping = owners.reduced(numbered_probes.select("form_id", "_form_no", "_reach"))
    numbered_owners = lookup_join(owners.rows, id_mapping, ["form_id"])
    return probes.derive(
        mark_materialized(replace_form_id(numbered_probes))
    ), owners.derive(replace_form_id(numbered_owners))


def _variable_width_columns(df: DataFrame) -> list[str]:
    fixed_width = NumericType | TimestampType | BooleanType
    return [
        column.name
        for column in df.schema
        if not isinstance(column.dataType, fixed_width)
    ]


def _generate_candidates(
    documents: DataFrame, probes: Measured, key: str, referenced_tokens: Sql | None
) -> DataFrame:
    """Generate candidates for probes that are either all broadcast or all shuffled.

    Every posting carries a 64-bit Bloom filter of its document, so most pairs that lack a guard are
    dropped in the first join and are never shuffled.

    Small probe tables are broadcast, which avoids shuffling the documents. Large ones are joined to
    the postings with a salted join. If that join can't inline a pair's probe and pruned document,
    the full document is shuffled once for all such candidates.
    """
    with_signature = with_columns(
        documents, _signature=_bits("tokens", *_SIGNATURE_HASHES)
    )
    masks = {
        f"_mask{hash_no}": f"if(size(guards) > 0, {_bits('guards', hash_no)}, -1)"
        for hash_no in _SIGNATURE_HASHES
    }
    document_columns = (
        with_signature.columns if probes.is_small else [key, "_signature"]
    )
    probe_exprs = dict(masks)
    should_prune = (
        referenced_tokens
        and not probes.is_small
        and {*_variable_width_columns(documents)} <= {key, *_TOKEN_EXPR_BY_COLUMN}
    )
    if should_prune:
        array_columns = [
            name for name in documents.columns if name in _TOKEN_EXPR_BY_COLUMN
        ]
        document_struct = f"struct({', '.join(documents.drop(key).columns)})"
        with_signature = with_columns(
            with_signature,
            _document=_null_if_oversized(
                _SHORT_DOCUMENT, array_columns, document_struct
            ),
        )
        document_columns.append("_document")
        form_struct = (
            f"struct({', '.join(probes.rows.drop('form_id', '_reach').columns)})"
        )
        probe_exprs["_form"] = _null_if_oversized(
            _FEW_TOKENS, [referenced_tokens], form_struct
        )
        probe_exprs["_named"] = _null_if_oversized(
            _FEW_TOKENS,
            [referenced_tokens],
            _bits(referenced_tokens, *_SIGNATURE_HASHES),
        )
    with_masks = with_columns(probes.rows, **probe_exprs).select(
        "form_id", "anchors", "guards", *probe_exprs
    )
    anchor_matches = join_on_anchors(
        with_signature, probes.derive(with_masks), document_columns
    ).filter(f"NOT 0 IN ({', '.join(f'{mask} & _signature' for mask in masks)})")

    if probes.is_small:
        pairs = _deduplicate_pairs(anchor_matches.join(probes.join_side(), "form_id"))
    elif should_prune:
        partial_pairs = anchor_matches.drop("_signature", *masks)
        forms = probes.derive(probes.rows.drop("_reach"))
        pairs = _deduplicate_pairs(complete_pairs(partial_pairs, documents, forms, key))
    else:
        pairs = complete_pairs(
            anchor_matches.select(key, "form_id").distinct(), documents, probes, key
        )
    candidates = pairs.filter(f"if(size(guards) > 0, {hits('guards')}, true)")
    return candidates.drop(
        "anchors", "guards", "_reach", "_no", "_guard_no", "_signature", *masks
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Keep only the row for the first anchor and the first guard that the document contains."""
    for position_column, array_column in (("_no", "anchors"), ("_guard_no", "guards")):
        pairs = pairs.filter(
            f"{position_column} = 0 OR NOT arrays_overlap(slice({array_column}, 1, {position_column}), tokens)"
        )
    return pairs


def _null_if_oversized(max_size: int, arrays: Sequence[Sql], value: Sql) -> Sql:
    """Return ``value``, or null if any of the ``arrays`` has more than ``max_size`` elements."""
    return f"if({' AND '.join(f'size({array}) <= {max_size}' for array in arrays)}, {value}, NULL)"


def join_on_anchors(
    documents: DataFrame, probes: Measured, document_columns: list[str]
) -> DataFrame:
    """Join each document's ``document_columns`` to the probes indexed by its tokens.

    ``_no`` and ``_guard_no`` are the positions of the matched anchor and guard. Probes of a hot
    anchor are indexed by each (anchor, guard) pair, and a document containing that anchor looks it
    up paired with each of its own tokens. It therefore joins only probes for which it contains both,
    however hot the anchor is. A document too long to benefit scans all the anchor's probes instead.

    If ``_document`` is among the columns, it is pruned before the shuffle.
    """
    probe_entries = probes.rows.selectExpr(
        "*", "posexplode(anchors) AS (_no, token)"
    ).drop("anchors")
    anchor_counts = aggregate_by(
        probe_entries.filter(_IS_PAIRABLE),
        ["xxhash64(token) AS _anchor"],
        _crowd="count(*)",
    )
    hot_anchors = measure(anchor_counts.filter(f"_crowd > {_HOT_ANCHOR_THRESHOLD}"))
    postings = build_postings(documents, "*")
    join_keys = ["token"]
    if hot_anchors.facts["n_rows"]:
        probe_entries, postings = _add_secondary_join_keys(
            probe_entries, postings, hot_anchors
        )
        join_keys.append("_second")
    else:
        probe_entries = with_columns(probe_entries, _guard_no="0")

    postings = postings.select(*document_columns, *join_keys)
    index = probe_entries.drop("guards")
    if probes.is_small:
        return lookup_join(postings, probes.derive(index), join_keys).drop(*join_keys)
    measured_index = measure(index)
    filtered_postings = BloomFilter.of(
        measured_index.rows, join_keys, measured_index.facts["n_rows"]
    ).suspects(postings)
    if "_document" in document_columns:
        filtered_postings = _prune_document_tokens(
            filtered_postings, measured_index, join_keys
        )
    return salted_join(
        filtered_postings, measured_index.rows.drop("_named"), join_keys
    ).drop(*join_keys)


def _prune_document_tokens(
    postings: DataFrame, index: Measured, join_keys: list[str]
) -> DataFrame:
    """Prune each ``_document`` to the tokens in the ``_named`` Bloom filter for its join key.

    ``_document`` becomes null if more than ``_FEW_TOKENS`` remain.
    """
    columns = postings.schema["_document"].dataType.names
    array_columns = [name for name in columns if name in _TOKEN_EXPR_BY_COLUMN]
    field_exprs = {name: f"_document.{name}" for name in columns}
    for name in array_columns:
        bit_masks = (
            _bloom_bit_mask(f"hash({_TOKEN_EXPR_BY_COLUMN[name]})", hash_no)
            for hash_no in _SIGNATURE_HASHES
        )
        is_referenced = " AND ".join(f"(_named & {mask}) <> 0" for mask in bit_masks)
        field_exprs[name] = f"filter({field_exprs[name]}, item -> {is_referenced})"
    pruned = f"struct({', '.join(f'{expr} AS {name}' for name, expr in field_exprs.items())})"
    pruned_or_null = _null_if_oversized(
        _FEW_TOKENS, [f"excerpt.{name}" for name in array_columns], "excerpt"
    )
    return with_columns(
        with_key_bits(postings, index.rows, join_keys, index.facts["n_rows"], "_named"),
        _document=f"if(_document IS NULL, NULL, {let(pruned_or_null, excerpt=pruned)})",
    ).drop("_named")


def _add_secondary_join_keys(
    probe_entries: DataFrame, postings: DataFrame, hot_anchors: Measured
) -> tuple[DataFrame, DataFrame]:
    """Add the ``_second`` join key to both the probe entries and the document postings."""
    top_anchors = hot_anchors.rows
    if hot_anchors.facts["n_rows"] > _MAX_HOT_ANCHORS:
        top_anchors = materialize(
            top(top_anchors, ["_crowd DESC", "_anchor"], _MAX_HOT_ANCHORS).drop(
                "rank_no"
            )
        )

    def explode_keys(df: DataFrame, keys_expr: Sql) -> DataFrame:
        hashed = with_columns(df, _anchor="xxhash64(token)")
        with_counts = hashed.join(broadcast(top_anchors), "_anchor", "left")
        return with_counts.selectExpr(*df.columns, keys_expr)

    probe_keys = f"""inline(if(_crowd IS NOT NULL AND {_IS_PAIRABLE},
        array_append(transform(guards, (_second, _guard_no) -> (_second, _guard_no)),
                     ({_WHOLE_CROWD} AS _second, 0 AS _guard_no)),
        array(({_ALONE} AS _second, 0 AS _guard_no))))"""
    posting_keys = f"""explode(CASE
        WHEN _crowd IS NULL THEN array({_ALONE})
        WHEN _crowd > {_PROBES_PER_PAIR} * size(tokens) THEN array_append(tokens, {_ALONE})
        ELSE array({_ALONE}, {_WHOLE_CROWD}) END) AS _second"""
    return explode_keys(probe_entries, probe_keys), explode_keys(postings, posting_keys)


def complete_pairs(
    ids: DataFrame, documents: DataFrame, forms: Measured, key: str
) -> DataFrame:
    """Add the document and form columns to pairs of a document key and a ``form_id``.

    Pairs from ``join_on_anchors`` may already inline these as ``_document`` and ``_form``, and then
    need no join. Pairs missing either are deduplicated to their first anchor and guard, then joined.
    """
    if "_document" not in ids.columns:
        return _join_documents_and_forms(ids, documents, forms, key)
    pairs = materialize(ids)
    pair_keys = [key, "form_id"]
    is_complete = "(_document IS NOT NULL AND _form IS NOT NULL)"
    complete = pairs.filter(is_complete).select(
        *pair_keys, "_no", "_guard_no", "_document.*", "_form.*"
    )
    incomplete = aggregate_by(
        pairs.filter(f"NOT {is_complete}"),
        pair_keys,
        _first="min(shiftleft(bigint(_no), 32) + _guard_no)",
    ).selectExpr(
        *pair_keys,
        "int(shiftright(_first, 32)) AS _no",
        f"int(_first % {1 << 32}) AS _guard_no",
    )
    return complete.unionByName(
        _join_documents_and_forms(incomplete, documents, forms, key)
    )


def _join_documents_and_forms(
    ids: DataFrame, documents: DataFrame, forms: Measured, key: str
) -> DataFrame:
    """Join ``ids`` to documents and forms. Broad forms cause skew, so that join is broadcast or salted."""
    measured_ids = measure(ids)
    filtered_documents = _asked_for(documents, measured_ids, key)
    if forms.is_small:
        return measured_ids.rows.join(filtered_documents, key).join(
            forms.join_side(), "form_id"
        )
    filtered_forms = BloomFilter.of(
        measured_ids.rows, ["form_id"], measured_ids.facts["n_rows"]
    ).suspects(forms.rows)
    return lookup_join(
        measured_ids.rows, forms.derive(filtered_forms), ["form_id"]
    ).join(filtered_documents, key)


def _asked_for(documents: DataFrame, ids: Measured, key: str) -> DataFrame:
    """Bloom-filter documents by ``ids`` for a sort-merge join. A few false positives may remain."""
    return (
        BloomFilter.of(ids.rows, [key], ids.facts["n_rows"])
        .suspects(documents)
        .hint("merge")
    )


def form_trigger_tokens(form: Sql) -> Sql:
    """Select tokens of which every match of a form contains one, without document statistics.

    Long words tend to be rare, so this picks the clause whose shortest token is longest.
    """
    min_length = "array_min(transform(clause, token -> length(token)))"
    return f"array_max(transform({form}, clause -> ({min_length} AS n, clause))).clause"


def min_match_trigger_tokens(terms: Sql, min_match: Sql) -> Sql:
    """Like ``form_trigger_tokens``, for a query that requires ``min_match`` of its raw ``terms``."""
    longest_first = (
        f"sort_array(transform({terms}, term -> (length(term) AS n, term)), false).term"
    )
    max_missing = f"greatest(size({terms}) - greatest({min_match}, 1), 0)"
    return f"array_distinct(slice({longest_first}, 1, {max_missing} + 1))"


def build_trigger_postings(documents: DataFrame, *columns: str) -> DataFrame:
    """Build postings, with an extra ``ANY_TOKEN`` posting for each document that has text."""
    return build_postings(
        with_columns(documents, tokens=f"array_append(tokens, {ANY_TOKEN})"), *columns
    )


def trigger_sort_key(triggers: Sql) -> Sql:
    """Return a stored query's sort key: its only trigger, or ``ANY_TOKEN`` if it has several."""
    return f"if(size({triggers}) = 1, get({triggers}, 0), {ANY_TOKEN})"


def filter_triggered_queries(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Drop, during the scan, the queries whose ``triggers`` don't occur in any document.

    If the documents' vocabulary is too large to broadcast, no queries are dropped.
    """
    vocabulary = measure(build_trigger_postings(documents).distinct())
    if not vocabulary.is_small:
        return queries
    by_trigger = with_columns(queries, token="explode(triggers)")
    return (
        lookup_join(by_trigger, vocabulary, ["token"], "semi").drop("token").distinct()
    )


def join_on_triggers(
    queries: DataFrame, documents: Measured, key: str = "msg_id"
) -> DataFrame:
    """Return one row per query and document that contains any of the query's ``triggers``.

    Intended for a small batch of documents. Broadcasting them avoids a shuffle and frequency counts.
    """
    by_trigger = queries.selectExpr("*", "posexplode(triggers) AS (_no, token)")
    trigger_matches = lookup_join(
        by_trigger, documents.derive(build_postings(documents.rows, key)), ["token"]
    )
    pairs = lookup_join(trigger_matches, documents, [key])
    return pairs.filter(
        "_no = 0 OR NOT arrays_overlap(slice(triggers, 1, _no), tokens)"
    )


def with_anchor_clauses(
    documents: DataFrame, queries: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return ``query_id``, ``clauses`` and ``anchor_clauses`` for each query that has clauses.

    The anchor is the lowest-weight ``must`` clause, with ties broken by position. A query without
    one is anchored on all its clauses. Anchors are ``struct<weight, clause_no, occur, tokens>``.
    """
    compiled = queries.selectExpr(
        "query_id", f"{terms_to_clauses('terms', stop_words)} AS clauses"
    )
    documents, measured_queries = materialize_search_inputs(documents, compiled)
    anchors = let(
        "if(size(musts) > 0, array(array_min(musts)), weighed)",
        weighed=f"""transform(clauses, clause -> struct(
            {total_document_frequency("clause.tokens")} AS weight,
            clause.clause_no AS clause_no, clause.occur AS occur, clause.tokens AS tokens))""",
        musts="filter(weighed, clause -> clause.occur = 'must')",
    )
    with_frequencies = with_document_frequencies(
        measured_queries, "query_id", "flatten(clauses.tokens)", documents
    )
    return with_expensive_columns(with_frequencies, anchor_clauses=anchors).drop(
        "frequency"
    )


def _bits(tokens: Sql, *hash_nos: int) -> Sql:
    """Build a 64-bit Bloom filter with one bit set per token and hash number."""
    token_mask = " | ".join(_bloom_bit_mask("code", hash_no) for hash_no in hash_nos)
    hash_codes = f"transform({tokens}, token -> hash(token))"
    return f"aggregate({hash_codes}, 0L, (bits, code) -> bits | {token_mask})"


def _bloom_bit_mask(code: Sql, hash_no: int) -> Sql:
    return f"shiftleft(1L, shiftright({code}, {6 * hash_no}) & 63)"
