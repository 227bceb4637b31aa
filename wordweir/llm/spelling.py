"""Group rare spelling variants under frequent words at edit distance 1.

Every prefix in the vocabulary gets a node ID in a trie, and every suffix gets one in a trie of the
reversed words. A (prefix ID, suffix ID) pair is an exact 16-byte key for a word with a gap in it.
Words that produce the same key when a letter is skipped differ by a substitution, and a word that
produces it with nothing skipped differs by the deletion of that letter. Matches therefore need no
verification, and the cost per word is linear in its length.
"""

from collections.abc import Iterable, Iterator
from itertools import count, islice
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns, with_expensive_columns
from wordweir.llm.blocks import Batches, select_id_and_text, map_batches
from wordweir.llm.components import connected_components
from wordweir.scaling.joins import lookup_join, measure
from wordweir.scaling.ordering import add_row_numbers
from wordweir.session import materialize, write_and_read

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_FREQUENCY_RATIO = 5

# Each partition of the sorted words assigns node IDs from its own range of this many bits.
_NODE_BITS = 40

# A word and the node IDs of its prefixes, from the empty prefix to the full word.
_TriePath = tuple[str, list[int]]
_ROOT_PATH: _TriePath = ("", [0])


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``LETTERS``.

    Only A to Z are lower-cased. Null and empty texts yield no words, and duplicate rows are not
    deduplicated.
    """
    matches_expr = f"regexp_extract_all(text, r'[{LETTERS}]{{{min_length},}}', 0)"
    ascii_lower_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    return (
        select_id_and_text(docs)
        .selectExpr("doc_id", f"explode({matches_expr}) AS run")
        .selectExpr(
            "doc_id",
            f"if(length(run) = octet_length(run), lower(run), {ascii_lower_expr}) word",
        )
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_FREQUENCY_RATIO,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each sufficiently long and frequent word.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's
    ``form`` is its most frequent neighbour, with ties broken by code-point order, provided that it
    occurs at least ``min_ratio`` times as often; otherwise null. ``root`` is the last word in the
    chain of forms. Null words and other columns are ignored, there is no maximum word length, and
    empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    long_words = occurrences.select("word").filter(f"length(word) >= {min_length}")
    word_counts = aggregate_by(long_words, ["word"], n="count(*)").filter(
        f"n >= {min_count}"
    )
    # Rank the words so that the preferred word in any group has the lowest word_no.
    words = add_row_numbers(write_and_read(word_counts), ["n DESC", "word"], "word_no")

    neighbours = write_and_read(_find_neighbours(words))
    candidates = words.selectExpr("word_no AS best_no", "word AS form", "n AS form_n")
    matches = (
        neighbours.join(words, "word_no")
        .join(candidates, "best_no")
        .filter(f"form_n >= {min_ratio} * n")
    )
    forms = write_and_read(matches.select("word_no", "best_no", "form", "form_n"))
    # A form always has a lower word_no than its variants, so a root is its component's minimum.
    components = connected_components(forms.select("word_no", "best_no")).toDF(
        "word_no", "root_no"
    )
    roots = words.selectExpr("word_no AS root_no", "word AS root")
    roots = measure(roots.join(components.select("root_no").distinct(), "root_no"))
    return (
        words.join(neighbours, "word_no", "left")
        .join(forms, "word_no", "left")
        .join(lookup_join(components, roots, ["root_no"]), "word_no", "left")
        .selectExpr(
            "word",
            "form",
            "coalesce(root, word) root",
            "n",
            "coalesce(n_near, 0) n_near",
            "form_n",
        )
    )


def with_trie_nodes(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add the trie node IDs of all prefixes of ``text_col``, shortest first.

    Only equal prefixes share an ID. In sorted order, a text reuses the IDs of the prefixes it
    shares with the previous text and gets new IDs for the rest. Each range partition is processed
    by its own task. A prefix that spans partitions must be a prefix of some partition's first text,
    so those texts, one per partition, are assigned IDs up front.
    """
    sorted_df = materialize(
        with_columns(df.orderBy(text_col), block="spark_partition_id()")
    )
    first_rows = sorted(
        aggregate_by(sorted_df, ["block"], first=f"min({text_col})").collect()
    )
    first_paths = list(
        _build_trie_paths(
            (row.first for row in first_rows), count(1), _ROOT_PATH, _ROOT_PATH
        )
    )
    boundaries = df.sparkSession.sparkContext.broadcast(
        {
            row.block: paths
            for row, *paths in zip(
                first_rows, first_paths, [*first_paths[1:], _ROOT_PATH]
            )
        }
    )

    def assign_node_ids(batches: Batches) -> Batches:
        id_counter = None
        for batch in batches:
            if id_counter is None:
                partition_id = batch["block"][0].as_py()
                prev_path, next_path = boundaries.value[partition_id]
                id_counter = count((partition_id + 1) << _NODE_BITS)
            paths = list(
                _build_trie_paths(
                    batch[text_col].to_pylist(), id_counter, prev_path, next_path
                )
            )
            prev_path = paths[-1]
            node_ids = pa.array([ids for _, ids in paths], pa.list_(pa.int64()))
            yield batch.drop_columns("block").append_column(output_col, node_ids)

    return map_batches(
        sorted_df,
        assign_node_ids,
        f"{df.schema.toNullable().toDDL()}, {output_col} array<long>",
    )


def _build_trie_paths(
    texts: Iterable[str],
    id_counter: Iterator[int],
    prev_path: _TriePath,
    next_path: _TriePath,
) -> Iterator[_TriePath]:
    """Yield a trie path for each of the sorted texts between ``prev_path`` and ``next_path``."""
    for text in texts:
        shared_ids = (
            ids[: len(commonprefix([text, other])) + 1]
            for other, ids in (prev_path, next_path)
        )
        known_ids = max(shared_ids, key=len)
        prev_path = text, [
            *known_ids,
            *islice(id_counter, len(text) + 1 - len(known_ids)),
        ]
        yield prev_path


def _find_neighbours(words: DataFrame) -> DataFrame:
    """Return ``word_no, n_near, best_no`` for each word that has neighbours.

    ``best_no`` may be the word itself. Words sharing a (prefix, suffix) key differ in a single
    letter, so each group is small. Neighbours are counted per group without materialising pairs.
    """
    with_prefixes = with_trie_nodes(words.select("word_no", "word"), "word", "prefixes")
    with_reversed = write_and_read(with_prefixes).selectExpr(
        "*", "reverse(word) AS reversed"
    )
    with_affixes = with_expensive_columns(
        with_trie_nodes(with_reversed, "reversed", "suffixes"),
        suffixes="reverse(suffixes)",
        letters="regexp_extract_all(word, '(?s).', 0)",
    )
    splits = with_affixes.selectExpr(
        "word_no", "letters", "suffixes", "posexplode(prefixes) (place, prefix)"
    )
    # Deleting any letter in a run of identical letters gives the same word, so count only the first.
    is_run_start = "NOT get(letters, place) <=> get(letters, place - 1)"
    edit_keys = splits.selectExpr(
        "word_no",
        "prefix",
        f"""stack(2, suffixes[place], false, false, get(suffixes, place + 1), true, {is_run_start})
            AS (suffix, skips, shortens)""",
    ).filter("suffix IS NOT NULL")

    key_window = "OVER (PARTITION BY prefix, suffix)"
    key_stats = with_columns(
        edit_keys,
        n_near=f"""if(skips, count_if(skips) {key_window} - 1, count_if(shortens) {key_window})
                   + if(shortens, count_if(NOT skips) {key_window}, 0)""",
        best_no=f"min(word_no) {key_window}",
    )
    aggregations = {"n_near": "sum(n_near)", "best_no": "min(best_no)"}
    return aggregate_by(key_stats.filter("n_near > 0"), ["word_no"], **aggregations)
