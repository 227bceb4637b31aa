"""Detect license names and notices, including edited ones, with a word-level suffix automaton."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wordweir.frames import with_columns
from wordweir.llm.blocks import with_batch_columns
from wordweir.llm.license_templates import TEMPLATES
from wordweir.llm.suffix_automaton import SuffixAutomaton
from wordweir.llm.words import WordBatch, split_words

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Matches of at least this many words score their coverage; shorter ones are scaled down linearly.
_DISTINCTIVE_MATCH_WORDS = 30
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "template": pa.int32(),
            "label": pa.string(),
            "coverage": pa.float64(),
            "n_covered": pa.int64(),
        }
    )
)


class _MatchChain(NamedTuple):
    """A sequence of matches against one template, in the same order in the template and text."""

    n_covered: int
    start: int
    end: int
    template_end: int


class _Match(NamedTuple):
    start: int
    end: int
    template: int
    label: str
    coverage: float
    n_covered: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    min_match_words: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Match texts against ``templates`` and add ``matches``, sorted ``labels`` and a ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, lowercased (A to Z only). A
    template matches if it appears in full, or if spans of at least ``min_match_words`` of its words
    appear in order, at most ``max_gap`` words apart, and cover at least ``min_coverage`` of it.

    Licenses often share wording, so a partial match is suppressed when another match overlaps most
    of it and covers more words.

    Each match has ``start`` and ``end`` word offsets, the ``template`` index, its ``label``,
    ``coverage`` and ``n_covered``. The score is the highest coverage, scaled down for matches under
    30 words so that a mention scores lower than a full notice. Null or empty texts have no matches
    and score 0, and long texts are not truncated. Results depend only on the text, so ids may be
    null or duplicated. Other columns are preserved unless an output column has the same name. Empty
    input returns no rows.
    """
    scanner = _LicenseScanner(templates, min_match_words, max_gap, min_coverage)
    match_schema = "start long, end long, template int, label string, coverage double, n_covered long"
    match_scores = f"transform(matches, x -> x.coverage * least(x.n_covered / {_DISTINCTIVE_MATCH_WORDS}, 1))"
    return with_columns(
        with_batch_columns(
            docs,
            scanner.scan,
            f"n_words long, matches array<struct<{match_schema}>>",
            "text",
        ),
        labels="array_sort(array_distinct(matches.label))",
        score=f"coalesce(array_max({match_scores}), 0D)",
    )


class _LicenseScanner:
    def __init__(
        self,
        templates: Mapping[str, str],
        min_match_words: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = _tokenize(pa.array(list(templates), pa.string()))
        self._vocabulary = words.vocabulary
        self._sizes = words.counts.tolist()
        self._labels = list(templates.values())
        sequences = [
            words.codes[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self._automaton = SuffixAutomaton(sequences)
        bigram_starts, _ = words.windows(2)
        self._pairs = np.unique(
            self._pair(words.codes[bigram_starts], words.codes[bigram_starts + 1])
        )
        self._shortest = max(min([min_match_words, *self._sizes]), 1)
        self._min_match = min_match_words
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, texts: pa.Array) -> dict:
        words = _tokenize(texts)
        matches: list[set[_Match]] = [set() for _ in range(len(texts))]
        maximal_matches = defaultdict(list)
        for row, offset, tokens in self._stretches(words):
            states, lengths = zip(*self._automaton.matching_statistics(tokens))
            next_lengths = [*lengths[1:], 0]
            for end, state, length, next_length in zip(
                count(offset + 1), states, lengths, next_lengths
            ):
                for template in self._automaton.wholes[state]:
                    if (size := self._sizes[template]) <= length:
                        matches[row].add(
                            self._match(
                                template, _MatchChain(size, end - size, end, size)
                            )
                        )
                if length >= self._min_match and next_length <= length:
                    for template, template_end in self._automaton.ends[state]:
                        maximal_matches[row, template].append(
                            _MatchChain(length, end - length, end, template_end)
                        )

        for (row, template), template_matches in maximal_matches.items():
            min_covered = self._min_coverage * self._sizes[template]
            chains = (
                chain
                for chain in self._chained(template_matches)
                if chain.n_covered >= min_covered
            )
            matches[row].update(self._match(template, chain) for chain in chains)
        filtered_matches = [
            _suppress_overlapping_matches(row_matches) if row_matches else []
            for row_matches in matches
        ]
        return {
            "n_words": words.counts,
            "matches": pa.array(filtered_matches, _MATCHES_TYPE),
        }

    def _stretches(self, words: WordBatch) -> Iterator[tuple[int, int, list[int]]]:
        """Return the row index, word offset and tokens of each span that could contain a match.

        An exact match cannot cross a bigram that occurs in no template, so texts are split there.
        """
        vocab_indices = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        tokens = vocab_indices[words.codes]
        bigram_starts = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        bigram_keys = self._pair(tokens[bigram_starts], tokens[bigram_starts + 1])
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[bigram_starts[np.isin(bigram_keys, self._pairs)] + 1] = False
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        candidates = np.flatnonzero(
            (np.diff(boundaries) >= self._shortest) & (tokens[boundaries[:-1]] >= 0)
        )
        starts = boundaries[candidates]
        ends = boundaries[candidates + 1]
        rows = np.searchsorted(words.bounds, starts, side="right") - 1
        spans = (tokens[start:end].tolist() for start, end in zip(starts, ends))
        return zip(rows.tolist(), (starts - words.bounds[rows]).tolist(), spans)

    def _chained(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Append each match to the best chain within ``max_gap``; return the best per start."""
        active_chains: list[_MatchChain] = []
        best_by_start: dict[int, _MatchChain] = {}
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self._max_gap
            ]
            best = match
            for chain in active_chains:
                advance = min(
                    match.end - chain.end, match.template_end - chain.template_end
                )
                if advance > 0:
                    n_covered = chain.n_covered + min(match.n_covered, advance)
                    best = max(
                        best, match._replace(n_covered=n_covered, start=chain.start)
                    )
            active_chains.append(best)
            best_by_start[best.start] = max(best, best_by_start.get(best.start, best))
        return list(best_by_start.values())

    def _match(self, template: int, chain: _MatchChain) -> _Match:
        label = self._labels[template]
        coverage = chain.n_covered / self._sizes[template]
        return _Match(
            chain.start, chain.end, template, label, coverage, chain.n_covered
        )

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self._vocabulary) + second


def _suppress_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Return sorted matches, dropping partial ones that are mostly overlapped by a better match."""
    active_matches, suppressed = [], set()
    for match in sorted(matches):
        active_matches = [
            earlier for earlier in active_matches if earlier.end > match.start
        ]
        for earlier in active_matches:
            weaker = min(match, earlier, key=lambda m: (m.n_covered, m.coverage))
            overlap = min(earlier.end, match.end) - match.start
            if weaker.coverage < 1 and 2 * overlap > weaker.end - weaker.start:
                suppressed.add(weaker)
        active_matches.append(match)
    return sorted(matches - suppressed)


def _tokenize(texts: pa.Array) -> WordBatch:
    return split_words(texts, _SEPARATORS, lower=True)
