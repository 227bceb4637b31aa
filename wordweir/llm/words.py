"""Split batches of texts into flat word arrays and compute rolling hashes over word windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from wordweir.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"

# The base of the rolling hash is odd, so it has an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts, in order, with per-text offsets in ``bounds``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray
    # The concatenated UTF-8 bytes of all texts, then the byte offsets of each text and each word.
    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = (xxhash.xxh3_64_intdigest(word, seed) for word in words)
        return np.fromiter(hashes, np.uint64, len(words))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word window in a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def window_hashes(
        self, window_starts: np.ndarray, width: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return the Rabin-Karp hashes of the windows that begin at ``window_starts``.

        All hashes are computed at once as differences of prefix sums, so the cost is independent
        of ``width``.
        """
        n_words = len(self.codes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.vocabulary_hashes(seed)[self.codes] * _powers(_HASH_BASE, n_words),
            out=prefix_sums[1:],
        )
        return mix64(
            (prefix_sums[window_starts + width] - prefix_sums[window_starts])
            * _powers(_HASH_BASE_INVERSE, n_words)[window_starts]
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> WordBatch:
    """Split texts into words on the ASCII ``separators``, optionally lower-casing A to Z first."""
    data, text_offsets = from_binary_array(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = ~byte_membership_mask(raw, separators)
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = np.searchsorted(starts, text_offsets)
    return WordBatch(
        encoded.dictionary, codes, offsets, data, text_offsets, starts, ends
    )


def byte_membership_mask(raw: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``raw`` that are in ``members``."""
    return np.frombuffer(
        raw.translate(bytes(byte in members for byte in range(256))), bool
    )


def window_coverage_mask(
    window_starts: np.ndarray, width: int, n_words: int
) -> np.ndarray:
    """Return a boolean mask of the words covered by any window. Window starts must be distinct."""
    deltas = np.zeros(n_words + 1, np.int32)
    deltas[window_starts] += 1
    deltas[window_starts + width] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
