"""Word shingle sets, fast similarity sketches, and exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from wordweir.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    mix64,
)
from wordweir.llm.words import split_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_SHINGLE_BATCH_SIZE = 8192


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each lower-cased text's sorted, distinct 64-bit shingle hashes, and per-text offsets.

    A text with fewer than ``width`` words yields one shingle. A text with no words yields none.
    """
    words = split_words(texts, lower=True)
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    hashes = words.window_hashes(
        concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def compute_fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
    sets = (hashes[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) with 16-bit entries.

    Each pass hashes every element to one bin, which keeps the minimum value from the earliest pass.
    A set is skipped once all its bins are filled. After ``size`` passes, each further pass assigns
    all elements to one fixed bin, which guarantees that every bin is filled. Two sketches match in
    an entry with probability equal to the sets' Jaccard similarity, and the fraction of matching
    entries satisfies the Chernoff bounds.
    """
    bins = np.full((len(offsets) - 1, size), _EMPTY_BIN)
    rows = offsets_to_row_indices(offsets)
    for pass_idx, seed in enumerate(mix64(np.arange(1, 2 * size + 1, dtype=np.uint64))):
        mixed = mix64(hashes ^ seed)
        hashed_bins = (mixed >> _VALUE_BITS).view(np.int64) * size >> (64 - _VALUE_BITS)
        bin_indices = hashed_bins if pass_idx < size else pass_idx - size
        values = mixed & ((1 << _VALUE_BITS) - 1) | (pass_idx << _VALUE_BITS)
        np.minimum.at(bins.ravel(), rows * size + bin_indices, values)
        is_active = (bins == _EMPTY_BIN).any(axis=1)[rows]
        hashes, rows = hashes[is_active], rows[is_active]
        if not len(rows):
            break
    return bins.astype(np.uint16)


def compute_intersection_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute intersection sizes for all pairs of different sets by multiplying 0/1 matrices."""
    codes, _ = pd.factorize(hashes)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = offsets_to_row_indices(offsets)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    n_sets = len(offsets) - 1
    n_shared = int(is_shared.sum())
    sizes = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_shared, _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (n_sets, min(_SHINGLE_BATCH_SIZE, n_shared - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _SHINGLE_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
