"""Encode texts as token IDs using a Hugging Face ``tokenizers`` file."""

import os
import struct
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wordweir.llm.arrays import from_binary_array
from wordweir.llm.words import split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

# Frequent words appear early, so the cache needs no eviction and just stops growing when full.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_ENCODE_BATCH_SIZE = 512
_WHITESPACE_PROBE_TEXT = " It's one,  two\tand\n\n3 4\r\n. \v\fEnd "


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class TextEncoder:
    """Encodes texts without special tokens.

    A tokenizer that discards whitespace gives a word the same IDs in any context, so it is only
    called for words missing from this worker's cache. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_WHITESPACE_PROBE_TEXT) == b"".join(
            map(self._ids, _WHITESPACE_PROBE_TEXT.split())
        )
        # Check whether words of ASCII letters reach the model lower-cased and unsplit.
        self._model, added_tokens = (
            self._tokenizer.model,
            self._tokenizer.get_added_tokens_decoder(),
        )
        self._letters_stay_whole = not any(
            token.content.isalpha() for token in added_tokens.values()
        ) and (self._spell_letters(ascii_letters.encode()) == self._ids(ascii_letters))
        # The cache stays in worker memory, so use Arrow arrays: Python objects are several times larger.
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and per-text offsets."""
        if not self._by_word:
            return from_binary_array(
                pa.array(map(self._ids, texts.to_pylist()), pa.binary()), TOKEN_ID_DTYPE
            )
        words = split_words(texts)
        encoded_vocab = self._look_up(words.vocabulary)
        ids, word_offsets = from_binary_array(
            encoded_vocab.take(words.codes), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[words.bounds]

    def _ids(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token IDs of each word, using the cache. ``words`` must be distinct."""
        positions = pc.index_in(self._known_words, words)
        hit_idx = positions.drop_null().to_numpy()
        cached_ids = self._known_ids.filter(positions.is_valid())
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_words = words.take(miss_idx)
        new_ids = self._spell_all(new_words.to_numpy(zero_copy_only=False).tolist())
        if len(self._known_words) < _MAX_CACHED_WORDS:
            is_short = pc.less(pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH)
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words.filter(is_short)]),
                pa.concat_arrays([self._known_ids, new_ids.filter(is_short)]),
            )
        order = np.argsort(np.concatenate([hit_idx, miss_idx]))
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _spell_all(self, words: list[bytes]) -> pa.BinaryArray:
        alpha_words = (
            [word for word in words if word.isalpha()]
            if self._letters_stay_whole
            else []
        )
        ids_by_word = dict(zip(alpha_words, map(self._spell_letters, alpha_words)))
        for batch in batched(
            [word for word in words if word not in ids_by_word], _ENCODE_BATCH_SIZE
        ):
            ids_by_word.update(zip(batch, self._spell(batch)))
        return pa.array(list(map(ids_by_word.get, words)), pa.binary())

    def _spell(self, words: Sequence[bytes]) -> list[bytes]:
        texts = [word.decode() for word in words]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = _pack_token_ids(encoding.ids)
        byte_offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * TOKEN_ID_DTYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def _spell_letters(self, word: bytes) -> bytes:
        """Encode a word of ASCII letters by calling the model directly.

        This skips normalisation and pre-tokenization, which cost twice as much as merging.
        """
        return _pack_token_ids(
            [token.id for token in self._model.tokenize(word.decode().lower())]
        )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return a cached encoder shared by all tasks on a worker."""
    return TextEncoder(definition)
