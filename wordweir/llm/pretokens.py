"""Regex pre-tokenization that matches tiktoken exactly.

The tiktoken and Python regex engines may use different Unicode versions and so disagree on what is
a letter. Each character class is tested on all code points in both engines and patched to match.
"""

import sys
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from wordweir.llm.arrays import run_offsets

_ESCAPE_PATTERN = regex.compile(r"(\\[pP]\{[^}]*\}|\\[pP].|\\[dDsSwW])|\\.")
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class Pretokenizer:
    """Splits texts into pre-tokens using a tiktoken pattern.

    The patched pattern (``mended``) is slow, so it is used only for texts containing a character
    that the two engines classify differently (``disputed``).
    """

    plain: str
    mended: str
    disputed: str

    @classmethod
    def like_tiktoken(cls, pattern: str) -> Self:
        mismatched_ranges = []

        def patch_character_class(match: regex.Match) -> str:
            if not match[1]:
                return match[0]
            extra, missing = _diff_character_class(match[1])
            mismatched_ranges.append(extra + missing)
            return f"[[{match[1]}{extra and f'--[{extra}]'}]{missing}]"

        patched_pattern = _ESCAPE_PATTERN.sub(patch_character_class, pattern)
        arrow_ranges = regex.sub(r"\\U(\w{8})", r"\\x{\1}", "".join(mismatched_ranges))
        return cls(pattern, f"(?V1){patched_pattern}", arrow_ranges)

    def split(self, texts: pa.Array) -> list[pa.Array]:
        """Return the pattern matches for each text."""
        matchers = [
            regex.compile(pattern).findall for pattern in (self.plain, self.mended)
        ]
        mismatch_mask = [False] * len(texts)
        if self.disputed:
            mismatch_mask = pc.match_substring_regex(
                texts, f"[{self.disputed}]"
            ).to_pylist()
        matches = (
            matchers[has_mismatch](text.as_py())
            for has_mismatch, text in zip(mismatch_mask, texts)
        )
        return [pa.array(pretokens, pa.string()) for pretokens in matches]


@cache
def _diff_character_class(character_class: str) -> tuple[str, str]:
    """Return the ranges of a class matched only by Python, and those matched only by tiktoken."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    # An encoding with no merges returns the raw bytes of whatever its pattern matches.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe_encoding = tiktoken.Encoding(
        "probe", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    python_matches, tiktoken_matches = (
        np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        for matched_chars in (
            "".join(regex.findall(f"{character_class}+", all_chars)),
            bytes(probe_encoding.encode_ordinary(all_chars)).decode(),
        )
    )
    return _format_ranges(
        np.setdiff1d(python_matches, tiktoken_matches, True)
    ), _format_ranges(np.setdiff1d(tiktoken_matches, python_matches, True))


def _format_ranges(code_points: np.ndarray) -> str:
    offsets = run_offsets(code_points - np.arange(len(code_points)))
    return "".join(
        map(
            r"\U{:08x}-\U{:08x}".format,
            code_points[offsets[:-1]],
            code_points[offsets[1:] - 1],
        )
    )
