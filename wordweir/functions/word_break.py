"""Tokenization by the word-boundary rules of Unicode Standard Annex 29, as a single regex."""

from wordweir.functions.sql import Sql, quote

MAX_TOKEN_LENGTH = 255

# Word_Break character classes, derived from other Unicode properties as specified in the annex.
_UNSPACED = (
    r"[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}"
    r"\p{IsTai_Viet}\p{IsAhom}&&\p{L}]"
)
_IDEOGRAPH = r"[\p{IsIdeographic}&&\P{M}]"
_HIRAGANA = r"[\p{IsHiragana}&&\p{L}]"
_KATAKANA = r"[\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70]"
_HEBREW = r"[\p{IsHebrew}&&\p{Lo}]"
_EXTEND = r"[\p{M}\p{Cf}\uFF9E\uFF9F\x{1F3FB}-\x{1F3FF}&&[^\u200B]]"
_LETTER = rf"[a-z[\p{{IsAlphabetic}}&&[^{_EXTEND}{_IDEOGRAPH}{_KATAKANA}{_HIRAGANA}{_UNSPACED}]]]"
_DIGIT = r"[\p{Nd}\u066B]"
_CONNECTOR = r"[\p{Pc}\u202F]"
_MID_LETTER = r":\u00B7\u0387\u055F\u05F4\u2027\uFE13\uFE55\uFF1A"
_MID_NUMBER = r",;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE50\uFE54\uFF0C\uFF1B"
_MID_NUM_LET = r".'\u2018\u2019\u2024\uFE52\uFF07\uFF0E"

# Combining marks and format characters attach to the preceding character.
_EXTEND_RUN = f"{_EXTEND}*+"
# A Hebrew word may end in an apostrophe. Empty capture group 2 flags that case and ends the match.
_NOT_ENDED = r"(?!\2)"
_ALPHANUMERIC = (
    f"(?:{_NOT_ENDED}(?:{_HEBREW}{_EXTEND_RUN}(?:\"{_EXTEND_RUN}(?={_HEBREW})|'{_EXTEND_RUN}(?:(?={_LETTER})|()))"
    f"|{_LETTER}{_EXTEND_RUN}(?:[{_MID_LETTER}{_MID_NUM_LET}]{_EXTEND_RUN}(?={_LETTER}))?+"
    f"|{_DIGIT}{_EXTEND_RUN}(?:[{_MID_NUMBER}{_MID_NUM_LET}]{_EXTEND_RUN}(?={_DIGIT}))?+))++"
)
_WORD_PART = f"(?:{_ALPHANUMERIC}|(?:{_KATAKANA}{_EXTEND_RUN})++)"
_EXTENDED_CONNECTOR = f"(?:{_CONNECTOR}{_EXTEND_RUN})"
_WORD = f"{_EXTENDED_CONNECTOR}*+{_WORD_PART}(?:{_NOT_ENDED}{_EXTENDED_CONNECTOR}++{_WORD_PART}?+)*+"
# A run of bare connectors is matched only to be skipped in one step; it leaves group 1 empty.
_SEGMENT = f"({_WORD}|(?:{_UNSPACED}{_EXTEND_RUN})++|[{_IDEOGRAPH}{_HIRAGANA}]{_EXTEND_RUN})|{_EXTENDED_CONNECTOR}++"

_TOKEN_TYPES = {
    "word": _LETTER,
    "katakana": _KATAKANA,
    "hiragana": _HIRAGANA,
    "ideograph": _IDEOGRAPH,
    "unspaced": _UNSPACED,
}


def break_words(text: Sql, max_length: int = MAX_TOKEN_LENGTH) -> Sql:
    """Split text at word boundaries into lowercase tokens that contain a letter or digit.

    Each ideograph or hiragana character is its own token. ``1,000.5`` is a single token, as is a
    run in a script written without spaces, such as Thai. Tokens longer than ``max_length`` code
    points are split into chunks of that length rather than truncated.
    """
    joined_tokens = (
        f"array_join(regexp_extract_all(lower({text}), {quote(_SEGMENT)}, 1), ' ')"
    )
    return f"regexp_extract_all({joined_tokens}, '[^ ]{{1,{max_length}}}+', 0)"


def token_type(token: Sql) -> Sql:
    """Classify a token as ``word``, ``number``, ``katakana``, ``hiragana``, ``ideograph`` or ``unspaced``."""
    cases = (
        f"WHEN rlike({token}, {quote(pattern)}) THEN '{name}'"
        for name, pattern in _TOKEN_TYPES.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'number' END"
