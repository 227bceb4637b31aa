"""PII detection and redaction using a conditional random field (CRF) over word shapes.

Strict regex rules detect high-confidence matches. The CRF tags each line as a sequence of words and
adds what the rules miss: local phone numbers, obfuscated addresses, keys and names after a title.
An assignment such as ``password=value`` is split into two words.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from wordweir.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    row_sums,
)
from wordweir.llm.blocks import with_batch_columns
from wordweir.llm.crf import Crf
from wordweir.llm.pii_rules import Span, find_rule_spans
from wordweir.llm.sampling import bounded_sample
from wordweir.llm.words import WordBatch, byte_membership_mask, split_words

# Keywords that signal nearby PII keep their spelling; all other words are reduced to their shape.
_CONTEXT_KEYWORDS = b"""email e-mail mail contact [at] [dot] ip host card visa number call phone tel tel. fax
    mobile ssn token password secret api_key bearer mr. mrs. ms. dr. prof.""".split()
_CONTEXT_KEYWORD_FORMS = frozenset(
    form % keyword
    for keyword in _CONTEXT_KEYWORDS
    for form in (b"%b", b"%b:", b"%b=", b"(%b")
)
# Suffix patterns for the names of secret settings, mapped to the keyword they are normalised to.
_SECRET_NAMES = {
    "password|passwd|passphrase|pwd|[_.-]pass": "password",
    "secret": "secret",
    "token": "token",
    "(?:access|api|app|auth|aws|client|license|private|secret)[_.-]?key(?:_id)?": "api_key",
}
_ASSIGNMENT_PATTERN = (
    rf"""(?i)^(?P<name>.*?(?:{"|".join(_SECRET_NAMES)})["']?[:=])(?P<value>[^:=].*)$"""
)
_WORD_SHAPE_TABLE = bytes.maketrans(
    (digits + ascii_uppercase + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"9" * 10 + b"X" * 26 + b"x" * (26 + 128),
)
# Rarer features would only make the CRF overfit the training examples.
_MIN_FEATURE_COUNT = 3
# Matches a value without its surrounding quotes and punctuation.
_VALUE_PATTERN = re.compile(r"(?:\(\d+\)|[+\w]).*(?<=\w)")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class PiiTagger:
    crf: Crf
    labels: tuple[str, ...]
    feature_numbers: dict[bytes, int]

    @classmethod
    def fit(cls, sentences_df: DataFrame, sample_size: int = 5000) -> "PiiTagger":
        """Train on at most ``sample_size`` rows of ``words`` and their ``labels``.

        Labels use BIO tagging: O, or B- or I- followed by the PII kind. Rows with nulls or with
        arrays of unequal length are ignored. With no training rows, only the rules detect PII.
        """
        valid_df = sentences_df.select("words", "labels").filter(
            "size(words) > 0 AND size(words) = size(labels)"
            " AND forall(concat(words, labels), x -> x IS NOT NULL)"
        )
        return cls._fit(bounded_sample(valid_df, "words, labels", sample_size))

    @classmethod
    def _fit(cls, sample: pa.Table) -> "PiiTagger":
        token_labels = pc.list_flatten(sample["labels"]).to_pylist()
        labels = ("O", *sorted(set(token_labels) - {"O"}))
        forms, form_ids = _forms(
            pa.array(pc.list_flatten(sample["words"]).to_pylist(), pa.binary())
        )
        feature_counts = Counter(
            name for form_id in form_ids for name in _extract_features(forms[form_id])
        )
        feature_names = sorted(
            name
            for name, count in feature_counts.items()
            if count >= _MIN_FEATURE_COUNT
        )
        feature_index = {name: index for index, name in enumerate(feature_names)}
        offsets = lengths_to_offsets(pc.list_value_length(sample["words"]).to_numpy())
        label_ids = np.array([labels.index(label) for label in token_labels], np.int64)
        allowed_transitions = np.array(
            [
                [curr[:2] != "I-" or prev[2:] == curr[2:] for curr in labels]
                for prev in labels
            ]
        )
        crf = Crf.fit(
            _build_feature_matrix(forms, feature_index),
            form_ids,
            offsets,
            label_ids,
            allowed_transitions,
        )
        return cls(crf, labels, feature_index)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column with each match's ``kind``, ``start``, ``end`` and ``by_rule``.

        Offsets are in code points, with exclusive ends. Spans are sorted by start, with ties in the
        order email, ip, card, phone, CRF. They may overlap; a CRF span is dropped only if rule
        spans fully cover it. Null or empty text has no spans, and long text is not truncated. Each
        row's result depends only on its text, so ids may be null or duplicated. Other columns are
        preserved, except an existing ``spans`` column. Empty input produces empty output.
        """

        def compute_spans(texts: pa.Array) -> dict:
            return {"spans": pa.array(self._spans(texts), _SPANS_TYPE)}

        schema = (
            "spans array<struct<kind string, start long, end long, by_rule boolean>>"
        )
        return with_batch_columns(docs, compute_spans, schema, "text")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``, preserving nulls.

        Overlapping spans are merged and take the kind of the first. All rows and all other columns
        are preserved.
        """

        def redact_batch(texts: pa.Array, is_null: pa.Array) -> dict:
            redacted_texts = list(
                map(_redact_spans, texts.to_pylist(), self._spans(texts))
            )
            return {
                "text": pa.array(
                    redacted_texts, pa.string(), is_null.to_numpy(zero_copy_only=False)
                )
            }

        return with_batch_columns(
            docs, redact_batch, "text string", "text", isnull("text")
        )

    def _spans(self, texts: pa.Array) -> list[list[tuple]]:
        words = _split_secret_assignments(split_words(texts))
        crf_spans = self._tagged_bytes(words)
        trigger_char_counts = row_sums(
            byte_membership_mask(words.data.tobytes(), b"@0123456789"),
            words.text_bounds,
        )
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in {*np.flatnonzero(trigger_char_counts).tolist(), *crf_spans}:
            text = texts[row].as_py()
            is_covered = np.zeros(len(text), bool)
            for span in find_rule_spans(text):
                spans[row].append((*span, True))
                is_covered[span.start : span.end] = True
            for span in _to_code_point_spans(text, crf_spans.get(row, [])):
                if not is_covered[span.start : span.end].all():
                    spans[row].append((*span, False))
            spans[row].sort(key=lambda span: span[1])
        return spans

    def _tagged_bytes(self, words: WordBatch) -> dict[int, list[Span]]:
        """Tag each line with the CRF and return the spans for each text, as byte offsets."""
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        is_line_start = np.zeros(len(words.codes) + 1, bool)
        is_line_start[line_starts] = is_line_start[words.bounds] = True
        forms, form_ids = _forms(words.vocabulary)
        features = _build_feature_matrix(forms, self.feature_numbers)
        label_ids = self.crf.decode(
            features, form_ids[words.codes], np.flatnonzero(is_line_start)
        )

        spans_by_row = defaultdict(list)
        tagged_tokens = np.flatnonzero(label_ids)
        rows = np.searchsorted(words.bounds, tagged_tokens, side="right") - 1
        for token, row in zip(tagged_tokens.tolist(), rows.tolist()):
            bio_prefix, _, kind = self.labels[label_ids[token]].partition("-")
            text_offset = words.text_bounds[row]
            start = int(words.starts[token] - text_offset)
            end = int(words.ends[token] - text_offset)
            follows_entity = not is_line_start[token] and label_ids[token - 1]
            if (
                bio_prefix == "I"
                and follows_entity
                and spans_by_row[row][-1].kind == kind
            ):
                start = spans_by_row[row].pop().start
            spans_by_row[row].append(Span(kind, start, end))
        return spans_by_row


def _split_secret_assignments(words: WordBatch) -> WordBatch:
    """Split each secret assignment into a name and a value, just after the ``:`` or ``=``."""
    matches = pc.extract_regex(words.vocabulary, _ASSIGNMENT_PATTERN)
    is_assignment = matches.is_valid().to_numpy(zero_copy_only=False)
    if not is_assignment.any():
        return words
    names, values = matches.drop_null().flatten()
    positions = np.flatnonzero(is_assignment[words.codes])
    match_indices = (np.cumsum(is_assignment) - 1)[words.codes[positions]]
    split_offsets = (
        words.starts[positions] + pc.binary_length(names).to_numpy()[match_indices]
    )
    codes = words.codes.copy()
    codes[positions] = len(words.vocabulary) + match_indices
    return replace(
        words,
        vocabulary=pa.concat_arrays([words.vocabulary, names, values]),
        codes=np.insert(codes, positions + 1, codes[positions] + len(names)),
        bounds=words.bounds + np.searchsorted(positions, words.bounds),
        starts=np.insert(words.starts, positions + 1, split_offsets),
        ends=np.insert(words.ends, positions, split_offsets),
    )


def _forms(words: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct forms (keywords or shapes) in ``words`` and each word's form index."""
    data, offsets = from_binary_array(words)
    lowercased, shapes = (
        to_binary_array(np.frombuffer(buffer, np.uint8), offsets)
        for buffer in (
            data.tobytes().lower(),
            data.tobytes().translate(_WORD_SHAPE_TABLE),
        )
    )
    is_secret_candidate = pc.match_substring_regex(lowercased, "|".join(_SECRET_NAMES))
    names = lowercased.filter(is_secret_candidate)
    for suffix, keyword in _SECRET_NAMES.items():
        # Without a trailing ":" or "=", a word with a digit is more likely a value than a name.
        name_pattern = rf"""^(?:.*(?:{suffix})["']?([:=])|\D*(?:{suffix}))$"""
        names = pc.replace_substring_regex(names, name_pattern, rf"{keyword}\1")
    lowercased = pc.replace_with_mask(lowercased, is_secret_candidate, names)
    encoded = pc.if_else(
        pc.is_in(lowercased, pa.array(_CONTEXT_KEYWORD_FORMS)), lowercased, shapes
    ).dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


@lru_cache(maxsize=4096)
def _extract_features(form: bytes) -> list[bytes]:
    if form in _CONTEXT_KEYWORD_FORMS:
        keyword = form.strip(b"(:=")
        is_assignment = form[-1] in b":="
        return [
            b"word",
            b"cue",
            b"cue " + keyword,
            b"assigns %d" % is_assignment,
            b"%b %d" % (keyword, is_assignment),
        ]
    stripped = form.strip(b"\"'.,;:!?")
    short_shape = re.sub(rb"(.)\1+", rb"\1", stripped)
    return [
        b"word",
        b"outline " + short_shape[:12],
        b"pattern " + re.sub(rb"([xX])\1+", rb"\1", stripped)[:20],
        b"first " + form[:1],
        b"last " + form[-1:],
        b"length %d" % min(len(stripped).bit_length(), 6),
        b"digits %d" % min(stripped.count(b"9"), 20),
        b"changes %d" % min(len(short_shape).bit_length(), 5),
        b"dots %d" % min(stripped.count(b"."), 4),
        b"colons %d" % min(stripped.count(b":"), 3),
        b"mixed %d" % min(len(re.findall(rb"9[xX]|[xX]9", short_shape)), 5),
        # Random strings switch character class far more often than names and paths do.
        b"restless %d"
        % (5 * len(short_shape) // max(len(stripped), 1) if len(stripped) > 15 else -1),
        b"inner at %d" % bool(re.search(rb"[xX9](@|[\[(]xx[\])])[xX9]", stripped)),
        *(b"has %c" % byte for byte in set(short_shape)),
    ]


def _build_feature_matrix(
    forms: list[bytes], feature_index: dict[bytes, int]
) -> np.ndarray:
    matrix = np.zeros((len(forms), len(feature_index)), np.float32)
    for row, form in zip(matrix, forms):
        row[
            [
                feature_index[name]
                for name in _extract_features(form)
                if name in feature_index
            ]
        ] = 1
    return matrix


def _to_code_point_spans(text: str, spans: list[Span]) -> list[Span]:
    """Convert sorted byte spans to code point spans, trimming surrounding punctuation."""
    data = text.encode()
    trimmed_spans = []
    byte_offset = 0
    char_offset = 0
    for kind, start, end in spans:
        byte_offset, char_offset = start, char_offset + len(
            data[byte_offset:start].decode()
        )
        if match := _VALUE_PATTERN.search(data[start:end].decode()):
            trimmed_spans.append(
                Span(kind, char_offset + match.start(), char_offset + match.end())
            )
    return trimmed_spans


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
