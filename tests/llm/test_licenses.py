import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import count_rows, generate_words, table
from wordweir.llm.license_templates import NOTICES, PASSAGES
from wordweir.llm.licenses import scan_licenses
from wordweir.llm.suffix_automaton import SuffixAutomaton


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=8), max_size=4), st.text("abcd", max_size=15))
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        suffixes = (text[start:end] for start in range(end))
        longest = next(
            (x for x in suffixes if any(x in sequence for sequence in sequences)), ""
        )
        assert length == len(longest)
        full_matches = [
            i for i in automaton.wholes[state] if len(sequences[i]) <= length
        ]
        expected_matches = (
            i
            for i, sequence in enumerate(sequences)
            if sequence and text[:end].endswith(sequence)
        )
        assert sorted(full_matches) == list(expected_matches)
        if longest:
            assert sorted(automaton.ends[state]) == [
                (i, position)
                for i, sequence in enumerate(sequences)
                for position in range(len(sequence) + 1)
                if sequence[:position].endswith(longest)
            ]


def test_detects_license_names_and_edited_notices(spark):
    notice = next(text for text, label in NOTICES.items() if label == "mit").split()
    edited = [*notice[:12], "my", "own", "words", *notice[14:40], *notice[43:]]
    fragmented = [
        *notice[:25],
        *generate_words(1, 40),
        *notice[25:50],
        *generate_words(2, 40),
        *notice[50:],
    ]
    texts = [
        "CC-BY-NC, cc by; ALL\nRIGHTS_RESERVED",
        "the Lesser General Public License",
        "acc by, all rights é reserved, general public",
        "license cc",
        " ".join(["Intro", "words.", *edited, "The", "end."]),
        " ".join(fragmented),
        " ".join(notice * 2),
    ]
    docs = table(spark, enumerate(texts)).repartition(1).sortWithinPartitions("doc_id")
    rows = scan_licenses(docs).collect()
    assert [(x.start, x.end, x.label) for x in rows[0].matches] == [
        (0, 2, "cc-by"),
        (0, 3, "cc-by-nc"),
        (3, 5, "cc-by"),
        (5, 8, "reserved"),
    ]
    assert [row.labels for row in rows[1:]] == [
        ["gpl", "lgpl"],
        [],
        [],
        ["mit"],
        [],
        ["mit"],
    ]
    assert [(x.start, x.end) for x in rows[4].matches] == [(2, rows[4].n_words - 2)]
    assert 0.9 < rows[4].score < 1 and rows[5].score == 0
    assert [match.coverage for match in rows[6].matches] == [1, 1]


def test_edited_template_keeps_its_label_and_outscores_a_mention(spark):
    templates = NOTICES | PASSAGES
    # Synthetic edits: replace one word of each template with two others.
    edited = [
        " ".join([*x[:9], "slightly", "changed", *x[10:]])
        for x in map(str.split, templates)
    ]
    docs = table(
        spark, enumerate([*edited, "under the Apache License, all rights reserved"])
    )
    *rows, mention = scan_licenses(docs).orderBy("doc_id").collect()
    partial_match_labels = [
        [match.label for match in row.matches if match.coverage < 1] for row in rows
    ]
    assert partial_match_labels == [[label] for label in templates.values()]
    assert 0 < mention.score < 0.2 and min(row.score for row in rows) > 0.7


def test_edge_case_rows_have_word_counts_and_no_license(docs, no_docs, documents):
    word_pattern = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
    assert count_rows(
        scan_licenses(docs), "doc_id", "n_words", "score", "kept"
    ) == Counter(
        (doc_id, len(word_pattern.findall(text or "")), 0.0, "own")
        for doc_id, text in documents
    )
    assert (
        scan_licenses(docs.filter("doc_id = 20"), {"one": "x", "...": "y"})
        .first()
        .matches
        == []
    )
    assert scan_licenses(no_docs).collect() == []
