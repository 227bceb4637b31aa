"""Test the manifest against reference Merkle trees built level by level in plain Python."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.helpers import create_df
from tests.llm.corpus import count_rows
from wordweir.llm.manifest import Manifest, root_from_proof, concat_proof_digests
from wordweir.llm.merkle import MerkleForest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
CONFLICTING_COLUMN_EXPRS = [
    f"'own' AS {name}"
    for name in ("leaf", "name", "rank", "tree", "claim", "id", "root")
]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def tree(level: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and, for each leaf, its left and right siblings at every level."""
    positions, proofs = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fan_out
            proof.append(
                (
                    "".join(level[start:position]),
                    "".join(level[position + 1 : start + fan_out]),
                )
            )
        level = [digest(*level[i : i + fan_out]) for i in range(0, len(level), fan_out)]
        positions = [position // fan_out for position in positions]
    return level[0], proofs


def reference_merkle_proofs(
    rows: list[tuple], fan_out: int = 2
) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a (row, subroot, proof) tuple for each row."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    ):
        groups[row[2] is not None, (row[2] or "").encode()].append(row)
    sorted_groups = [groups[key] for key in sorted(groups)]
    trees = [tree(list(map(leaf, group)), fan_out) for group in sorted_groups]
    root, subroot_proofs = tree([subroot for subroot, _ in trees], fan_out)
    return root, [
        (row, subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            sorted_groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def assert_proofs_match(proofs, expected_proofs: list[tuple]) -> None:
    actual = proofs.selectExpr(
        "doc_id", "leaf", "subroot", concat_proof_digests("proof")
    )
    assert count_rows(actual, "*") == Counter(
        (row[0], leaf(row), subroot, "".join(map("".join, proof)))
        for row, subroot, proof in expected_proofs
    )


@pytest.fixture(scope="module")
def odd_rows(documents) -> list[tuple]:
    languages = [None, "", "en", "en", "￿", "𝒳"]
    rows = [
        (
            doc_id,
            [None, "", "wéb"][i % 3],
            languages[i % 6],
            text and len(text) or None,
            text,
        )
        for i, (doc_id, text) in enumerate(documents)
    ]
    return [*rows, *[rows[2]] * 40, (None,) * 5, (77, "-", "alone", -1, "-")]


@pytest.fixture(scope="module")
def manifest(spark, odd_rows, tmp_path_factory) -> Manifest:
    path = str(tmp_path_factory.mktemp("manifest"))
    docs = create_df(spark, SCHEMA, odd_rows).selectExpr("*", *CONFLICTING_COLUMN_EXPRS)
    Manifest.of(docs, forest=MerkleForest(page_levels=3)).save(path)
    return Manifest.load(spark, path)


def test_audit_verifies_unchanged_edge_case_rows(spark, manifest, odd_rows):
    root, expected_proofs = reference_merkle_proofs(odd_rows)
    audited = manifest.audit(
        create_df(spark, SCHEMA, odd_rows).selectExpr("*", *CONFLICTING_COLUMN_EXPRS)
    ).cache()
    assert_proofs_match(audited, expected_proofs)
    assert "NestedLoop" not in audited._jdf.queryExecution().toString()
    assert count_rows(audited, "root", "folded_root", "verified") == {
        (root, root, True): len(odd_rows)
    }


def test_detects_updated_deleted_and_inserted_rows(spark, manifest, odd_rows):
    # Simulate tampering: append to a text, replace a null with "", delete a row and insert another.
    changes = {
        3: (*odd_rows[3][:4], odd_rows[3][4] + " "),
        6: (6, "", *odd_rows[6][2:]),
    }
    rows = [changes.get(row[0], row) for row in odd_rows if row[0] != 9] + [
        (1, *odd_rows[0][1:])
    ]
    docs = create_df(spark, SCHEMA, rows)
    failed = (
        manifest.audit(docs)
        .filter("NOT verified")
        .selectExpr("doc_id", "folded_root IS NULL")
    )
    assert count_rows(failed, "*") == Counter([(3, False), (6, False), (9, True)])
    assert count_rows(manifest.unlisted(docs), "*") == Counter([(1,), (3,), (6,)])


def test_root_is_recomputed_from_proofs_of_selected_rows(spark, manifest):
    proofs = manifest.proofs(create_df(spark, "doc_id int", [77, 13, 13, 5000]))
    assert count_rows(
        proofs.selectExpr("doc_id", root_from_proof("leaf", "proof")), "*"
    ) == {
        (77, manifest.root): 1,
        (13, manifest.root): 1,
    }


def test_ternary_trees_of_varying_size_match_reference_without_broadcast(crowded_spark):
    sizes = [*range(1, 12), 27, 28, 81, 82]
    rows = [
        (100 * size + i, "s", f"g{size}", 0, "") for size in sizes for i in range(size)
    ]
    manifest = Manifest.of(
        create_df(crowded_spark, SCHEMA, rows), forest=MerkleForest(3, page_levels=2)
    )
    root, expected_proofs = reference_merkle_proofs(rows, fan_out=3)
    assert manifest.root == root
    assert_proofs_match(manifest.proofs(), expected_proofs)


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark, odd_rows):
    single_row_manifest = Manifest.of(create_df(spark, SCHEMA, odd_rows[:1]))
    assert (
        single_row_manifest.root == leaf(odd_rows[0])
        and single_row_manifest.proofs().first().proof == []
    )
    empty_df = create_df(spark, SCHEMA, [])
    empty_manifest = Manifest.of(empty_df)
    assert (
        empty_manifest.root is None and empty_manifest.audit(empty_df).collect() == []
    )
