"""A Merkle manifest: one root digest for a dataset and an inclusion proof for each row.

The rows of each group form a Merkle tree, and the group subroots form a top-level tree. Anyone with
the root can verify a row using only its proof, and so check the integrity of the training data.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wordweir.frames import aggregate_by, with_columns, with_expensive_columns
from wordweir.functions.sql import Sql
from wordweir.llm.merkle import PROOF_PATH_TYPE, MerkleForest
from wordweir.scaling.joins import lookup_join, measure, salted_join, semi_join
from wordweir.scaling.ordering import add_row_numbers
from wordweir.session import run_with_metrics, write_and_read

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BINARY_FOREST = MerkleForest()

_TABLES = ("leaves", "groups", "group_pages", "top_pages")
_METADATA_FIELDS = {
    "root": "string",
    "n_groups": "long",
    "largest_group": "long",
    "fields": "array<string>",
}


@dataclass(frozen=True)
class Manifest:
    """Every row is a leaf, so repeated rows are repeated leaves, and a lone leaf is its subroot.

    Leaves ascend by ``doc_id`` within their group, null first and ties by digest. Groups ascend
    bytewise, null first. A null field differs from an empty one, texts of any length are hashed
    whole, and other columns are ignored. An empty table has no leaves, and None for its root.
    """

    # ``doc_id, leaf, tree, rank``; ``tree`` is the group index and ``rank`` the leaf index within
    # the group, both zero-based.
    leaves: DataFrame
    # ``tree, name, n_leaves, subroot``
    groups: DataFrame
    group_pages: DataFrame
    top_pages: DataFrame
    forest: MerkleForest
    root: str | None
    n_groups: int
    largest_group: int
    fields: list[str]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        group_by: str = "lang",
        fields: Sequence[str] = FIELDS,
        forest: MerkleForest = BINARY_FOREST,
    ) -> Self:
        """Build a manifest by hashing ``fields``. Reads ``docs`` once and shuffles no text."""
        # Wrap the group name in a struct to make the join null-safe.
        group_key = f"struct(string(`{group_by}`) AS name) AS name"
        hashed = docs.selectExpr(
            "bigint(doc_id) AS doc_id", f"{leaf_digest(fields)} AS leaf", group_key
        )
        numbered_rows = add_row_numbers(
            write_and_read(hashed), ["name.name", "doc_id", "leaf"], "place"
        )
        group_ranges = aggregate_by(
            numbered_rows, ["name"], first="min(place)", width="count(*)"
        )
        numbered_groups = with_columns(
            add_row_numbers(group_ranges, ["first"], "tree"), tree="tree - 1L"
        )
        groups = measure(numbered_groups, widest="coalesce(max(width), 0)")
        n_groups = groups.facts["n_rows"]
        max_group_size = groups.facts["widest"]

        ranked = with_columns(
            lookup_join(numbered_rows, groups, ["name"]), rank="place - first"
        )
        leaves = write_and_read(
            ranked.select("doc_id", "leaf", "tree", "rank", "width")
        )
        subroots, group_pages = forest.grow(
            leaves.withColumnRenamed("leaf", "digest"), max_group_size
        )
        top_leaves = subroots.selectExpr(
            "0L tree", "tree rank", "digest", f"{n_groups}L width"
        )
        root_df, top_pages = forest.grow(top_leaves, n_groups)
        group_summary = groups.rows.join(subroots, "tree").selectExpr(
            "tree", "name.name", "width AS n_leaves", "digest AS subroot"
        )
        tables = leaves.drop("width"), group_summary, group_pages, top_pages
        root = root_df.first().digest if n_groups else None
        return cls(*tables, forest, root, n_groups, max_group_size, list(fields))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        tables = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
        metadata = spark.read.parquet(f"{path}/head").first()
        return cls(
            *tables,
            MerkleForest(metadata.fan_out, metadata.page_levels),
            *(metadata[x] for x in _METADATA_FIELDS),
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory, with the root in the single-row ``head`` table."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        self._head().write.parquet(f"{path}/head")

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id, leaf, subroot, proof`` for all leaves, or only for those in ``ids``.

        A proof has one step per level, from leaf to root. Verify it with ``root_from_proof``.
        """
        if ids is None:
            return self._prove(self.leaves)
        requested_ids = measure(ids.selectExpr("bigint(doc_id) AS doc_id").distinct())
        return self._prove(semi_join(self.leaves, requested_ids, ["doc_id"]))

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` for all leaves, each verified against the ``docs`` row with its id.

        ``folded_root`` is the root recomputed from that row and the proof, or null if the row is
        missing, and ``verified`` is whether it equals ``root``. If several rows share the id, the
        one matching the leaf is used if present, otherwise the one with the smallest digest. See
        also ``unlisted``.
        """
        row_digests = self._claims(docs)
        digests_by_id, metrics = run_with_metrics(
            write_and_read,
            aggregate_by(
                row_digests,
                ["id"],
                claim="min(claim)",
                is_shared="min(claim) <> max(claim)",
            ),
            is_any_shared="bool_or(is_shared)",
        )
        requests = salted_join(
            with_columns(self.leaves, id="struct(doc_id)"),
            digests_by_id,
            ["id"],
            "left",
        )
        if metrics["is_any_shared"]:
            distinct_digests = write_and_read(
                row_digests.selectExpr("claim leaf", "true is_present").distinct()
            )
            requests = salted_join(
                write_and_read(requests), distinct_digests, ["leaf"], "left"
            )
            requests = with_columns(requests, claim="if(is_present, leaf, claim)")
        proofs = self._prove(requests.select(*self.leaves.columns, "claim"))
        with_computed_root = with_expensive_columns(
            proofs, folded_root=root_from_proof("claim", "proof")
        ).drop("claim")
        with_expected_root = with_computed_root.withColumn(
            "root", lit(self.root).cast("string")
        )
        return with_columns(with_expected_root, verified="folded_root <=> root")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each row that matches no leaf, i.e. was modified or added."""
        known_digests = self.leaves.selectExpr("leaf AS claim").distinct()
        unmatched = salted_join(
            write_and_read(self._claims(docs)), known_digests, ["claim"], "anti"
        )
        return unmatched.select("id.doc_id")

    def _claims(self, docs: DataFrame) -> DataFrame:
        id_expr = "struct(bigint(doc_id) AS doc_id) AS id"
        return docs.selectExpr(id_expr, f"{leaf_digest(self.fields)} AS claim")

    def _head(self) -> DataFrame:
        metadata_columns = {
            name: lit(getattr(self, name)).cast(dtype)
            for name, dtype in _METADATA_FIELDS.items()
        }
        forest_columns = {
            name: lit(value) for name, value in asdict(self.forest).items()
        }
        return (
            self.leaves.sparkSession.range(0, 1, 1, 1)
            .withColumns(metadata_columns | forest_columns)
            .drop("id")
        )

    def _prove(self, requests: DataFrame) -> DataFrame:
        """Build proofs by descending from the root to the subroots, then to the requested leaves."""
        root_df = self._head().selectExpr(
            "0L tree", "root digest", f"CAST(array() AS {PROOF_PATH_TYPE}) path"
        )
        groups = self.groups.selectExpr(
            "0L AS tree", "tree AS rank", "tree AS group_no"
        )
        paths = self.forest.descend(
            self.top_pages, write_and_read(root_df), groups, self.n_groups
        )
        subroots = paths.selectExpr("group_no AS tree", "digest", "path")
        leaf_requests = requests.drop("leaf")
        paths = self.forest.descend(
            self.group_pages, subroots, leaf_requests, self.largest_group
        )
        passthrough_columns = requests.drop(*self.leaves.columns).columns
        return paths.selectExpr(
            "doc_id",
            "digest AS leaf",
            "top AS subroot",
            "reverse(path) AS proof",
            *passthrough_columns,
        )


def leaf_digest(fields: Sequence[str]) -> Sql:
    """Return SQL for a row's digest, encoding each field as ``<n_bytes>:<value>``, or ``-`` if null."""
    values = (f"string(`{name}`)" for name in fields)
    length_prefixed = (
        f"coalesce(octet_length({value}) || ':' || {value}, '-')" for value in values
    )
    return f"sha2(concat({', '.join(length_prefixed)}), 256)"


def root_from_proof(leaf: Sql, proof: Sql) -> Sql:
    """Return SQL that recomputes the root from a leaf and its proof, without the manifest."""
    parent_digest = "sha2(step.before || node || step.after, 256)"
    return f"aggregate({proof}, {leaf}, (node, step) -> {parent_digest})"


def concat_proof_digests(proof: Sql) -> Sql:
    """Return SQL that concatenates a proof's digests, level by level and left to right."""
    return f"array_join(transform({proof}, step -> step.before || step.after), '')"
