"""Build many content-addressed Merkle trees at once and generate their inclusion proofs.

Each internal node is a record that maps its digest to its children. A leaf lookup starts at the
root and, at each record, follows the child selected by the next digit of the leaf's rank. The
siblings along the way form its proof path.

Records are stored in pages: multi-level subtrees keyed by their root digest, so a billion leaves
need three joins instead of thirty. Requests are grouped for as long as their ranks share a prefix,
which keeps the upper nodes from becoming hot keys.
"""

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns
from wordweir.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    offsets_to_row_indices,
)
from wordweir.llm.blocks import Batches, map_batches, slice_by_weight
from wordweir.session import write_and_read

# One entry per level: the concatenated digests of the siblings before and after the node.
PROOF_PATH_TYPE = "array<struct<before string, after string>>"

_NODE_TYPE = pa.struct({"digest": pa.string(), "children": pa.list_(pa.string())})
# Identical subtrees share a page only within one salt value (``lane``), to avoid hot keys.
_PARTITION_SALT = "pmod(hash(tree, rank), 1024)"
_NODES_PER_BLOCK = 8192


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees with ``fan_out`` children per node; the last node of a level may have fewer.

    A parent's digest is the lowercase hex SHA-256 of its children's concatenated digests.
    """

    fan_out: int = 2
    page_levels: int = 10

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.page_levels < 1:
            raise ValueError(
                "a node needs room for two children, and a page for one level"
            )

    @property
    def page_width(self) -> int:
        return self.fan_out**self.page_levels

    def grow(self, nodes: DataFrame, max_leaves: int) -> tuple[DataFrame, DataFrame]:
        """Build the trees and return the root ``digest`` of each ``tree``, along with the pages.

        ``nodes`` holds the leaves: ``tree``, zero-based ``rank``, ``digest`` and ``width`` (the
        tree's leaf count). Pages have ``step``, ``lane``, ``digest``, ``n_levels`` and ``records``.
        """
        page_width, pages = self.page_width, []
        schema = "tree long, rank long, width long, n_levels int, digest string, "
        schema += "records array<struct<digest string, children array<string>>>"
        for step in range(self._n_steps(max_leaves)):
            digests_expr = "sort_array(collect_list((rank, digest))).digest"
            grouped = aggregate_by(
                nodes,
                ["tree", f"rank div {page_width} AS rank", "width"],
                below=digests_expr,
            )
            nodes = write_and_read(map_batches(grouped, self._hash_runs, schema))
            page_columns = (
                f"{step} AS step",
                f"{_PARTITION_SALT} AS lane",
                "digest",
                "n_levels",
                "records",
            )
            pages.append(nodes.filter("n_levels > 0").selectExpr(*page_columns))
        return nodes.select("tree", "digest"), reduce(DataFrame.union, pages)

    def descend(
        self, pages: DataFrame, roots: DataFrame, requests: DataFrame, max_leaves: int
    ) -> DataFrame:
        """Traverse from the root to each requested leaf, collecting its proof path.

        Requests must be unique by ``tree`` and ``rank``. ``roots`` has ``tree``, ``digest`` and the
        ``path`` so far. The result has the request's other columns, the leaf's ``digest``, its
        ``path`` and the root digest as ``top``.
        """
        payload_expr = f"struct({', '.join(requests.drop('tree', 'rank').columns)})"
        pending = with_columns(requests, load=payload_expr)
        requests_by_step = []
        for _ in range(self._n_steps(max_leaves)):
            page_keys = ["tree", f"rank div {self.page_width} AS rank"]
            grouped = write_and_read(
                aggregate_by(pending, page_keys, wishes="collect_list((rank, load))")
            )
            pending = with_columns(grouped, load="true")
            requests_by_step = [*requests_by_step, grouped]

        frontier = with_columns(roots, rank="0L", top="digest")
        for step, grouped in reversed(list(enumerate(requests_by_step))):
            step_pages = pages.filter(f"step = {step}").dropDuplicates(
                ["digest", "lane"]
            )
            lookups = with_columns(
                frontier.drop("load").join(grouped, ["tree", "rank"]),
                lane=_PARTITION_SALT,
            )
            frontier = self._through_pages(
                lookups.join(step_pages, ["digest", "lane"], "left")
            )
        return frontier.select("load.*", "digest", "path", "top")

    def _n_steps(self, max_leaves: int) -> int:
        return next(
            n_steps for n_steps in count(1) if self.page_width**n_steps >= max_leaves
        )

    def _hash_runs(self, batches: Batches) -> Batches:
        for block in _iter_node_blocks(batches, "below"):
            pages = map(
                self._hash_run, block["below"].to_pylist(), block["width"].to_pylist()
            )
            widths, n_levels, digests, records = zip(*pages)
            yield (
                block.select(["tree", "rank"])
                .append_column("width", pa.array(widths, pa.int64()))
                .append_column("n_levels", pa.array(n_levels, pa.int32()))
                .append_column("digest", pa.array(digests, pa.string()))
                .append_column("records", pa.array(records, pa.list_(_NODE_TYPE)))
            )

    def _hash_run(self, digests: list[str], width: int) -> tuple[int, int, str, list]:
        """Hash a page's nodes up to the page root, stopping early at the root of the tree."""
        records, n_levels = [], 0
        while width > 1 and n_levels < self.page_levels:
            sibling_groups = list(batched(digests, self.fan_out))
            digests = [
                sha256("".join(children).encode()).hexdigest()
                for children in sibling_groups
            ]
            records += zip(digests, sibling_groups)
            width = -(-width // self.fan_out)
            n_levels = n_levels + 1
        return width, n_levels, digests[0], records

    def _through_pages(self, page_requests: DataFrame) -> DataFrame:
        """Traverse each page, returning a row per request in ``wishes`` with the node reached."""
        payload_type = (
            page_requests.schema["wishes"]
            .dataType.elementType["load"]
            .dataType.simpleString()
        )
        traversed = map_batches(
            page_requests,
            lambda batches: map(self._walk, _iter_node_blocks(batches, "wishes")),
            f"tree long, top string, path {PROOF_PATH_TYPE}, rank long, load {payload_type}, digest string, "
            f"segment {PROOF_PATH_TYPE}",
        )
        return with_columns(traversed, path="path || segment").drop("segment")

    def _walk(self, pages: pa.RecordBatch) -> pa.RecordBatch:
        """Follow the digits of each requested rank through the page's records.

        If a tree is too shallow to have a page at this step, its requests stay at the same node.
        """
        parents, child_lists = pages["records"].flatten().flatten()
        child_offsets = lengths_to_offsets(_sizes(child_lists))
        nodes = pa.concat_arrays([child_lists.flatten(), pages["digest"]])
        node_to_record = pc.index_in(nodes, parents).fill_null(-1).to_numpy()

        ranks, payloads = pages["wishes"].flatten().flatten()
        page_idx = offsets_to_row_indices(lengths_to_offsets(_sizes(pages["wishes"])))
        n_levels = pages["n_levels"].fill_null(0).to_numpy().astype(np.int64)[page_idx]
        node_idx = child_offsets[-1] + page_idx
        path_offsets = lengths_to_offsets(n_levels)
        path_records, path_nodes = np.zeros((2, path_offsets[-1]), np.int64)
        for depth in range(self.page_levels):
            active = np.flatnonzero(n_levels > depth)
            record_idx = node_to_record[node_idx[active]]
            stride = self.fan_out ** (n_levels[active] - 1 - depth)
            node_idx[active] = (
                child_offsets[record_idx]
                + ranks.to_numpy()[active] // stride % self.fan_out
            )
            path_idx = path_offsets[active] + depth
            path_records[path_idx], path_nodes[path_idx] = record_idx, node_idx[active]

        def concat_siblings(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            siblings = nodes.take(concat_ranges(starts, ends - starts))
            return pc.binary_join(
                to_list_array(siblings, lengths_to_offsets(ends - starts)), ""
            )

        sides = concat_siblings(
            child_offsets[path_records], path_nodes
        ), concat_siblings(path_nodes + 1, child_offsets[path_records + 1])
        segments = to_list_array(
            pa.StructArray.from_arrays(sides, ["before", "after"]), path_offsets
        )
        return (
            pages.select(["tree", "top", "path"])
            .take(page_idx)
            .append_column("rank", ranks)
            .append_column("load", payloads)
            .append_column("digest", nodes.take(node_idx))
            .append_column("segment", segments)
        )


def _sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _iter_node_blocks(batches: Batches, nodes_col: str) -> Batches:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_weight(_sizes(batch[nodes_col]), _NODES_PER_BLOCK)
        )
