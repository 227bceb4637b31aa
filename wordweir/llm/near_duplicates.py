"""Near-duplicate detection with MinHash LSH: sketch, band, verify on full shingle sets, cluster.

Identical sets are deduplicated, and sets that match in a band share a bucket. All comparisons run
in bounded-size tiles, each of which emits a spanning forest of its edges instead of every pair.

The first pass assigns each set to at most two tiles, one of them with its pivot, the lowest-numbered
set in any of its buckets. This connects a cluster of near-duplicates at linear cost. The second pass
compares clusters that still share a bucket. A candidate pair skips verification only if its sketch
agreement is more than six standard deviations below that expected at the similarity threshold.
"""

from dataclasses import dataclass
from itertools import count, pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from wordweir.frames import repartition_small_input, aggregate_by, with_columns
from wordweir.llm.arrays import to_binary_array, from_binary_array, run_offsets, mix64
from wordweir.llm.blocks import (
    Batches,
    select_id_and_text,
    map_batches,
    iter_text_blocks,
    unique_column_name,
    rebatch_by_key,
)
from wordweir.llm.components import connected_components, local_components
from wordweir.llm.sketching import (
    compute_fingerprints,
    compute_intersection_sizes,
    build_shingle_sets,
    compute_sketches,
)
from wordweir.scaling.joins import Measured, lookup_join, measure, salted_join
from wordweir.session import materialize, write_and_read

# Fixed overhead added to each set's shingle count, so that tiles of tiny sets are bounded too.
_SET_WEIGHT = 2_000
# Skip verification when sketch agreement is this many standard deviations below the threshold.
_SCREEN_DEVIATIONS = 6
_ANY_BAND = -1


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose ``width``-word shingles reach a Jaccard similarity of ``percent``.

    With the default bands, the false negative rate is about three in a million for a pair at
    exactly 80 percent, and seven in a billion at 85 percent. There are no false positives.
    """

    width: int = 5
    percent: int = 80
    n_bands: int = 32
    band_size: int = 5
    slice_weight: int = 600_000

    def group(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

        The component ID is the smallest ID in the connected component, and that document is kept.
        Text that is null or has no words matches nothing. Rows with the same ID count as one
        document with all of their matches. A row with a null ID matches nothing, has no component
        and is kept. Long texts are not truncated, other columns are ignored, and empty input
        returns no rows.
        """
        sketches, components = self._find(docs)
        grouped = _with_component_id(sketches, components, "doc_id", "component_id")
        kept_expr = "doc_id <=> component_id AS kept"
        return grouped.selectExpr("doc_id", "n_shingles", "component_id", kept_expr)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``group`` keeps, with all columns, deduplicated by ID and text."""
        duplicate_id_col = unique_column_name(docs, "node")
        row_number_col = unique_column_name(docs, "copy_no")
        duplicates = self._find(docs)[1].selectExpr(f"node AS {duplicate_id_col}")
        retained = docs.join(
            duplicates.hint("merge"), expr(f"doc_id = {duplicate_id_col}"), "anti"
        )
        row_number_expr = (
            "row_number() OVER (PARTITION BY doc_id, text ORDER BY doc_id)"
        )
        return (
            retained.withColumn(row_number_col, expr(row_number_expr))
            .filter(f"{row_number_col} = 1")
            .drop(row_number_col)
        )

    def _find(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's sketch, and the component of each ID other than component minimums."""
        texts = select_id_and_text(docs)
        schema = "doc_id long, n_shingles long, fingerprint binary, sketch binary"
        sketches = write_and_read(map_batches(texts, self._sketch, schema))
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sets = write_and_read(
            aggregate_by(
                valid_sketches,
                ["fingerprint", "n_shingles", "sketch"],
                doc_id="min(doc_id)",
                n_copies="count(*)",
            ).withColumn("set_no", monotonically_increasing_id())
        )
        exact_match_edges = salted_join(
            valid_sketches.selectExpr("fingerprint", "doc_id AS copy_id"),
            distinct_sets.filter("n_copies > 1").select("fingerprint", "doc_id"),
            ["fingerprint"],
        ).select("copy_id", "doc_id")

        members = write_and_read(
            self._bucket_members(distinct_sets).join(distinct_sets, "set_no")
        )
        shingle_sets = write_and_read(self._full_sets(texts, members))
        edges = self._verified(measure(self._first_tiles(members)), shingle_sets)
        components = connected_components(edges.union(exact_match_edges))

        unresolved = self._undecided(members, components, shingle_sets)
        if not unresolved.isEmpty():
            candidates = self._screened(self._tiles_across_groups(unresolved), members)
            edges = self._verified(candidates, shingle_sets)
            for endpoint_col in edges.columns:
                edges = _with_component_id(
                    edges, components, endpoint_col, endpoint_col
                )
            cross_component_edges = materialize(
                edges.filter("doc_id != linked_id").distinct()
            )
            if not cross_component_edges.isEmpty():
                components = connected_components(
                    components.union(cross_component_edges)
                )
        return sketches, components

    def _bucket_members(self, sets: DataFrame) -> DataFrame:
        """Return each set's shared ``buckets`` and ``pivot``, deduplicating buckets by members."""
        band_bytes = 2 * self.band_size
        bucket_exprs = (
            f"xxhash64({band}, substring(sketch, {band * band_bytes + 1}, {band_bytes}))"
            for band in range(self.n_bands)
        )
        bands = repartition_small_input(sets).selectExpr(
            "set_no",
            f"n_shingles + {_SET_WEIGHT} AS weight",
            f"posexplode(array({', '.join(bucket_exprs)})) AS (band, bucket)",
        )
        shared_buckets = aggregate_by(
            bands,
            ["bucket", "band"],
            size="count(*)",
            roster="bit_xor(xxhash64(set_no))",
            pivot="min(set_no)",
            n_slices=f"ceil(sum(weight) / {self.slice_weight})",
        ).filter("size > 1")
        distinct_buckets = aggregate_by(
            shared_buckets,
            ["roster", "pivot", "n_slices"],
            bucket="min_by(bucket, band)",
        )
        return aggregate_by(
            lookup_join(bands, measure(distinct_buckets.drop("roster")), ["bucket"]),
            ["set_no", "weight"],
            buckets="collect_list((bucket, band))",
            pivot="min(pivot)",
            fullest="max((n_slices, bucket))",
        )

    def _first_tiles(self, members: DataFrame) -> DataFrame:
        """Build a tile for each slice of the sets that share a pivot, including the pivot itself.

        The pivot may not be a true near-duplicate, so sets in oversized buckets are sliced again
        with a different hash. This connects the slices of a large cluster to one another.
        """
        slice_counts = aggregate_by(
            members, ["pivot"], n_slices=f"ceil(sum(weight) / {self.slice_weight})"
        )
        oversized_pivots = measure(slice_counts.filter("n_slices > 1"))
        assignments = lookup_join(
            members.select("set_no", "pivot"), oversized_pivots, ["pivot"], "left"
        )
        pivot_tiles = assignments.selectExpr(
            "xxhash64(pivot, pmod(xxhash64(set_no), n_slices)) AS tile",
            "explode(array(set_no, pivot)) AS set_no",
        )
        bucket_tiles = members.filter("fullest.n_slices > 1").selectExpr(
            "xxhash64(fullest, pmod(xxhash64(fullest, set_no), fullest.n_slices))",
            "set_no",
        )
        return pivot_tiles.distinct().union(bucket_tiles)

    def _undecided(
        self, members: DataFrame, components: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Return the sets in each ``pool`` whose clusters (``label``) still need to be compared.

        A small bucket with several clusters is its own pool. Oversized buckets are pooled by their
        largest cluster, to avoid comparing it again for each band, and have no specific ``band``.
        Sets compared in such a pool count as one cluster in the small pools.
        """
        labelled = _with_component_id(
            members.drop("sketch"), components, "doc_id", "label"
        )
        memberships = materialize(labelled).selectExpr(
            "set_no", "label", "weight", "inline(buckets)"
        )
        buckets = _aggregate_label_weights(memberships, "bucket").selectExpr(
            "bucket",
            f"if(largest_weight + other_weight > {self.slice_weight}, largest, NULL) AS crowd",
        )
        pool_members = materialize(
            lookup_join(memberships, measure(buckets), ["bucket"])
            .withColumn("home", expr("min(crowd) OVER (PARTITION BY set_no)"))
            .selectExpr(
                "if(crowd IS NULL, bucket, xxhash64(crowd)) AS pool",
                f"if(crowd IS NULL, band, {_ANY_BAND}) AS band",
                "set_no",
                "if(crowd IS NULL AND home IS NOT NULL, xxhash64(home), label) AS label",
                "weight",
            )
            .distinct()
        )
        oversized = pool_members.filter(f"band = {_ANY_BAND}")
        if oversized.isEmpty():
            return pool_members
        labels = measure(oversized.select("set_no", "label").distinct())
        eligible_sets = self._able_to_link(
            write_and_read(shingle_sets.join(labels.join_side(), "set_no"))
        )
        candidates = oversized.join(eligible_sets, "set_no", "semi")
        return materialize(
            pool_members.filter(f"band != {_ANY_BAND}").unionByName(candidates)
        )

    def _tiles_across_groups(self, pool_members: DataFrame) -> DataFrame:
        """Build tiles covering every pair in a pool, except pairs within its largest cluster."""
        pools = _aggregate_label_weights(pool_members, "pool").selectExpr(
            "pool",
            "largest",
            f"ceil(largest_weight / {self.slice_weight}) AS n_largest",
            f"ceil(other_weight / {self.slice_weight}) AS n_others",
        )
        sliced = with_columns(
            lookup_join(pool_members, measure(pools), ["pool"]),
            own="""if(label = largest, n_others + pmod(xxhash64(set_no), n_largest),
                      pmod(xxhash64(set_no), n_others))""",
            n_met="if(label = largest, n_others, n_others + n_largest)",
        )
        # A tile holds two slices and also covers the pairs within each slice.
        slice_pairs = sliced.selectExpr(
            "*", "explode(sequence(0L, n_met - 1)) AS met"
        ).filter("met != own")
        tile_expr = "xxhash64(pool, least(own, met), greatest(own, met)) AS tile"
        return slice_pairs.selectExpr(tile_expr, "band", "set_no", "label")

    def _full_sets(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Recompute the ``shingles`` of each given set from the text of its lowest-ID document."""
        set_keys = measure(sets.select("doc_id", "set_no", "fingerprint"))
        schema = "set_no long, doc_id long, shingles binary"
        shingle_sets = map_batches(
            texts.join(set_keys.join_side(), "doc_id"), self._shingle, schema
        )
        return shingle_sets.dropDuplicates(["set_no"])

    def _able_to_link(self, shingle_sets: DataFrame) -> DataFrame:
        """Return the sets that share enough shingles with another ``label`` to possibly match.

        This exact bound takes linear time and prunes buckets caused only by shared boilerplate.
        """
        schema = "set_no long, label long, n_shingles long, shingle long"
        shingles = map_batches(shingle_sets, _explode_shingles, schema)
        shingle_flags = aggregate_by(
            shingles, ["shingle"], is_common="min(label) != max(label)"
        )
        common_shingles = measure(shingle_flags.filter("is_common").select("shingle"))
        overlap_counts = aggregate_by(
            lookup_join(shingles, common_shingles, ["shingle"], "semi"),
            ["set_no", "n_shingles"],
            n_common="count(*)",
        )
        return overlap_counts.filter(f"100 * n_common >= {self.percent} * n_shingles")

    def _screened(self, tiles: DataFrame, sets: DataFrame) -> Measured:
        """Return ``tile`` and ``set_no`` for sets whose sketch suggests a match in that tile."""
        rows = lookup_join(sets.select("set_no", "sketch"), measure(tiles), ["set_no"])
        return measure(
            map_batches(
                _partition_by_tile(rows), self._screen, "tile long, set_no long"
            )
        )

    def _verified(self, candidates: Measured, shingle_sets: DataFrame) -> DataFrame:
        rows = _partition_by_tile(lookup_join(shingle_sets, candidates, ["set_no"]))
        return materialize(
            map_batches(rows, self._verify, "doc_id long, linked_id long")
        )

    def _sketch(self, batches: Batches) -> Batches:
        sketch_size = self.n_bands * self.band_size
        for block in iter_text_blocks(batches):
            hashes, offsets = build_shingle_sets(block["text"], self.width)
            sketches = compute_sketches(hashes, offsets, sketch_size).ravel()
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": compute_fingerprints(hashes, offsets),
                    "sketch": to_binary_array(
                        sketches, np.arange(len(offsets)) * sketch_size
                    ),
                }
            )

    def _shingle(self, batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            shingle_sets = build_shingle_sets(block["text"], self.width)
            rows = block.select(["set_no", "doc_id"]).append_column(
                "shingles", to_binary_array(*shingle_sets)
            )
            yield rows.filter(
                pc.equal(compute_fingerprints(*shingle_sets), block["fingerprint"])
            )

    def _screen(self, batches: Batches) -> Batches:
        """Compare sketches within each tile, assigning each pair to its first matching band."""
        sketch_size = self.n_bands * self.band_size
        threshold = self.percent / 100
        min_matches = sketch_size * threshold - _SCREEN_DEVIATIONS * sqrt(
            sketch_size * threshold * (1 - threshold)
        )
        multipliers = mix64(np.arange(1, self.band_size + 1, dtype=np.uint64))
        for rows in rebatch_by_key(batches, "tile"):
            sketches = from_binary_array(rows["sketch"], np.uint16)[0].reshape(
                -1, sketch_size
            )
            band_keys = sketches.reshape(-1, self.n_bands, self.band_size) @ multipliers
            bands = rows["band"].to_numpy()
            labels = rows["label"].to_numpy()
            tile_offsets = run_offsets(rows["tile"].to_numpy())
            tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
            is_candidate = np.zeros(len(rows), bool)
            active_rows = np.arange(len(rows))
            for gap in count(1):
                active_rows = active_rows[active_rows + gap < tile_ends[active_rows]]
                if not len(active_rows):
                    break
                left = active_rows[labels[active_rows] != labels[active_rows + gap]]
                left = left[~(is_candidate[left] & is_candidate[left + gap])]
                first_band = (band_keys[left] == band_keys[left + gap]).argmax(1)
                left = left[(bands[left] == first_band) | (bands[left] == _ANY_BAND)]
                left = left[
                    np.count_nonzero(sketches[left] == sketches[left + gap], axis=1)
                    >= min_matches
                ]
                is_candidate[left] = is_candidate[left + gap] = True
            yield rows.select(["tile", "set_no"]).filter(is_candidate)

    def _verify(self, batches: Batches) -> Batches:
        """Cluster each tile by exact Jaccard similarity and link members to the lowest ID."""
        for rows in rebatch_by_key(batches, "tile"):
            rows = rows.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
            hashes, offsets = from_binary_array(rows["shingles"], np.uint64)
            roots = np.arange(len(rows))
            for start, end in pairwise(run_offsets(rows["tile"].to_numpy()).tolist()):
                set_offsets = offsets[start : end + 1]
                overlaps = compute_intersection_sizes(
                    hashes[set_offsets[0] : set_offsets[-1]], set_offsets
                )
                sizes = np.diff(set_offsets)
                is_match = 100 * overlaps >= self.percent * (
                    sizes[:, None] + sizes - overlaps
                )
                roots[start:end] = start + local_components(
                    end - start, *np.nonzero(is_match)
                )
            doc_ids = rows["doc_id"]
            edges = pa.record_batch(
                {"doc_id": doc_ids, "linked_id": doc_ids.take(roots)}
            )
            yield edges.filter(roots != np.arange(len(rows)))


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")


def _with_component_id(
    df: DataFrame, components: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component ID of ``id_col``, defaulting to the ID itself."""
    joined = df.join(components.toDF(id_col, "smallest"), id_col, "left")
    return joined.withColumn(output_col, coalesce("smallest", id_col)).drop("smallest")


def _aggregate_label_weights(members: DataFrame, key: str) -> DataFrame:
    """Return the ``largest`` label, its weight and the remaining weight per multi-label ``key``."""
    return aggregate_by(
        aggregate_by(members, [key, "label"], weight="sum(weight)"),
        [key],
        largest="max((weight, label)).label",
        largest_weight="max(weight)",
        other_weight="sum(weight) - max(weight)",
    ).filter("other_weight > 0")


def _explode_shingles(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), 256):
            rows = batch[start : start + 256]
            hashes, offsets = from_binary_array(rows["shingles"], np.int64)
            sizes = np.diff(offsets)
            columns = {
                "set_no": rows["set_no"],
                "label": rows["label"],
                "n_shingles": sizes,
            }
            repeated = {
                name: np.repeat(values, sizes) for name, values in columns.items()
            }
            yield pa.record_batch(repeated | {"shingle": hashes})
