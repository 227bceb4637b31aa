"""Exact deduplication using a digest index that supports incremental inserts and deletes.

Each shard of digests has a cuckoo filter. A text whose digest misses the filter is guaranteed to be
new and is never shuffled. Only texts that hit are shuffled by digest and compared in full, so
neither false positives nor hash collisions affect the result.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wordweir.frames import aggregate_by, with_columns
from wordweir.functions.sql import Sql
from wordweir.llm.blocks import Batches, select_id_and_text, map_batches
from wordweir.llm.cuckoo import CuckooFilter, FilterOverflowError
from wordweir.scaling.bloom import BloomFilter
from wordweir.scaling.joins import lookup_join, measure, semi_join
from wordweir.scaling.ordering import top_k_per_group
from wordweir.session import run_with_metrics, write_and_read

DIGEST = "xxhash64(text)"
# Each task holds one shard's keys in memory. The shard count doubles before this is exceeded.
KEYS_PER_SHARD = 2_000_000

_TABLES = ("filters", "keys", "content", "repeated")
_SHARD_SCHEMA = pa.schema(
    {"shard": pa.int32(), "slots": pa.binary(), "hits": pa.list_(pa.int64())}
)

# A shard's updated filter and the digests that hit it.
_ShardResult = tuple[CuckooFilter | None, np.ndarray]
_ShardAction = Callable[[CuckooFilter | None, np.ndarray], _ShardResult]


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of the live documents in a corpus. Every update returns a new index.

    Texts must match exactly, and null is treated as empty. Every row is a document, so a repeated
    row counts as a duplicate, and ids may be null or non-unique. Texts are never truncated, other
    columns are ignored, and empty input produces an empty index.
    """

    # ``shard, slots``: the serialised cuckoo filters, with one entry per live digest.
    filters: DataFrame
    # ``doc_id, digest, text_sha256`` of each live document.
    keys: DataFrame
    # ``doc_id, text, digest`` of each live document. A lazy view of the inputs until ``save``.
    content: DataFrame
    # Each ``digest`` that hit a filter when it was inserted.
    repeated: DataFrame
    n_shards: int

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Build an index over ``docs``, which is re-read whenever texts need to be compared."""
        content = _select_content(docs)
        keys, metrics = run_with_metrics(
            write_and_read, _select_keys(content), n_rows="count(*)"
        )
        return cls._from_keys(keys, content, metrics["n_rows"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        tables = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
        return cls(*tables, spark.read.parquet(f"{path}/shape").first().n_shards)

    def save(self, path: str) -> Self:
        """Write the index to a new directory, with the content range-partitioned by digest."""
        spark = self.keys.sparkSession
        sorted_index = replace(self, content=self.content.orderBy("digest", "doc_id"))
        for name in _TABLES:
            getattr(sorted_index, name).write.parquet(f"{path}/{name}")
        spark.range(1).selectExpr(f"{self.n_shards} AS n_shards").write.parquet(
            f"{path}/shape"
        )
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> Self:
        """Add documents. An overflowing filter is rebuilt at a larger size from its shard's keys."""
        new_content = _select_content(docs)
        new_keys = write_and_read(_select_keys(new_content))
        keys = self.keys.union(new_keys)
        content = self.content.union(new_content)
        if (n_keys := keys.count()) > self.n_shards * KEYS_PER_SHARD:
            return self._from_keys(keys, content, n_keys)

        confirmed_hits = semi_join(
            self.keys.select("digest"), measure(self._hits(new_keys)), ["digest"]
        )
        existing_digests = measure(confirmed_hits.distinct())
        unseen_keys = lookup_join(new_keys, existing_digests, ["digest"], "anti")
        shards, metrics = run_with_metrics(
            write_and_read,
            _map_shards(_extend, unseen_keys, self.filters, self.n_shards),
            overflowed="collect_list(if(slots IS NULL, shard, NULL))",
        )
        if metrics["overflowed"]:
            overflowed_keys = keys.filter(
                expr(_shard_id(self.n_shards)).isin(metrics["overflowed"])
            )
            resized = _map_shards(_extend, overflowed_keys, None, self.n_shards)
            shards = shards.filter("slots IS NOT NULL").union(write_and_read(resized))
        repeated = (
            self.repeated.union(existing_digests.rows)
            .union(_explode_hit_digests(shards))
            .distinct()
        )
        filters = shards.drop("hits")
        return DigestIndex(
            filters, keys, content, write_and_read(repeated), self.n_shards
        )

    def delete(self, ids: DataFrame) -> Self:
        """Delete documents by ``doc_id``, ignoring unknown and null ids.

        A digest is removed from its filter when its last document is deleted, after which the text
        is treated as new.
        """
        deleted_ids = measure(ids.selectExpr("bigint(doc_id) AS doc_id").distinct())
        keys = write_and_read(lookup_join(self.keys, deleted_ids, ["doc_id"], "anti"))
        affected = measure(
            semi_join(self.keys, deleted_ids, ["doc_id"]).select("digest").distinct()
        )
        remaining = semi_join(keys.select("digest"), affected, ["digest"]).distinct()
        shards = _map_shards(
            _delete_digests,
            affected.rows.subtract(remaining),
            self.filters,
            self.n_shards,
        )
        return replace(
            self,
            filters=write_and_read(shards.drop("hits")),
            keys=keys,
            content=lookup_join(self.content, deleted_ids, ["doc_id"], "anti"),
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each live document.

        The largest id in each duplicate group is kept, with null ordered lowest. Rows with the same
        id and text share the same ``kept`` value; use ``deduplicate`` to keep only one of them.
        """
        duplicates = measure(
            self._verified(self.repeated).filter("group_size > 1").drop("digest")
        )
        joined = lookup_join(self.keys, duplicates, ["text_sha256"], "left")
        return with_columns(joined, keep_id="coalesce(keep_id, doc_id)").selectExpr(
            "doc_id",
            "keep_id",
            "coalesce(group_size, 1) AS group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, keep_id, group_size`` for each row of ``docs`` without inserting it.

        ``keep_id`` and ``group_size`` describe the live documents with the same text, and are null
        and 0 if there is no match.
        """
        query_keys = write_and_read(_select_keys(_select_content(docs)))
        matches = measure(self._verified(self._hits(query_keys)).drop("digest"))
        return lookup_join(query_keys, matches, ["text_sha256"], "left").selectExpr(
            "doc_id", "keep_id", "coalesce(group_size, 0) AS group_size"
        )

    @classmethod
    def _from_keys(cls, keys: DataFrame, content: DataFrame, n_keys: int) -> Self:
        n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(-(-2 * n_keys // KEYS_PER_SHARD), n_partitions)
        shards = write_and_read(_map_shards(_extend, keys, None, n_shards))
        return cls(
            shards.drop("hits"), keys, content, _explode_hit_digests(shards), n_shards
        )

    def _hits(self, keys: DataFrame) -> DataFrame:
        return _explode_hit_digests(
            _map_shards(_probe_filter, keys, self.filters, self.n_shards)
        )

    def _verified(self, hits: DataFrame) -> DataFrame:
        """Group the live documents whose digest is in ``hits`` by their full text.

        With partial aggregation, each task shuffles each of its distinct texts only once.
        """
        return aggregate_by(
            semi_join(self.content, measure(hits), ["digest"]),
            ["digest", "text"],
            keep_id="max(doc_id)",
            group_size="count(*)",
            text_sha256="sha2(text, 256)",
        ).drop("text")


def deduplicate(docs: DataFrame) -> DataFrame:
    """Keep the row with the largest ``doc_id`` for each distinct text, preserving all columns."""
    repeated_digests = measure(DigestIndex.of(docs).repeated)
    bloom = BloomFilter.of(
        repeated_digests.rows, ["digest"], repeated_digests.facts["n_rows"]
    )
    wrapped = docs.selectExpr(
        "doc_id", "coalesce(string(text), '') AS text", "struct(*) AS row"
    )
    hashed = with_columns(wrapped, digest=DIGEST)
    deduplicated = top_k_per_group(
        bloom.suspects(hashed), ["digest", "text"], ["doc_id DESC"], 1
    )
    return bloom.others(hashed).select("row.*").union(deduplicated.select("row.*"))


def _select_content(docs: DataFrame) -> DataFrame:
    return with_columns(select_id_and_text(docs), digest=DIGEST)


def _select_keys(content: DataFrame) -> DataFrame:
    return content.selectExpr("doc_id", "digest", "sha2(text, 256) AS text_sha256")


def _shard_id(n_shards: int) -> Sql:
    return f"int(pmod(digest, {n_shards}))"


def _explode_hit_digests(shards: DataFrame) -> DataFrame:
    return shards.selectExpr("explode(hits) AS digest")


def _map_shards(
    action: _ShardAction, keys: DataFrame, filters: DataFrame | None, n_shards: int
) -> DataFrame:
    """Run ``action(filter, digests)`` in one task per shard and return ``shard, slots, hits``."""

    def process_shard(batches: Batches) -> Batches:
        if shard_batches := list(batches):
            rows = pa.Table.from_batches(shard_batches)
            stored = [
                CuckooFilter(slots) for slots in rows["slots"].drop_null().to_pylist()
            ]
            cuckoo, hits = action(
                next(iter(stored), None), rows["digest"].drop_null().to_numpy()
            )
            shard = rows["shard"][0].as_py()
            yield pa.record_batch(
                [[shard], [cuckoo and bytes(cuckoo)], [np.unique(hits)]], _SHARD_SCHEMA
            )

    rows = with_columns(
        map_batches(keys.select("digest"), _cap_duplicate_digests, "digest long"),
        shard=_shard_id(n_shards),
        slots="binary(NULL)",
    )
    if filters is not None:
        rows = rows.unionByName(filters, allowMissingColumns=True)
    schema = "shard int, slots binary, hits array<long>"
    return map_batches(rows.repartitionById(n_shards, "shard"), process_shard, schema)


def _cap_duplicate_digests(batches: Batches) -> Batches:
    """Keep at most two copies of each digest per batch, to limit shuffle skew from hot keys.

    The second copy is enough to register a filter hit.
    """
    for batch in batches:
        digests, counts = np.unique(batch["digest"].to_numpy(), return_counts=True)
        yield pa.record_batch({"digest": np.repeat(digests, np.minimum(counts, 2))})


def _extend(stored: CuckooFilter | None, digests: np.ndarray) -> _ShardResult:
    """Insert digests that are not yet in the index.

    A stored filter cannot be resized here, so ``None`` is returned in its place if it overflows.
    """
    cuckoo = stored or CuckooFilter.with_room_for(len(digests))
    while True:
        try:
            is_hit = cuckoo.admit(digests)
            # A false positive needs its own slot to survive deletion of the colliding digest.
            cuckoo.insert(np.setdiff1d(digests[is_hit], digests[~is_hit]))
            return cuckoo, digests[is_hit]
        except FilterOverflowError:
            if stored:
                return None, digests[:0]
            cuckoo = CuckooFilter.with_room_for(cuckoo.n_slots)


def _delete_digests(stored: CuckooFilter, digests: np.ndarray) -> _ShardResult:
    stored.delete(digests)
    return stored, digests[:0]


def _probe_filter(stored: CuckooFilter | None, digests: np.ndarray) -> _ShardResult:
    return None, digests[stored.contains(digests)] if stored else digests[:0]
