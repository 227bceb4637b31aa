"""Approximate distinct counts from HyperLogLog sketches, for index sizing and query reach."""

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by
from wordweir.functions.clock import HOUR, slot_start
from wordweir.functions.text import tokenize

# 2^14 registers give a standard error of 0.8%; small sets use a sparse representation.
_SKETCH_BITS = 14


def estimate_vocabulary_growth(documents: DataFrame) -> DataFrame:
    """Count documents and estimate hourly and cumulative distinct tokens per UTC hour."""
    tokens = documents.selectExpr(
        f"{slot_start('arrived_at', HOUR)} AS hour_start",
        f"posexplode_outer({tokenize('text')}) AS (pos, token)",
    )
    hourly_sketches = aggregate_by(
        tokens,
        ["hour_start"],
        n_documents="count_if(coalesce(pos, 0) = 0)",
        sketch=f"hll_sketch_agg(token, {_SKETCH_BITS})",
    )
    # This unpartitioned window processes only one row per hour, regardless of document volume.
    return hourly_sketches.selectExpr(
        "hour_start",
        "n_documents",
        "hll_sketch_estimate(sketch) AS hour_tokens",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY hour_start)) AS total_tokens",
    )


def estimate_query_reach(matches: DataFrame) -> DataFrame:
    """Count each query's matches and estimate the distinct accounts (``msg_key``) that posted them."""
    # Hash the key first because the sketch ignores empty keys.
    account_hash = "if(msg_key IS NULL, NULL, xxhash64(msg_key))"
    return aggregate_by(
        matches,
        ["query_id"],
        n_matches="count(*)",
        n_accounts=f"hll_sketch_estimate(hll_sketch_agg({account_hash}, {_SKETCH_BITS}))",
    )
