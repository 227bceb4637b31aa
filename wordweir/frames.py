"""Helpers for applying SQL expressions to DataFrames. Keyword arguments name the output columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordweir.functions.sql import Sql

Transform = Callable[[DataFrame], DataFrame]


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def with_columns(df: DataFrame, /, **columns: Sql) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate_by(df: DataFrame, keys: Sequence[Sql], /, **aggregates: Sql) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``."""
    agg_columns = (F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    return df.groupBy(*map(F.expr, keys)).agg(*agg_columns)


def with_expensive_columns(df: DataFrame, /, **columns: Sql) -> DataFrame:
    """Add expensive columns that a filter will read. Each may reference the earlier ones.

    Predicate pushdown inlines column expressions, so they would be evaluated once per reference
    and inside scans and joins. A single-element ``explode`` acts as a pushdown barrier.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, F.expr(f"explode(array({expr}))"))
    return df


def filter_without_pushdown(df: DataFrame, condition: Sql) -> DataFrame:
    """Apply an expensive filter without pushdown, so it runs after upstream filters and joins."""
    return with_expensive_columns(df, _keep=condition).filter("_keep").drop("_keep")


def repartition_small_input(
    df: DataFrame, *keys: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores when its rows are expensive to process.

    ``df`` is either a scan with too few files to use every core, or an aggregate of a small
    ``scan`` that would be coalesced into one partition. A subsequent grouping by ``keys`` reuses
    the partitioning. Large inputs have enough splits and are returned without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (df if scan is None else scan).rdd.getNumPartitions() <= n_cores
    if is_small and (scan is not None or len(df.inputFiles()) < n_cores):
        return df.repartition(n_cores, *keys)
    return df
