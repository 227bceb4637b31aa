"""Size-limited sampling for fitting small models."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wordweir.functions.sql import Sql


def bounded_sample(df: DataFrame, key: Sql, sample_size: int) -> pa.Table:
    """Return the ``sample_size`` rows with the smallest ``key`` hashes, regardless of partitioning.

    Rows are pre-filtered by hash during the scan, so each task sends only a few candidates.
    """
    uniform_hash = expr(
        f"shiftrightunsigned(xxhash64('sample', {key}), 11) / pow(2, 53)"
    )
    fraction = (1.2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(uniform_hash < fraction)
        .orderBy(uniform_hash)
        .limit(sample_size)
        .toArrow()
    )
