"""Forecast how many documents each query will match, for alert capacity planning."""

from datetime import timedelta

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by
from wordweir.functions.clock import MINUTE, time_bucket_index
from wordweir.functions.sql import Sql
from wordweir.operators.matching import FormIndex
from wordweir.session import materialize

FORECAST_HORIZON = timedelta(hours=6)

# The backtest has less history than the forecast, so its correction is damped by this weight
# times the fraction of pre-cutoff documents used for training.
_BACKTEST_WEIGHT = 2 / 3
# Coefficients are rounded so that results don't depend on floating-point summation order.
_DECIMALS = 4


def forecast_hits(index: FormIndex, cutoff: Sql) -> DataFrame:
    """Return each query's ``n_before`` and ``n_after`` the ``cutoff``, and ``predicted`` for the latter.

    The naive forecast scales a query's pre-cutoff matches by document volume. However, trending
    topics decline and inactive queries pick up, so counts regress to the mean. A backtest estimates
    this effect: pre-cutoff documents are split in the ratio of pre- to post-cutoff documents, and
    the second split's matches are regressed on their naive forecast from the first, on a log scale.
    The forecast uses only the total count of post-cutoff documents.
    """
    count_exprs = {
        "n_before": f"count_if(arrived_at < {cutoff})",
        "n_after": f"count_if(arrived_at >= {cutoff})",
    }
    n_before, n_after = aggregate_by(index.documents, [], **count_exprs).first()
    train_fraction = n_before / max(n_before + n_after, 1)
    is_training = _is_among_earliest(
        index.documents.filter(f"arrived_at < {cutoff}"), train_fraction * n_before
    )
    count_exprs["n_training"] = f"count_if(arrived_at < {cutoff} AND {is_training})"
    n_training = index.documents.selectExpr(count_exprs["n_training"]).first()[0]
    counts = materialize(index.totals(**count_exprs))

    backtest_actual = "log1p(n_before - n_training)"
    backtest_forecast = (
        f"log1p(n_training * {(n_before - n_training) / max(n_training, 1)}D)"
    )
    regression_exprs = (
        f"regr_{coef}({backtest_actual}, {backtest_forecast})"
        for coef in ("slope", "intercept")
    )
    fit = counts.selectExpr(*regression_exprs).first()
    # The regression is undefined only if the predictor is the same for all queries.
    slope, intercept = (
        (1, 0) if fit[0] is None else (round(value, _DECIMALS) for value in fit)
    )

    naive = f"log1p(n_before * {n_after / max(n_before, 1)}D)"
    correction = f"{intercept}D + {slope}D * {naive} - {naive}"
    predicted = f"greatest(expm1({naive} + {_BACKTEST_WEIGHT * train_fraction}D * ({correction})), 0)"
    return counts.selectExpr(
        "query_id", "n_before", "n_after", f"{predicted} AS predicted"
    )


def _is_among_earliest(documents: DataFrame, count: float) -> Sql:
    """Build a predicate for roughly the earliest ``count`` documents, hash-sampling the last minute."""
    minute = time_bucket_index("arrived_at", MINUTE)
    boundary = (
        aggregate_by(documents, [f"{minute} AS minute"], n="count(*)")
        .selectExpr(
            "minute", f"({count}D - sum(n) OVER (ORDER BY minute)) / n + 1 AS share"
        )
        .filter("share > 0 AND share <= 1")
        .first()
    )
    if not boundary:
        return "false"
    is_sampled = f"pmod(xxhash64(msg_id), 1000) < {1000 * boundary.share}D"
    return f"({minute} < {boundary.minute} OR {minute} = {boundary.minute} AND {is_sampled})"
