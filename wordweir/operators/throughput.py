"""Throughput metrics for search workers, computed from their logs and ten-second samples."""

from datetime import timedelta

from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns, with_expensive_columns
from wordweir.functions import clock
from wordweir.functions.sql import Sql, quote
from wordweir.scaling.joins import lookup_join, measure
from wordweir.scaling.ordering import add_running_aggregates
from wordweir.session import materialize

# Workers report their counter at this interval, as "(yyyy-MM-dd HH:mm:ss:SSS, worker, count)".
SAMPLE_INTERVAL = timedelta(seconds=10)
_SAMPLE_FORMAT = "(%s, %d, %d)"
_SAMPLE_PATTERN = (
    r"^\((?!0000)(\d{4}-\d\d-\d\d) ((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d):(\d{3})"
    r", (-?\d{1,10}), (\d{1,10})\)\z"
)

_SAMPLE_INTERVAL_SECONDS = SAMPLE_INTERVAL // clock.SECOND
_SAMPLES_PER_MINUTE = clock.MINUTE // SAMPLE_INTERVAL
_SAMPLES_PER_DAY = clock.DAY // SAMPLE_INTERVAL
# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def route(source_name: Sql) -> Sql:
    """Classify a message as ``query``, ``document`` or ``ignored`` by its source component name."""
    return f"""CASE WHEN contains(lower({source_name}), 'query') THEN 'query'
                    WHEN contains(lower({source_name}), 'document') THEN 'document'
                    ELSE 'ignored' END"""


def deduplicate_and_route_entries(log: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated log entries with ``entry_id``, ``route`` and ``columns``."""
    return log.selectExpr(
        "entry_id", f"{route('source_name')} AS route", *columns
    ).distinct()


def window_number(timestamp: Sql) -> Sql:
    """Return the index of the sampling window that contains ``timestamp``."""
    return clock.time_bucket_index(timestamp, SAMPLE_INTERVAL)


def explode_windows(window_ranges: DataFrame) -> DataFrame:
    """Explode each inclusive range from ``first`` to ``last`` into one row per ``window_no``.

    Ranges are split into days and repartitioned, so a long-lived worker is spread over many tasks.
    """
    other_columns = window_ranges.drop("first", "last").columns
    day_end = f"least(day_start + {_SAMPLES_PER_DAY - 1}, last)"
    return (
        window_ranges.filter("first <= last")
        .selectExpr(
            "*", f"explode(sequence(first, last, {_SAMPLES_PER_DAY})) AS day_start"
        )
        .repartition(*other_columns, "day_start")
        .selectExpr(
            *other_columns, f"explode(sequence(day_start, {day_end})) AS window_no"
        )
    )


def format_samples(counts: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``sample_text`` to ``n_handled`` counts per worker and ``window_no``."""
    sampled_at = clock.format_utc(
        clock.time_bucket_start("window_no + 1", SAMPLE_INTERVAL)
    )
    return with_columns(
        counts,
        window_start=clock.time_bucket_start("window_no", SAMPLE_INTERVAL),
        sample_text=f"format_string('{_SAMPLE_FORMAT}', {sampled_at}, worker_id, n_handled)",
    )


def parse_samples(samples: DataFrame) -> DataFrame:
    """Add ``sampled_at``, ``worker_no`` and ``n_handled``, all null for a malformed sample."""
    fields = f"split(regexp_replace(sample_text, {quote(_SAMPLE_PATTERN)}, '$1T$2.$3Z $4 $5'), ' ')"
    parsed = with_expensive_columns(
        samples,
        _fields=f"if(rlike(sample_text, {quote(_SAMPLE_PATTERN)}), {fields}, NULL)",
        sampled_at="try_cast(_fields[0] AS timestamp)",
    )
    return with_columns(
        parsed,
        worker_no="if(sampled_at IS NULL, NULL, bigint(_fields[1]))",
        n_handled="if(sampled_at IS NULL, NULL, bigint(_fields[2]))",
    ).drop("_fields")


def get_valid_samples(parsed_samples: DataFrame) -> DataFrame:
    """Drop malformed samples and deduplicate the rest, keeping the lowest ``sample_id``."""
    return aggregate_by(
        parsed_samples.filter("sampled_at IS NOT NULL"),
        ["trial_id", "engine", "sample_text", "sampled_at", "worker_no", "n_handled"],
        sample_id="min(sample_id)",
        n_queries="min_by(n_queries, sample_id)",
    )


def with_status(parsed_samples: DataFrame) -> DataFrame:
    """Add ``status``: ``ok``, ``repeat`` (duplicate) or ``bad`` (malformed)."""
    samples = materialize(parsed_samples)
    valid_samples = get_valid_samples(samples).selectExpr("sample_id", "'ok' AS status")
    joined = samples.join(valid_samples, "sample_id", "left")
    return with_columns(
        joined, status="coalesce(status, if(sampled_at IS NULL, 'bad', 'repeat'))"
    )


def compare_engines(samples: DataFrame) -> DataFrame:
    """Compute per-worker throughput in messages per second, by engine and query set size."""
    rates = aggregate_by(
        samples,
        ["engine", "n_queries"],
        n_trials="count(DISTINCT trial_id)",
        n_samples="count(*)",
        n_idle="count_if(n_handled = 0)",
        mean_rate=f"avg(n_handled) / {_SAMPLE_INTERVAL_SECONDS}",
        max_rate=f"max(n_handled) / {_SAMPLE_INTERVAL_SECONDS}",
    )
    best_rate = "max(mean_rate) OVER (PARTITION BY n_queries)"
    return with_columns(rates, share_of_best=f"try_divide(mean_rate, {best_rate})")


def compute_cluster_throughput(samples: DataFrame) -> DataFrame:
    """Compute the cluster-wide ``rate`` and trailing ``minute_rate`` per trial and ten-second slot.

    Each slot's count is exploded to that slot and the next five, which avoids sorting a whole
    trial in a single task.
    """
    trial_keys = ["trial_id", "engine"]
    slots = aggregate_by(
        samples,
        [
            *trial_keys,
            f"{clock.time_bucket_index('sampled_at', SAMPLE_INTERVAL)} AS slot",
        ],
        n_workers="count(DISTINCT worker_no)",
        n="sum(n_handled)",
    )
    return aggregate_by(
        with_columns(slots, ahead=f"explode(sequence(0, {_SAMPLES_PER_MINUTE - 1}))"),
        [
            *trial_keys,
            f"{clock.time_bucket_start('slot + ahead', SAMPLE_INTERVAL)} AS slot_start",
        ],
        n_workers="max(if(ahead = 0, n_workers, NULL))",
        rate=f"max(if(ahead = 0, n, NULL)) / {_SAMPLE_INTERVAL_SECONDS}",
        minute_rate=f"sum(n) / {_SAMPLES_PER_MINUTE * _SAMPLE_INTERVAL_SECONDS}",
    ).filter("n_workers IS NOT NULL")


def find_worker_stalls(samples: DataFrame) -> DataFrame:
    """Find gaps between a worker's consecutive samples where at least one sample is missing."""
    worker_keys = ["trial_id", "engine", "worker_no"]
    sample_times = samples.selectExpr(
        *worker_keys, "sampled_at AS stall_end"
    ).distinct()
    gaps = add_running_aggregates(
        sample_times, worker_keys, ["stall_end"], stall_start=("max", "stall_end")
    )
    n_missed = f"{clock.elapsed_units('stall_start', 'stall_end', SAMPLE_INTERVAL)} - 1 AS n_missed"
    return gaps.selectExpr(*worker_keys, "stall_start", "stall_end", n_missed).filter(
        "n_missed > 0"
    )


def compute_worker_balance(log: DataFrame) -> DataFrame:
    """Count entries by route per run and worker, with document load relative to the run's mean."""
    worker_keys = ["run_id", "engine", "worker_id"]
    loads = aggregate_by(
        deduplicate_and_route_entries(log, *worker_keys),
        worker_keys,
        n_documents="count_if(route = 'document')",
        n_queries="count_if(route = 'query')",
        n_ignored="count_if(route = 'ignored')",
    )
    mean_load = "avg(n_documents) OVER (PARTITION BY run_id, engine)"
    return with_columns(loads, load_ratio=f"try_divide(n_documents, {mean_load})")


def compute_lag_percentiles(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the max, p50, p95 and p99 lag from document arrival to handling, per engine."""
    document_entries = deduplicate_and_route_entries(
        log, "engine", "msg_id", "handled_at"
    ).filter("route = 'document'")
    arrivals = measure(messages.select("msg_id", "arrived_at").distinct())
    lag = clock.elapsed_units("arrived_at", "handled_at", clock.MILLISECOND)
    percentiles = (
        f"percentile_approx({lag}, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY})"
    )
    return aggregate_by(
        lookup_join(document_entries, arrivals, ["msg_id"], costly=True),
        ["engine"],
        n_entries="count(*)",
        max_lag_ms=f"max({lag})",
        p50_ms=f"{percentiles}[0]",
        p95_ms=f"{percentiles}[1]",
        p99_ms=f"{percentiles}[2]",
    )


def fit_scaling(samples: DataFrame, predict_at: int) -> DataFrame:
    """Fit a power law of throughput against query count per engine, with one point per trial.

    Log-log least squares regression gives ``slope``, ``intercept``, ``rmse`` and the
    ``predicted_rate`` for ``predict_at`` queries. All are null for an engine with fewer than two
    distinct query counts.
    """
    trials = aggregate_by(
        samples.filter("n_queries > 0"),
        ["trial_id", "engine", "n_queries"],
        rate=f"avg(n_handled) / {_SAMPLE_INTERVAL_SECONDS}",
    )
    points = materialize(
        trials.filter("rate > 0").selectExpr(
            "engine", "ln(n_queries) AS x", "ln(rate) AS y"
        )
    )
    coefficients = aggregate_by(
        points,
        ["engine"],
        n_points="count(*)",
        slope="if(min(x) < max(x), regr_slope(y, x), NULL)",
        intercept="if(min(x) < max(x), regr_intercept(y, x), NULL)",
    )
    return aggregate_by(
        points.join(coefficients, "engine"),
        coefficients.columns,
        rmse="sqrt(avg(pow(y - intercept - slope * x, 2)))",
        predicted_rate=f"exp(intercept + slope * ln({predict_at}))",
    )
