"""Jobs that record search worker throughput, validate the samples and compare engines."""

from pyspark.sql import DataFrame, SparkSession

from wordweir.operators import throughput
from wordweir.plans.inputs import JobInputs
from wordweir.session import materialize
from wordweir.sources.stored import BatchTable
from wordweir.sources.tables import SCHEMAS
from wordweir.streaming.meters import MeteredSearch, ThroughputRecorder


def route_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the worker log partitioned by route: queries, documents and everything else."""
    inputs = JobInputs(spark, data_dir)
    schema = "entry_id bigint, route string, msg_id bigint"
    routed_table = BatchTable(spark, inputs.output, schema, partitionBy="route")
    return routed_table.append_and_read(
        throughput.deduplicate_and_route_entries(inputs.read("worker_log"), "msg_id")
    )


def stream_record_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the worker log and return each worker's throughput per ten-second window."""
    inputs = JobInputs(spark, data_dir)
    recorder = ThroughputRecorder(spark, inputs.output)
    return recorder.run(
        inputs.stream("worker_log"), checkpoint=inputs.checkpoint
    ).readings.read()


def stream_meter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main search service in micro-batches and return the metrics it recorded."""
    inputs = JobInputs(spark, data_dir)
    search = MeteredSearch(spark, inputs.output, inputs.analyzer_stop_words)
    topics = inputs.paced("query_messages"), inputs.paced("document_messages")
    return search.run(*topics, checkpoint=inputs.checkpoint).readings.read()


def worker_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly documents and queries were distributed across workers in each run."""
    return throughput.compute_worker_balance(
        JobInputs(spark, data_dir).read("worker_log")
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between document arrival and search, per engine."""
    inputs = JobInputs(spark, data_dir)
    return throughput.compute_lag_percentiles(
        inputs.read("worker_log"), inputs.read("document_messages")
    )


def parse_throughput_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw samples into time, worker and count, flagging malformed and duplicate ones."""
    flagged = throughput.with_status(_load_parsed_samples(JobInputs(spark, data_dir)))
    return flagged.select("sample_id", "status", "sampled_at", "worker_no", "n_handled")


def compare_engine_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engine throughput by query set size, quarantining malformed samples."""
    inputs = JobInputs(spark, data_dir)
    parsed = materialize(_load_parsed_samples(inputs))
    malformed_table = BatchTable(
        spark, f"{inputs.output}/malformed", SCHEMAS["throughput_samples"]
    )
    malformed_table.append(parsed.filter("sampled_at IS NULL"))
    return throughput.compare_engines(throughput.get_valid_samples(parsed))


def cluster_throughput_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unsynchronized worker samples into cluster-wide throughput for each trial."""
    return throughput.compute_cluster_throughput(
        _load_valid_samples(JobInputs(spark, data_dir))
    )


def worker_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each worker's samples, which distort benchmark results."""
    return throughput.find_worker_stalls(
        _load_valid_samples(JobInputs(spark, data_dir))
    )


def fit_throughput_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each engine's throughput against query count and predict it at one million queries."""
    fitted = throughput.fit_scaling(
        _load_valid_samples(JobInputs(spark, data_dir)), predict_at=1_000_000
    )
    return fitted.withColumnRenamed("predicted_rate", "rate_at_million")


def _load_parsed_samples(inputs: JobInputs) -> DataFrame:
    return throughput.parse_samples(inputs.read("throughput_samples"))


def _load_valid_samples(inputs: JobInputs) -> DataFrame:
    return throughput.get_valid_samples(_load_parsed_samples(inputs))
