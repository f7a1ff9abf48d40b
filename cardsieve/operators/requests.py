"""Request, error and latency metrics computed from the scoring service's request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import utc_date
from cardsieve.functions.numbers import finite_or_null
from cardsieve.operators.quantiles import estimate_quantiles
from cardsieve.schemas import MODEL_KEY

# Upper bounds of the standard latency histogram buckets, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

LATENCY_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Prometheus metric names that dashboards depend on.
_TOTAL_METRICS = {
    "requests_total": "fraud_inference_requests_total",
    "errors_total": "fraud_inference_errors_total",
    "latency_count": "fraud_inference_latency_seconds_count",
    "latency_sum": "fraud_inference_latency_seconds_sum",
}
_BUCKET_METRIC = "fraud_inference_latency_seconds_bucket"


def latency() -> Column:
    return finite_or_null(F.col("latency_seconds")).alias("latency")


def latency_sum() -> Column:
    return F.coalesce(F.sum("latency"), F.lit(0.0)).alias("latency_sum")


def compute_request_totals(requests_df: DataFrame) -> DataFrame:
    """Aggregate requests, errors, rows scored, and the latency count and sum per model version."""
    rows_scored = F.when(~F.col("failed"), F.col("n_rows"))
    return (
        _deduplicate_requests(requests_df, *MODEL_KEY, "failed", "n_rows")
        .groupBy(*MODEL_KEY)
        .agg(
            F.count("*").alias("requests_total"),
            F.count_if("failed").alias("errors_total"),
            (F.count_if("failed") / F.count("*")).alias("error_rate"),
            F.coalesce(F.sum(rows_scored), F.lit(0)).alias("rows_scored"),
            F.count("latency").alias("latency_count"),
            latency_sum(),
        )
    )


def compute_latency_histogram(
    requests_df: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Compute a cumulative latency histogram per model. Bounds are inclusive and the last bucket is unbounded."""

    def build_bucket(bucket_no: int, bound: float | None) -> Column:
        count = (
            F.count("latency")
            if bound is None
            else F.count_if(F.col("latency") <= bound)
        )
        upper_bound = F.lit(bound).cast("double").alias("upper_bound")
        return F.struct(
            F.lit(bucket_no).alias("bucket_no"),
            upper_bound,
            count.alias("cumulative_count"),
        )

    buckets = F.array(
        *(
            build_bucket(bucket_no, bound)
            for bucket_no, bound in enumerate([*sorted(bounds), None], start=1)
        )
    )
    histograms_df = (
        _deduplicate_requests(requests_df, "model_name")
        .groupBy("model_name")
        .agg(buckets.alias("buckets"), latency_sum())
    )
    return histograms_df.select("model_name", F.inline("buckets"), "latency_sum")


def build_prometheus_samples(requests_df: DataFrame) -> DataFrame:
    """Return each model's counters and latency histogram as Prometheus samples, with the text format in `line`.

    Writing the lines to a file lets a textfile collector feed dashboards without running a server in the job.
    """
    totals_df = (
        compute_request_totals(requests_df)
        .groupBy("model_name")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_METRICS))
    )
    counters_df = totals_df.select(
        "model_name",
        *(
            F.col(name).cast("double").alias(metric)
            for name, metric in _TOTAL_METRICS.items()
        ),
    )
    buckets_df = compute_latency_histogram(requests_df).select(
        "model_name",
        F.lit(_BUCKET_METRIC).alias("metric"),
        F.coalesce(F.col("upper_bound").cast("string"), F.lit("+Inf")).alias("le"),
        F.col("cumulative_count").cast("double").alias("value"),
    )
    samples_df = buckets_df.unionByName(
        counters_df.unpivot("model_name", None, "metric", "value"),
        allowMissingColumns=True,
    )
    escaped_name = F.replace(
        F.regexp_replace("model_name", r'["\\]', r"\\$0"), F.lit("\n"), F.lit(r"\n")
    )
    labels = F.concat_ws(
        ",",
        F.format_string('model="%s"', escaped_name),
        F.concat(F.lit('le="'), "le", F.lit('"')),
    )
    return samples_df.withColumn(
        "line",
        F.format_string("%s{%s} %s", "metric", labels, F.col("value").cast("string")),
    )


def estimate_latency_percentiles(requests_df: DataFrame) -> DataFrame:
    """Estimate median and tail latency per model and day."""
    latencies_df = _deduplicate_requests(
        requests_df, "model_name", utc_date("requested_at").alias("day")
    ).withColumnRenamed("latency", "value")
    estimates_df = estimate_quantiles(
        latencies_df, ["model_name", "day"], list(LATENCY_PERCENTILES.values())
    )
    percentile_cols = {
        name: F.col("quantiles")[index]
        for index, name in enumerate(LATENCY_PERCENTILES)
    }
    return estimates_df.withColumns(percentile_cols).drop("quantiles")


def _deduplicate_requests(requests_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `request_id`, `latency` and the given columns, dropping duplicate log entries."""
    return requests_df.select("request_id", latency(), *columns).distinct()
