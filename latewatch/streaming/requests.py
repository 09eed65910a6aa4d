"""Streaming jobs that score incoming requests and count rejections by reason."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.ml import scoring
from latewatch.ml.models import load_serving_model
from latewatch.ml.requests import validate
from latewatch.session import run_concurrently
from latewatch.sources.warehouse import Warehouse
from latewatch.streaming.repeats import deduplicate_stream
from latewatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_score_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each request once, however late or often it arrives, and quarantine invalid requests.

    Appends to ``live_scored_requests`` and ``live_quarantined_requests``, and returns their union.
    The model is resolved the same way as for batch scoring.
    """
    classifier = load_serving_model(spark, model, target, source)
    outputs = Warehouse(spark, target)
    scored_table = outputs.table("live_scored_requests")
    quarantine_table = outputs.table("live_quarantined_requests")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = {
            "quarantined": partial(
                quarantine_table.append,
                scoring.get_rejected_requests(batch_df),
                batch_id,
            ),
            "scored": partial(
                scored_table.append,
                scoring.score_valid_requests(classifier, batch_df),
                batch_id,
            ),
        }
        run_concurrently(spark, writes)

    requests_df = Warehouse(spark, source).read_stream(
        "score_requests", pace.files_per_batch
    )
    validated_df = scoring.validate_requests(
        deduplicate_stream(requests_df.select("request_id", "body"), "request_id")
    )
    run_stream(validated_df, outputs, "live_scored_requests", write_batch, pace)
    return scoring.union_request_results(scored_table.read(), quarantine_table.read())


def stream_request_errors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``request_errors``: daily request counts, in total and by rejection reason."""
    outputs = Warehouse(spark, target)
    errors_table = outputs.table("request_errors")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each day has at most one row per set of invalid features.
        daily_df = batch_df.selectExpr(
            "*", "sum(count) OVER (PARTITION BY day) AS day_requests"
        )
        reasons_df = daily_df.selectExpr(
            "*", "explode(split(coalesce(errors, 'valid'), ',')) AS reason"
        )
        totals_df = reasons_df.groupBy("day", "reason").agg(
            F.sum("count").alias("n_requests"),
            F.max("day_requests").alias("day_requests"),
        )
        errors_table.replace(totals_df, batch_id)

    requests_df = Warehouse(spark, source).read_stream(
        "score_requests", pace.files_per_batch
    )
    dated_df = requests_df.selectExpr("request_id", "date(requested_at) AS day", "body")
    counts_df = (
        validate(deduplicate_stream(dated_df, "request_id"))
        .groupBy("day", "errors")
        .count()
    )
    run_stream(counts_df, outputs, "request_errors", write_batch, pace, "complete")
    return errors_table.read()
