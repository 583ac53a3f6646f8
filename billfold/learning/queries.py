"""Entry points that run the machine learning jobs on a data directory.

Trained models are saved to ``output``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billfold.learning import anomalies, categories, confidence, forecast, segments
from billfold.learning.issue_risk import IssueRiskModel
from billfold.plans.star import LiveStarSchema
from billfold.sources.scratch import checkpoint, new_scratch_path
from billfold.sources.tables import read_headers, read_lines, read_metadata

DEFAULT_CUTOFF = date(2025, 10, 1)


def learn_extraction_confidence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on headers extracted before ``cutoff`` and return scores and labels for the rest."""
    features = confidence.build_header_features(read_headers(spark, data_dir))
    labelled = checkpoint(
        confidence.with_labels(features, read_metadata(spark, data_dir))
    )
    before_cutoff = col("extracted_at") < datetime.combine(cutoff, time.min, UTC)
    model = confidence.ConfidenceModel(
        spark, output or new_scratch_path(spark, "confidence")
    )
    model.train(labelled.filter(before_cutoff))
    return model.score(labelled.filter(~before_cutoff)).select(
        "invoice_number", "is_right", "confidence"
    )


def learn_issue_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on invoices dated before ``cutoff`` and return scores and labels for the later ones."""
    records = read_metadata(spark, data_dir)
    before_cutoff = col("invoice_date") < cutoff.isoformat()
    model = IssueRiskModel(spark, output or new_scratch_path(spark, "issue-risk"))
    model.train(records.filter(before_cutoff))
    return model.score(records.filter(~before_cutoff)).select(
        "invoice_number", "has_issue", "risk"
    )


def forecast_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily spend forecast on the last four weeks."""
    return forecast.backtest(LiveStarSchema(spark, data_dir))


def segment_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into five segments by volume, invoice amount and issue rate."""
    return segments.segment(segments.vendor_features(LiveStarSchema(spark, data_dir)))


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all current invoices by anomaly score."""
    return anomalies.build_review_queue(
        read_headers(spark, data_dir), read_lines(spark, data_dir)
    )


def learn_spend_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description with its spend category, line count and total spend."""
    return categories.categorise(LiveStarSchema(spark, data_dir).lines)
