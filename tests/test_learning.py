"""Tests for the ML jobs: holdout accuracy, determinism and absence of target leakage."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from billfold.learning import confidence, queries
from billfold.learning.issue_risk import IssueRiskModel
from billfold.learning.segments import FEATURES
from billfold.sources.tables import read_headers, read_metadata
from tests import awkward
from tests.builders import make_header, line, record
from tests.comparison import assert_matches_definition, assert_same_rows

# Reference definition for each job's result, excluding the model output columns.
FIXED_COLUMNS = {
    queries.learn_extraction_confidence: "held_out_headers",
    queries.learn_issue_risk: "held_out_records",
    queries.forecast_daily_spend: "held_out_days",
    queries.segment_vendors: "vendor_features",
    queries.invoice_anomaly_scores: "queued_invoices",
    queries.learn_spend_categories: "description_totals",
}
MODEL_OUTPUT_COLUMNS = (
    "confidence",
    "risk",
    "forecast_spend",
    "segment",
    "category",
    "_score",
    "review_rank",
)


@pytest.mark.parametrize("query", FIXED_COLUMNS)
def test_model_outputs_are_finite_for_every_row(spark, any_dir, query):
    result = query(spark, any_dir).drop("main_reason")
    output_cols = [
        name for name in result.columns if name.endswith(MODEL_OUTPUT_COLUMNS)
    ]
    assert_matches_definition(result.drop(*output_cols), any_dir, FIXED_COLUMNS[query])
    values = [value for row in result.select(*output_cols).collect() for value in row]
    assert all(isinstance(value, str) or math.isfinite(value) for value in values)


@pytest.mark.parametrize("query", FIXED_COLUMNS)
def test_results_are_independent_of_row_order(spark, awkward_dir, given, query):
    reversed_dir = given(
        **{name: rows[::-1] for name, rows in awkward.generate_tables().items()}
    )
    assert_same_rows(
        query(spark, reversed_dir).collect(), query(spark, awkward_dir).collect()
    )


def test_confidence_model_beats_constant_baseline_and_scores_without_metadata(
    spark, realistic_dir, tmp_path
):
    scored = queries.learn_extraction_confidence(
        spark, realistic_dir, str(tmp_path)
    ).toPandas()
    features = confidence.build_header_features(read_headers(spark, realistic_dir))
    labels = confidence.with_labels(features, read_metadata(spark, realistic_dir))
    labels = labels.select("invoice_number", "is_right").toPandas()
    base_rate = labels[
        ~labels.invoice_number.isin(scored.invoice_number)
    ].is_right.mean()

    model_brier, baseline_brier = (
        ((p - scored.is_right) ** 2).mean() for p in (scored.confidence, base_rate)
    )
    assert scored.confidence.between(0, 1).all() and model_brier <= 0.8 * baseline_brier

    rescored = confidence.ConfidenceModel(spark, str(tmp_path)).score(features)
    confidence_by_invoice = dict(
        rescored.select("invoice_number", "confidence").collect()
    )
    assert list(scored.confidence) == [
        confidence_by_invoice[number] for number in scored.invoice_number
    ]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_risk_model_matches_vendor_baseline_auc_and_scores_without_totals(
    spark, realistic_dir, tmp_path
):
    records = read_metadata(spark, realistic_dir)
    scored = queries.learn_issue_risk(spark, realistic_dir, str(tmp_path))
    scored = scored.join(records.drop("has_issue"), "invoice_number").toPandas()
    train = records.where("invoice_date < '2025-10-01'").toPandas()
    base_rate = train.has_issue.mean()
    vendor_rates = train.groupby("vendor_name").has_issue.mean()

    baseline_auc = compute_roc_auc(
        scored.vendor_name.map(vendor_rates).fillna(base_rate), scored.has_issue
    )
    assert compute_roc_auc(scored.risk, scored.has_issue) >= baseline_auc - 0.05
    assert (
        scored.risk.between(0, 1).all()
        and base_rate / 2 < scored.risk.mean() < base_rate * 2
    )

    rescored = IssueRiskModel(spark, str(tmp_path)).score(
        records.drop("total", "has_issue")
    )
    risk_by_invoice = dict(rescored.select("invoice_number", "risk").collect())
    assert list(scored.risk) == [
        risk_by_invoice[number] for number in scored.invoice_number
    ]


def test_forecast_beats_recent_mean_baseline(spark, large_dir):
    daily_spend = queries.forecast_daily_spend(spark, large_dir).toPandas()
    errors = daily_spend[["forecast_spend", "baseline_spend"]].sub(
        daily_spend.actual_spend.astype(float), axis=0
    )
    assert (
        errors.forecast_spend.abs().mean() <= 0.9 * errors.baseline_spend.abs().mean()
    )


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark, given):
    def run_forecast() -> dict[date, float]:
        result = queries.forecast_daily_spend(spark, given())
        return dict(result.select("date_key", "forecast_spend").collect())

    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(56)]
    headers = [
        make_header(str(d), invoice_date=str(d), total=100.0 * d.weekday())
        for d in days
    ]
    given(extracted_invoices=headers[:-1])
    assert run_forecast() == {}

    given(extracted_invoices=[headers[-1] | {"total": 1e9}])
    assert run_forecast() == pytest.approx(
        {day: 100 * day.weekday() for day in days[28:]}
    )


def test_vendor_clusters_are_compact_and_non_empty(spark, realistic_dir):
    vendors = queries.segment_vendors(spark, realistic_dir).toPandas()
    points = vendors[list(FEATURES)] / vendors[list(FEATURES)].std(ddof=0)
    centroids = points.groupby(vendors.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]

    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), vendors.segment]
    assert (sq_distances.argmin(axis=1) == vendors.segment).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= ((points - points.mean()) ** 2).to_numpy().sum() / 2
    )


def test_injected_anomalies_rank_first_in_review_queue(spark, given):
    rng, headers, lines = Random(1), [], []

    def add_invoice(
        number: str, pair_id: int, weekday: int = 0, description: str = "", **overrides
    ) -> None:
        defaults = {
            "vendor_name": f"Vendor {pair_id}",
            "customer_name": f"Customer {pair_id}",
            "invoice_date": str(
                date(2025, 1, 6) + timedelta(7 * rng.randrange(9) + weekday)
            ),
            "total": 10.0 ** (pair_id + 2) * rng.uniform(0.8, 1.2),
        }
        headers.append(make_header(number, **defaults | overrides))
        lines.append(
            line(number, len(lines), description=description or f"Goods {pair_id}")
        )

    for index in range(300):
        add_invoice(f"INV-{index}", index % 3)
    add_invoice("amount", 0, total=10_000.0)
    add_invoice("timing", 0, weekday=6)
    add_invoice("goods", 1, description="Goods 2")
    add_invoice("pairing", 2, vendor_name="A stranger")

    data_dir = given(extracted_invoices=headers, extracted_line_items=lines)
    queue = sorted(queries.invoice_anomaly_scores(spark, data_dir).collect())
    scores = sorted((row.anomaly_score for row in queue), reverse=True)
    assert len(queue) == len(headers)
    assert all(row.review_rank == scores.index(row.anomaly_score) + 1 for row in queue)
    assert all(row.main_reason == row.invoice_number for row in queue[:4])


def test_goods_score_uses_distinct_non_empty_descriptions_per_party(spark, given):
    rng = Random(3)
    headers = [
        make_header(
            f"INV-{index}",
            vendor_name=rng.choice([None, "Alder Tools", f"Vendor {index % 300}"]),
            customer_name=rng.choice(["", f"Customer {index % 400}"]),
        )
        for index in range(1200)
    ]
    lines = [
        line(
            f"INV-{rng.randrange(1300)}",
            number,
            description=rng.choice(["", *"abcdef"]),
        )
        for number in range(5000)
    ]
    party_items = (
        pd.DataFrame(lines)[["invoice_number", "description"]]
        .drop_duplicates()
        .merge(
            pd.DataFrame(headers).melt(
                "invoice_number", ["vendor_name", "customer_name"]
            )
        )
        .dropna()
        .query("description != '' and value != ''")
    )
    joint_count, party_count, item_count = (
        party_items.groupby(keys).invoice_number.transform("size")
        for keys in (["value", "description"], "value", "description")
    )
    probability = (joint_count - 1 + 5 * item_count / len(party_items)) / (
        party_count + 4
    )
    surprisal = -np.log(probability).groupby(party_items.invoice_number).mean()
    expected = ((surprisal - surprisal.mean()) / surprisal.std(ddof=0)).clip(lower=0)

    data_dir = given(extracted_invoices=headers, extracted_line_items=lines)
    queue = queries.invoice_anomaly_scores(spark, data_dir).collect()
    assert len(queue) == len(headers)
    assert all(
        row.goods_score == round(expected.get(row.invoice_number, 0), 3)
        for row in queue
    )


def test_categories_use_product_names_and_ignore_qualifiers(spark, given):
    products = [
        "bench vice",
        "hose reel",
        "rain barrel",
        "floor mat",
        "wheel chock",
        "guard rail",
    ]
    products.append("tarpaulin")
    expected = {
        f"{prefix} {product}{suffix}": product
        for product in products
        for prefix in ("Coated", "WAXED", "Folding", "Slotted")
        for suffix in ("", " (box of 12)", ", hire per week")
    } | {"": "(other)", "12345": "(other)"}
    expected |= {f"{product}, job 17": product for product in products}
    lines = [
        line("INV-1", number, description=text) for number, text in enumerate(expected)
    ]
    categories = queries.learn_spend_categories(
        spark, given(extracted_line_items=lines)
    )
    assert dict(categories.select("description", "category").collect()) == expected


def test_category_phrases_do_not_span_punctuation(spark, given):
    descriptions = [
        "Pickup, zone 1",
        "Pickup (zone 2)",
        "Pickup - zone 3",
        "Hose reel",
        "Floor mat",
    ]
    lines = [
        line("INV-1", number, description=text)
        for number, text in enumerate(descriptions)
    ]
    categories = queries.learn_spend_categories(
        spark, given(extracted_line_items=lines)
    )
    assert {row.category for row in categories.collect()} == {
        "zone",
        "hose reel",
        "floor mat",
    }


def test_flipped_sign_and_wrong_currency_rank_first_in_review_queue(spark, given):
    rng = Random(2)
    mean_totals = {"USD": 100, "JPY": 15_000}
    headers = [
        make_header(
            f"{currency}-{index}",
            currency=currency,
            total=mean_total * rng.gauss(1, 0.1),
        )
        for currency, mean_total in mean_totals.items()
        for index in range(200)
    ]
    headers += [
        make_header("flipped", total=-100.0),
        make_header("mislabelled", total=15_000.0),
    ]
    data_dir = given(extracted_invoices=headers)
    queue = sorted(queries.invoice_anomaly_scores(spark, data_dir).collect())
    assert {row.invoice_number for row in queue[:2]} == {"flipped", "mislabelled"}


@pytest.mark.parametrize(
    ("column", "low", "high"), [("num_line_items", 20, 2000), ("subtotal", 1e10, 1e14)]
)
def test_risk_model_distinguishes_between_large_feature_values(
    spark, given, tmp_path, column, low, high
):
    rows = [
        record(
            f"INV-{index}",
            has_issue=index % 4 == 1,
            **{column: high if index % 2 else low},
        )
        for index in range(200)
    ]
    records = read_metadata(spark, given(invoice_metadata=rows))
    model = IssueRiskModel(spark, str(tmp_path))
    model.train(records)
    risks = dict(model.score(records).select(column, "risk").collect())
    assert risks[high] > 2 * risks[low]
