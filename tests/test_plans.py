"""Tests for the physical plan properties that the jobs need in order to scale."""

import inspect
import re
from collections.abc import Iterator
from contextlib import ExitStack
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from billfold.catalogue import all_queries
from billfold.incremental.readings import LatestLines
from billfold.learning import anomalies
from billfold.model import requests
from billfold.operators.joins import lookup_join
from billfold.session import with_settings
from billfold.sources import merge_table

QUERIES = all_queries()
READ_ONLY_QUERIES = [
    name
    for name, f in QUERIES.items()
    if "output" not in inspect.signature(f).parameters
]


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def settings(spark) -> Iterator:
    """Override Spark SQL settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            with_settings(
                spark, {f"spark.sql.{key}": value for key, value in overrides.items()}
            )
        )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_join_broadcast_hint_or_python_udf(
    spark, small_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, small_dir), "extended")
    assert not re.search(
        "Cartesian|NestedLoop|strategy=broadcast|EvalPython|MapIn", plan_text
    )


@pytest.mark.parametrize("name", ["extract_invoice_headers", "extract_line_items"])
def test_extraction_pushes_down_filter_and_parses_once_without_shuffle(
    spark, medium_dir, plan, settings, name
):
    settings({"files.maxPartitionBytes": "1k"})
    plan_text = plan(QUERIES[name](spark, medium_dir))
    assert "StringEndsWith(file_name,.pdf)" in plan_text
    assert plan_text.count("regexp_extract_all") == 1 and "Exchange" not in plan_text


def test_report_scans_prune_unused_columns(spark, small_dir, plan):
    plan_text = plan(QUERIES["spend_by_vendor"](spark, small_dir))
    assert set(re.findall("ReadSchema: struct<(.*)>", plan_text)) == {
        "vendor_name:string,customer_name:string,total:double",
        "vendor_name:string,vendor_address:string,customer_name:string,customer_address:string",
    }


@pytest.fixture
def scans(plan, settings):
    """Execute DataFrames and count the header and line item scans in their final plans."""
    settings({"maxMetadataStringLength": "1000"})

    def count_scans(*dfs: DataFrame) -> list[int]:
        final_plans = ""
        for df in dfs:
            df.collect()
            final_plans += plan(df, "simple").partition("== Initial Plan ==")[0]
        return [
            final_plans.count(f"extracted_{name}.parquet")
            for name in ("invoices", "line_items")
        ]

    return count_scans


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
@pytest.mark.parametrize("name", ["spend_by_vendor", "model_invoice_export"])
def test_vendor_and_customer_dimensions_share_one_scan(
    spark, medium_dir, scans, settings, name, broadcast_bytes
):
    settings({"autoBroadcastJoinThreshold": broadcast_bytes})
    assert scans(QUERIES[name](spark, medium_dir)) == [2, 0]


def test_measure_requests_scan_lines_once_and_headers_twice(spark, medium_dir, scans):
    with patch.object(
        requests, "materialise", wraps=requests.materialise
    ) as materialise_spy:
        results = QUERIES["answer_measure_requests"](spark, medium_dir)
    assert scans(
        results, *(call.args[0] for call in materialise_spy.call_args_list)
    ) == [2, 1]


def test_skew_join_is_applied_between_aggregations_on_join_key(spark, plan, settings):
    settings(
        {
            "autoBroadcastJoinThreshold": "-1",
            "adaptive.forceOptimizeSkewedJoin": "false",
            "adaptive.advisoryPartitionSizeInBytes": "10k",
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "IF(id % 9 > 0, 0, id) AS key"
    )
    totals = df.groupBy("key").agg(F.sum("id").alias("total"))
    shares = lookup_join(df, totals, "key").groupBy("key").agg(expr("max(id / total)"))
    shares.collect()
    assert "skew=true" in plan(shares)


@pytest.fixture
def shuffles(plan, settings, monkeypatch):
    """Spy on a write function and record the columns of each shuffle in its input's plan."""
    settings({"autoBroadcastJoinThreshold": "-1"})

    def record_shuffles(module, function_name: str) -> list[set[str]]:
        original_write = getattr(module, function_name)
        shuffled_columns = []

        def write_spy(df: DataFrame, *args):
            exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan(df))
            shuffled_columns.extend(
                set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
            )
            return original_write(df, *args)

        monkeypatch.setattr(module, function_name, write_spy)
        return shuffled_columns

    return record_shuffles


def test_incremental_load_shuffles_only_affected_invoice_lines_once(
    spark, tmp_path, shuffles
):
    def make_batch(start: int, end: int, year: int) -> DataFrame:
        return spark.range(start, end, numPartitions=1).selectExpr(
            "concat('INV-', id DIV 4) AS invoice_number",
            "id AS line_number",
            "sha2(string(id), 512) AS description",
            *(f"1D AS {name}" for name in ("quantity", "unit_price", "line_total")),
            f"timestamp'{year}-06-01' AS extracted_at",
        )

    table = LatestLines(spark, str(tmp_path))
    table.load("2024", make_batch(0, 20_000, 2024))
    shuffled_columns = shuffles(merge_table, "overwrite_partitions")
    table.load("2025", make_batch(19_999, 20_008, 2025))
    assert sum("description" in columns for columns in shuffled_columns) == 1
    counts_by_year = table.read().groupBy(F.year("extracted_at")).count()
    assert dict(counts_by_year.collect()) == {2024: 19_996, 2025: 9}


def test_anomaly_scoring_shuffles_invoice_details_once(spark, small_dir, shuffles):
    shuffled_columns = shuffles(anomalies, "materialise")
    QUERIES["invoice_anomaly_scores"](spark, small_dir)
    assert sum("vendor_name" in columns for columns in shuffled_columns) == 1
