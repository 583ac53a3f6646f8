"""End-to-end CLI tests, from invoice drafts to query results."""

import pytest

from billfold import cli
from billfold.sources.tables import table_path
from tests.builders import make_draft, make_header


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test SparkSession and returns stdout without spaces."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_cli(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_runs_pipeline_stages_in_sequence(run, given, tmp_path):
    data_dir = given(
        invoice_drafts=[make_draft("INV-1"), make_draft("INV-2", currency="EUR")]
    )
    landing_dir = tmp_path / "landing"
    warehouse_args = ("--warehouse", tmp_path / "warehouse")

    assert "|INV-2|" in run(
        "issue", table_path(data_dir, "invoice_drafts"), landing_dir, *warehouse_args
    )
    assert "|SUCCESS|2|0|2|" in run("extract", landing_dir, *warehouse_args)
    audit_output = run("build", *warehouse_args)
    assert (
        "|gold_fact_invoices|2|220.00|" in audit_output
        and "|invoice_metadata|2|" in audit_output
    )
    assert "|cards|NULL|Total_Spend|220.0|" in run("summary", *warehouse_args)

    query_args = (
        "Total_Spend",
        "--by",
        "Date.month_label",
        "--where",
        "Invoices.currency=EUR",
    )
    assert "|Mar2025|$110.00|" in run(
        "ask", *query_args, "--formatted", *warehouse_args
    )


def test_saves_named_query_result_as_parquet(run, spark, given, tmp_path):
    data_dir = given(extracted_invoices=[make_header()])
    run("query", "spend_by_vendor", data_dir, "--save", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [
        ("Alder Tools", 110, 0.00011)
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["ask", "Spend", "--warehouse", "w"], "Unknown measure 'Spend'"),
        (["ask", "Total_Spend", "--where", "EUR", "--warehouse", "w"], "COLUMN=VALUE"),
        (["query", "spend_by_vendor", "data", "--output", "o"], "stores nothing"),
        (["query", "spend_by_vendor", "nowhere"], "Path does not exist"),
        (["extract", "nowhere", "--warehouse", "w"], "There is no folder nowhere"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, arguments, message):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert message in capsys.readouterr().err
