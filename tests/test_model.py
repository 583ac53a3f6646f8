"""Tests for the semantic model against hand-computed values and a brute-force evaluation."""

from datetime import date
from decimal import Decimal

import pytest

from billfold.jobs.queries import build_silver_and_gold
from billfold.model import Between, Excluding, OneOf, measure_query
from billfold.model.columns import COLUMNS, UnknownNameError
from billfold.model.measures import CURRENT_SPEND, MEASURES, PREVIOUS_SPEND
from billfold.model.requests import evaluate_requests
from billfold.plans.star import LiveStarSchema, StoredStarSchema
from billfold.reports.summary import summary_page
from billfold.sources.tables import read_table
from billfold.sources.warehouse import FolderWarehouse
from tests.builders import add_rows, make_header, line
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    fetch_definition_rows,
    group_rows,
)

VENDOR_NAME_COLUMN = "Vendors.vendor_name"
QUALITY_STATUS_COLUMN = "Invoices.data_quality_status"


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> LiveStarSchema:
    """Star schema where Alder bills 100 in January and 50 in March 2025, and Yew's only invoice failed extraction."""
    headers = [
        make_header("INV-1", invoice_date="2025-01-31", total=100.0),
        make_header("INV-2", invoice_date="2025-03-31", total=50.0),
        make_header("INV-3", invoice_date="2024-12-01", vendor_name="Yew", total=None)
        | {"extraction_status": "FAILED"},
        make_header("INV-4", invoice_date="2025-04-30", vendor_name=None, total=75.0),
    ]
    lines = [line("INV-1", 1), line("INV-1", 2, description="Nails"), line("INV-9", 3)]
    data_dir = tmp_path_factory.mktemp("model")
    return LiveStarSchema(
        spark,
        add_rows(data_dir, extracted_invoices=headers, extracted_line_items=lines),
    )


@pytest.fixture(scope="module")
def stored_star(spark, awkward_dir, tmp_path_factory) -> StoredStarSchema:
    warehouse_dir = str(tmp_path_factory.mktemp("gold"))
    build_silver_and_gold(spark, awkward_dir, warehouse_dir)
    return StoredStarSchema(FolderWarehouse(spark, warehouse_dir))


def query_measure(star, measure, group_col: str | None = None, filters=None, **options):
    """Return a measure's scalar value, or a dict of values keyed by `group_col` if given."""
    rows = measure_query(
        star, [measure], [group_col] if group_col else [], filters, **options
    ).collect()
    return dict(rows) if group_col else rows[0][0]


def test_null_total_is_counted_but_excluded_from_average(star):
    assert measure_query(star, ["Invoice_Count", "Avg_Invoice_Amount"]).collect() == [
        (4, 75.0)
    ]


def test_all_measures_except_issue_rate_are_null_when_no_rows_match(star):
    (row,) = measure_query(
        star, list(MEASURES), filters={VENDOR_NAME_COLUMN: "Nobody"}
    ).collect()
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {"issue_rate": 0.0}


def test_groups_with_only_null_measures_are_dropped(star):
    assert query_measure(star, "Total_Spend", VENDOR_NAME_COLUMN) == {
        "Alder Tools": 150,
        None: 75,
    }


def test_issue_rate_is_null_without_issues_and_zero_without_invoices(star):
    assert query_measure(star, "Issue_Rate", VENDOR_NAME_COLUMN) == {"Yew": 1.0}
    assert query_measure(
        star, "Issue_Rate", VENDOR_NAME_COLUMN, {"Date.year": 2025}
    ) == {"Yew": 0.0}
    assert query_measure(star, "Issue_Rate", "Date.month_label") == {
        "Dec 2024": 1.0,
        "Feb 2025": 0.0,
    }


def test_measure_overrides_filter_context_only_on_its_predicate_column(star):
    assert query_measure(star, "Invoices_with_Issues", QUALITY_STATUS_COLUMN) == {
        "Clean": 1,
        "Has Issues": 1,
    }
    assert (
        query_measure(
            star, "Invoices_with_Issues", filters={QUALITY_STATUS_COLUMN: "Clean"}
        )
        == 1
    )
    assert (
        query_measure(
            star, "Failed_Extractions", filters={QUALITY_STATUS_COLUMN: "Clean"}
        )
        is None
    )


def test_filters_propagate_one_way_to_line_items(star):
    assert query_measure(star, "Line_Item_Count", VENDOR_NAME_COLUMN) == {
        "Alder Tools": 2,
        None: 1,
    }
    assert (
        query_measure(star, "Line_Item_Count", filters={"Date.month_name": "January"})
        == 2
    )
    assert query_measure(star, "Total_Spend", "Line_Items.description") == {
        "Bench vice": 225,
        "Nails": 225,
    }
    assert (
        query_measure(star, "Total_Spend", filters={"Line_Items.description": "Nails"})
        == 225
    )


def test_mom_change_compares_full_month_with_full_previous_month(star):
    assert query_measure(star, "Spend_MoM_Change", "Date.month_label") == {
        "Feb 2025": -1.0,
        "Apr 2025": 0.5,
    }
    assert (
        query_measure(
            star, "Spend_MoM_Change", filters={"Date.month_label": "Apr 2025"}
        )
        == 0.5
    )
    month_end_filter = {"Date.date_key": date(2025, 4, 30)}
    assert measure_query(
        star, [CURRENT_SPEND, PREVIOUS_SPEND], [], month_end_filter
    ).first() == (75, None)


def test_results_use_model_formats_and_sort_order(star):
    formatted_spend = query_measure(
        star, "Total_Spend", "Date.month_name", formatted=True, ordered=True
    )
    assert list(formatted_spend.items()) == [
        ("January", "$100.00"),
        ("March", "$50.00"),
        ("April", "$75.00"),
    ]
    assert query_measure(star, "Issue_Rate", formatted=True) == "25.0%"
    assert (
        query_measure(star, "Invoices.extraction_confidence", formatted=True)
        == "95.00%"
    )
    assert (
        query_measure(star, "Spend_MoM_Change", "Date.month_number", formatted=True)[2]
        == "-100.0%"
    )


def test_selection_filters_entire_summary_page(star):
    spend_df = summary_page(star, {VENDOR_NAME_COLUMN: "Alder Tools"}).filter(
        "measure_name = 'Total_Spend'"
    )
    assert {
        row.visual: row.measure_value for row in spend_df.collect()
    } == dict.fromkeys(["cards", "vendor_spend", "quality"], 150)


@pytest.mark.parametrize(
    "question",
    [
        (["total_spend"],),
        (["Total_Spend"], ["Invoices.is_total_missing"]),
        (["Date.year"],),
    ],
)
def test_rejects_names_not_exposed_by_model(star, question):
    with pytest.raises(UnknownNameError):
        measure_query(star, *question)


def test_supports_grouping_by_every_column(star):
    rows = measure_query(star, list(MEASURES), list(COLUMNS)).collect()
    counts = [
        (row.line_number, row.invoice_count)
        for row in rows
        if row.spend_mom_change is None
    ]
    assert_same_rows(counts, [(1, 1), (2, 1), (3, None), *[(None, 1)] * 3])


def test_grouping_by_line_columns_keeps_vendors_without_lines(star):
    rows = measure_query(
        star, ["Invoice_Count"], [VENDOR_NAME_COLUMN, "Line_Items.description"]
    ).collect()
    with_lines = [("Alder Tools", "Bench vice", 2), ("Alder Tools", "Nails", 2)]
    assert_same_rows(rows, [*with_lines, (None, "Bench vice", 1), ("Yew", None, 1)])


def test_measure_requests_on_stored_tables_match_definition(
    spark, awkward_dir, stored_star
):
    results = evaluate_requests(
        stored_star, read_table(spark, awkward_dir, "measure_requests")
    )
    assert_matches_definition(results, awkward_dir, "answer_measure_requests")


def test_date_filters_are_pushed_down_to_stored_fact_scan(stored_star, capsys):
    measure_query(stored_star, ["Total_Spend"], filters={"Date.year": 2025}).explain(
        "formatted"
    )
    assert "GreaterThanOrEqual(date_key" in capsys.readouterr().out


# Each case is (grouping columns, {column: (model filter, equivalent Python predicate)}).
MEASURE_QUERY_CASES = [
    (["Vendors.vendor_address", "Date.quarter"], {}),
    (["Customers.customer_name"], {"Date.year": (2025, lambda year: year == 2025)}),
    (
        ["Date.day_name"],
        {"Date.year": (OneOf(None, 2024), lambda year: year in (None, 2024))},
    ),
    (
        ["Invoices.currency", "Customers.customer_address"],
        {
            VENDOR_NAME_COLUMN: (
                Excluding("", "Alder Tools"),
                lambda name: name not in ("", "Alder Tools"),
            )
        },
    ),
    (
        ["Invoices.invoice_number"],
        {
            "Invoices.total_amount": (
                Between(1, 200),
                lambda total: total and 1 <= total <= 200,
            ),
            "Date.month_number": ([1, 3], lambda month: month in (1, 3)),
        },
    ),
]


@pytest.mark.parametrize(("group_by", "filters"), MEASURE_QUERY_CASES)
def test_live_and_stored_star_schemas_match_brute_force(
    spark, awkward_dir, stored_star, group_by, filters
):
    def get_group_key(invoice: dict) -> tuple:
        return tuple(invoice.get(COLUMNS[column].name) for column in group_by)

    def matches_filters(invoice: dict) -> bool:
        return all(
            predicate(invoice.get(COLUMNS[c].name))
            for c, (_, predicate) in filters.items()
        )

    def count_and_sum(amounts: list[Decimal | None]) -> tuple:
        non_null = [amount for amount in amounts if amount is not None]
        return len(amounts) or None, sum(non_null) if non_null else None

    invoices = [
        row.asDict() for row in fetch_definition_rows(awkward_dir, "star_invoices")
    ]
    by_number = group_rows(invoices, lambda invoice: invoice["invoice_number"]) | {
        None: [{}]
    }
    groups = {}
    for invoice in filter(matches_filters, invoices):
        groups.setdefault(get_group_key(invoice), ([], []))[0].append(
            invoice["total_amount"]
        )
    for row in fetch_definition_rows(awkward_dir, "silver_line_items"):
        for group_key in set(
            map(
                get_group_key,
                filter(matches_filters, by_number.get(row.invoice_number, [{}])),
            )
        ):
            groups.setdefault(group_key, ([], []))[1].append(row.line_total)
    expected = [
        (*key, *count_and_sum(a), *count_and_sum(b)) for key, (a, b) in groups.items()
    ]

    measures = [
        "Invoice_Count",
        "Total_Spend",
        "Line_Item_Count",
        "Total_Line_Item_Spend",
    ]
    model_filters = {column: condition for column, (condition, _) in filters.items()}
    for source in (LiveStarSchema(spark, awkward_dir), stored_star):
        assert_same_rows(
            measure_query(source, measures, group_by, model_filters).collect(), expected
        )
