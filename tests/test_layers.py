"""Tests for surrogate ids in the silver and gold tables, and for schema validation."""

import pytest

from billfold.plans import queries
from billfold.sources.schemas import (
    EXTRACTED_LINE_ITEMS,
    SchemaMismatchError,
    require_schema,
)
from billfold.sources.tables import read_lines
from tests import awkward
from tests.builders import make_header, line
from tests.comparison import assert_matches_definition

DIMENSIONS = {"vendor": queries.silver_vendors, "customer": queries.silver_customers}


@pytest.mark.parametrize("role", DIMENSIONS)
def test_dimension_has_unique_positive_id_per_name_and_address(spark, any_dir, role):
    dimension = DIMENSIONS[role](spark, any_dir)
    assert_matches_definition(dimension.drop(f"{role}_id"), any_dir, f"{role}_entries")
    ids = [row[f"{role}_id"] for row in dimension.collect()]
    assert len(set(ids)) == len(ids) and all(party_id > 0 for party_id in ids)


def test_ids_are_independent_of_row_order_and_file_layout(spark, awkward_dir, given):
    headers = awkward.generate_tables()["extracted_invoices"][::-1]
    given(extracted_invoices=headers[::2])
    reordered_dir = given(extracted_invoices=headers[1::2])
    for dimension in DIMENSIONS.values():
        expected, actual = (
            dimension(spark, data_dir).collect()
            for data_dir in (awkward_dir, reordered_dir)
        )
        assert set(expected) == set(actual)


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.silver_invoices, "silver_invoices_by_party"),
        (queries.gold_fact_invoices, "invoice_fact_by_party"),
    ],
)
def test_invoices_join_to_party_dimensions_by_id(spark, any_dir, query, definition):
    invoices = query(spark, any_dir)
    number_col, date_col, *other_cols = (
        c for c in invoices.columns if not c.startswith(tuple(DIMENSIONS))
    )
    for dimension in DIMENSIONS.values():
        dimension_df = dimension(spark, any_dir)
        join_keys = [name for name in dimension_df.columns if name in invoices.columns]
        invoices = invoices.join(dimension_df, join_keys, "left")
    party_cols = [
        f"{role}_{field}" for role in DIMENSIONS for field in ("name", "address")
    ]
    assert_matches_definition(
        invoices.select(number_col, date_col, *party_cols, *other_cols),
        any_dir,
        definition,
    )


def test_duplicate_dimension_key_causes_join_fanout_and_is_reported(spark, given):
    data_dir = given(
        extracted_invoices=[
            make_header("INV-1"),
            make_header("INV-2", vendor_address=None),
        ]
    )
    assert queries.gold_fact_invoices(spark, data_dir).count() == 4
    assert sorted(queries.dimension_key_violations(spark, data_dir).collect()) == [
        ("invoice_number", "INV-1", 2, 1),
        ("invoice_number", "INV-2", 2, 1),
        ("vendor_name", "Alder Tools", 2, 2),
    ]


def test_line_total_check_has_one_cent_tolerance(spark, given):
    totals = [3.01, 3.02, None, float("nan")]
    lines = [
        line("INV-1", number, quantity=3.0, unit_price=1.0, line_total=total)
        for number, total in enumerate(totals)
    ]
    data_dir = given(extracted_line_items=lines)
    conformed = sorted(queries.silver_line_items(spark, data_dir).collect())
    assert [row.has_calculation_mismatch for row in conformed] == [
        False,
        True,
        False,
        True,
    ]


def test_require_schema_rejects_missing_and_mistyped_columns(spark, empty_dir):
    lines = read_lines(spark, empty_dir).drop("description")
    lines = lines.withColumn("quantity", lines.quantity.cast("int"))
    message = "description should be string but is absent; quantity should be double but is int"
    with pytest.raises(SchemaMismatchError, match=message):
        require_schema(lines, EXTRACTED_LINE_ITEMS, "lines")
