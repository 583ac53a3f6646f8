"""Line item reports: spend by description, tax allocation and market basket analysis."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lit,
    pmod,
    rank,
    try_multiply,
    when,
    xxhash64,
)

from billfold.functions.money import MONEY_SUM, floor_divide, from_cents, to_cents
from billfold.functions.text import is_non_empty
from billfold.model.columns import LINE_ITEMS
from billfold.model.evaluation import filter_lines, measure_query
from billfold.model.measures import (
    DEFAULT_SUMMARIES,
    LINE_ITEM_COUNT,
    TOTAL_LINE_ITEM_SPEND,
    TOTAL_SPEND,
    count_measure,
)
from billfold.operators.cooccurrence import find_frequent_pairs
from billfold.operators.ordered import (
    SLICE_COLUMN,
    slice_sums,
    running_sum_in_slice,
    with_offsets,
)
from billfold.plans.current import (
    HEADER_KEY,
    EXTRACTION_KEY,
    get_latest_headers,
    filter_lines_with_invoice_number,
)
from billfold.plans.silver import conform_lines
from billfold.plans.star import StarSchema

# Consecutive line numbers share a slice, so a typical invoice has one and a large one has many.
_LINES_PER_SLICE = 4096
_MAX_SLICES = 65_536


def measures_by_description(star: StarSchema) -> DataFrame:
    """Return line measures per description, plus total spend, which descriptions don't filter."""
    measures = [
        LINE_ITEM_COUNT,
        count_measure("mismatched_lines", LINE_ITEMS, where="has_calculation_mismatch"),
        TOTAL_LINE_ITEM_SPEND,
        DEFAULT_SUMMARIES["Line_Items.unit_price"].named("avg_unit_price"),
        TOTAL_SPEND,
    ]
    return measure_query(star, measures, ["Line_Items.description"]).fillna(
        {"mismatched_lines": 0}
    )


def spend_by_description(star: StarSchema, filters: Mapping[str, Any]) -> DataFrame:
    """Return line count, distinct invoice count and spend per description.

    ``filters`` can reference any model column.
    """
    lines = filter_lines(star, filters)
    return lines.groupBy("description").agg(
        LINE_ITEM_COUNT.over_rows(),
        count_distinct("invoice_number").alias("invoice_numbers"),
        TOTAL_LINE_ITEM_SPEND.over_rows(),
    )


def allocate_tax(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate each invoice's latest tax amount pro rata across its latest lines, to the cent.

    Uses cumulative rounding: a line gets the tax on the running total including it, minus the tax
    on the running total before it, both rounded down. Each share is less than a cent from its exact
    value, and the shares sum to the tax exactly, without a second pass to distribute remainders.
    """
    slice_hash = xxhash64("invoice_number", expr(f"line_number div {_LINES_PER_SLICE}"))
    conformed = conform_lines(filter_lines_with_invoice_number(lines))

    def deduplicate_and_slice(*columns: str) -> DataFrame:
        deduplicated = conformed.select(
            *EXTRACTION_KEY, "line_number", "line_total", *columns
        ).distinct()
        return deduplicated.withColumn(SLICE_COLUMN, pmod(slice_hash, lit(_MAX_SLICES)))

    # Spark also applies the rank limit before the shuffle, so older extractions don't cause skew.
    latest_first_window = Window.partitionBy("invoice_number").orderBy(
        *map(desc, HEADER_KEY)
    )
    latest_slices = (
        slice_sums(deduplicate_and_slice(), EXTRACTION_KEY, col("line_total"))
        .withColumn("age", rank().over(latest_first_window))
        .filter("age = 1")
    )
    net, tax = col("group_sum"), col("tax_amount")
    slices_with_tax = (
        with_offsets(latest_slices, EXTRACTION_KEY)
        .join(get_latest_headers(headers, "tax_amount"), "invoice_number")
        .withColumn("tax_cents", to_cents(when(net < 0, -tax).when(net > 0, tax)))
        .withColumn("net_cents", to_cents(when(net != 0, F.abs(net))))
    )

    def multiply_by_tax(amount: Column) -> Column:
        return try_multiply("tax_cents", to_cents(amount))

    def floor_divide_by_net(numerator_column: str) -> Column:
        return floor_divide(col(numerator_column), col("net_cents"))

    running_total = col("sum_before") + col("in_slice")
    allocated_tax = from_cents(
        floor_divide_by_net("through") - floor_divide_by_net("before")
    ).try_cast(MONEY_SUM)
    return (
        deduplicate_and_slice("description")
        .withColumn(
            "in_slice",
            running_sum_in_slice(col("line_total"), EXTRACTION_KEY, ["line_number"]),
        )
        .join(slices_with_tax, [SLICE_COLUMN, *EXTRACTION_KEY])
        .withColumns(
            {
                "through": multiply_by_tax(running_total),
                "before": multiply_by_tax(running_total - col("line_total")),
            }
        )
        .select(
            "invoice_number",
            "line_number",
            "description",
            "line_total",
            "tax_amount",
            allocated_tax.alias("allocated_tax"),
        )
    )


def billed_together(lines: DataFrame, min_invoices: int = 3) -> DataFrame:
    """Return description pairs that co-occur on at least ``min_invoices`` invoices, with lift."""
    valid_lines = lines.filter(
        is_non_empty("invoice_number") & is_non_empty("description")
    )
    return find_frequent_pairs(
        valid_lines, "invoice_number", "description", min_invoices
    ).selectExpr(
        "item_a AS description_a",
        "item_b AS description_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        "double(baskets_both) * baskets / (double(baskets_a) * baskets_b) AS lift",
    )
