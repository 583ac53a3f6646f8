"""The summary page: four KPI cards, a vendor chart, a customer chart and a quality table."""

from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, expr, grouping, isnotnull, lit

from billfold.functions.display import in_millions
from billfold.model import measure_query
from billfold.model.columns import LINE_ITEMS
from billfold.model.context import QueryContext
from billfold.model.measures import (
    AVG_EXTRACTION_CONFIDENCE,
    AVG_INVOICE_AMOUNT,
    INVOICE_COUNT,
    ISSUE_RATE,
    TOTAL_SPEND,
    Measure,
)
from billfold.operators.joins import with_scalar_columns, union_all
from billfold.plans.star import StarSchema


class Visual(NamedTuple):
    """A visual's optional group-by column and the measures it displays."""

    member: str | None
    measures: tuple[Measure, ...]


VISUALS = {
    "cards": Visual(None, (TOTAL_SPEND, INVOICE_COUNT, AVG_INVOICE_AMOUNT, ISSUE_RATE)),
    "vendor_spend": Visual("vendor_name", (TOTAL_SPEND,)),
    "customer_invoices": Visual("customer_name", (INVOICE_COUNT,)),
    "quality": Visual(
        "extraction_status", (INVOICE_COUNT, TOTAL_SPEND, AVG_EXTRACTION_CONFIDENCE)
    ),
}
_MEMBER_COLUMNS = [visual.member for visual in VISUALS.values() if visual.member]


def summary_page(
    star: StarSchema, filters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Return one row per measure value on the page; ``filters`` holds the user's selections.

    All visuals are computed in one aggregation over one scan, so they reflect a consistent snapshot
    of the tables.
    """
    context = QueryContext.of(filters=filters).without_table(LINE_ITEMS)
    filtered = star.invoices(*_MEMBER_COLUMNS, *context.attributes).filter(
        context.invoice_condition(star)
    )
    # Add an all-null row so the cards get a group even on empty input. It doesn't affect any sum.
    invoices = union_all([filtered, star.spark.range(1, numPartitions=1).drop("id")])
    measures = dict.fromkeys(
        measure for visual in VISUALS.values() for measure in visual.measures
    )
    measure_values = (
        _explode_by_visual(
            invoices, {name: visual.member for name, visual in VISUALS.items()}
        )
        .groupBy("visual", "member")
        .agg(
            *(
                measure.over_rows().cast("double").alias(measure.name)
                for measure in measures
            )
        )
        .unpivot(["visual", "member"], None, "measure_name", "measure_value")
    )
    displayed_keys = [
        f"{name}/{m.name}" for name, visual in VISUALS.items() for m in visual.measures
    ]
    is_displayed = concat_ws("/", "visual", "measure_name").isin(displayed_keys)
    return measure_values.filter(is_displayed & isnotnull("measure_value"))


def vendor_chart(star: StarSchema) -> DataFrame:
    """Return spend per vendor name, also scaled to millions for the chart axis."""
    spend = measure_query(star, [TOTAL_SPEND], ["Vendors.vendor_name"])
    return spend.withColumn("spend_millions", in_millions(col("total_spend")))


def customer_chart(star: StarSchema) -> DataFrame:
    """Return invoice count and share per customer name."""
    counts = (
        star.invoices("customer_name")
        .groupBy("customer_name")
        .agg(INVOICE_COUNT.over_rows())
    )
    total_count = counts.agg(F.sum("invoice_count")).scalar()
    return counts.withColumn("share", col("invoice_count") / total_count)


def quality_table(star: StarSchema) -> DataFrame:
    """Return invoice count, spend and mean confidence per extraction status, with a total row."""
    measures = VISUALS["quality"].measures
    is_total = (grouping("extraction_status") == 1).alias("is_total")
    return (
        star.invoices()
        .rollup("extraction_status")
        .agg(is_total, *(measure.over_rows() for measure in measures))
        .select(
            "is_total", "extraction_status", *(measure.column for measure in measures)
        )
    )


def cards_for_every_pick(star: StarSchema) -> DataFrame:
    """Precompute the four cards for every single-value selection in the other visuals."""
    members = _explode_by_visual(
        star.invoices(*_MEMBER_COLUMNS), {name: name for name in _MEMBER_COLUMNS}
    )
    selections = members.withColumnsRenamed(
        {"visual": "picked_column", "member": "picked_value"}
    )
    return selections.groupBy("picked_column", "picked_value").agg(
        *(measure.over_rows() for measure in VISUALS["cards"].measures)
    )


def vendor_portion(star: StarSchema, vendor: str | None = None) -> DataFrame:
    """Return one vendor's contribution to the customer chart and the quality table.

    ``vendor`` defaults to the one with the most invoices.
    """
    invoices = star.invoices(*_MEMBER_COLUMNS)
    if vendor is None:
        invoices = with_scalar_columns(invoices, _top_vendor_by_invoice_count(star))
    else:
        invoices = invoices.withColumn("picked_vendor", lit(vendor))
    member_columns = {
        name: VISUALS[name].member for name in ("customer_invoices", "quality")
    }
    return (
        _explode_by_visual(invoices, member_columns)
        .withColumnRenamed("copies", "all_copies")
        .withColumn("copies", expr("IF(vendor_name = picked_vendor, all_copies, NULL)"))
        .groupBy("visual", "member", "picked_vendor")
        .agg(
            F.sum("all_copies").alias("overall_count"),
            INVOICE_COUNT.named("picked_count").over_rows(),
            TOTAL_SPEND.named("picked_spend").over_rows(),
        )
        .dropna(subset="picked_vendor")
    )


def _top_vendor_by_invoice_count(star: StarSchema) -> DataFrame:
    counts = measure_query(star, [INVOICE_COUNT], ["Vendors.vendor_name"]).dropna()
    top_vendor = counts.orderBy(desc("invoice_count"), "vendor_name").limit(1)
    return top_vendor.selectExpr("vendor_name AS picked_vendor")


def _explode_by_visual(
    invoices: DataFrame, member_columns: Mapping[str, str | None]
) -> DataFrame:
    """Explode each invoice into one row per ``visual``, with its group-by value as ``member``."""
    stack_args = ", ".join(
        f"'{name}', string({column or 'NULL'})"
        for name, column in member_columns.items()
    )
    return invoices.selectExpr(
        "*", f"stack({len(member_columns)}, {stack_args}) AS (visual, member)"
    )
