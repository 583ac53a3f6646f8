"""Reports that rank and compare vendors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, when

from billfold.functions.display import iso_date
from billfold.functions.money import MONEY_SUM
from billfold.model import Excluding, measure_query
from billfold.model.measures import (
    AVG_EXTRACTION_CONFIDENCE,
    AVG_INVOICE_AMOUNT,
    INVOICE_COUNT,
    ISSUE_RATE,
    TOTAL_SPEND,
    TOTAL_TAX,
    ratio,
    get_required_aggregates,
)
from billfold.operators.ordered import assign_range_slices, with_running_sums
from billfold.operators.ranking import top_n_per_group
from billfold.plans.star import StarSchema

_SCORECARD_MEASURES = (
    TOTAL_SPEND,
    AVG_INVOICE_AMOUNT,
    TOTAL_TAX,
    ISSUE_RATE,
    AVG_EXTRACTION_CONFIDENCE,
)


def scorecard(star: StarSchema) -> DataFrame:
    """Return each vendor's measures and latest invoice date, formatted for display."""
    formatted = [measure.shown for measure in _SCORECARD_MEASURES]
    last_date = iso_date(F.max("date_key")).alias("last_invoice_date")
    return (
        star.invoices("vendor_name")
        .groupBy("vendor_name")
        .agg(
            last_date, *(agg.over_rows() for agg in get_required_aggregates(formatted))
        )
        .select(
            "vendor_name",
            *(measure.from_tallies() for measure in formatted),
            "last_invoice_date"
        )
    )


def top_vendors_per_customer(star: StarSchema, n: int = 3) -> DataFrame:
    """Return each customer's top ``n`` vendors by spend and their share of the customer's total."""
    group_cols = ["Customers.customer_name", "Vendors.vendor_name"]
    not_null_filters = dict.fromkeys(
        [*group_cols, "Invoices.total_amount"], Excluding(None)
    )
    spend_df = measure_query(
        star, [INVOICE_COUNT, TOTAL_SPEND], group_cols, not_null_filters
    )
    top_vendors_df = top_n_per_group(
        spend_df, ["customer_name"], "vendor_name", "total_spend", n
    )
    customer_total = col("group_total")
    return top_vendors_df.select(
        "customer_name",
        col("rank").alias("vendor_rank"),
        "vendor_name",
        "invoice_count",
        "total_spend",
        when(customer_total > 0, ratio(col("total_spend"), customer_total)).alias(
            "spend_share"
        ),
    )


def spend_concentration(star: StarSchema) -> DataFrame:
    """Rank vendors with positive spend, largest first, and add cumulative spend and share."""
    vendor_filter = {"Vendors.vendor_name": Excluding(None)}
    spend_df = measure_query(
        star, [TOTAL_SPEND], list(vendor_filter), vendor_filter
    ).filter("total_spend > 0")
    order_by = [desc("total_spend"), asc("vendor_name")]
    sliced_df = assign_range_slices(spend_df, order_by)
    ranked_df = with_running_sums(
        sliced_df, [], order_by, vendor_rank=lit(1), cumulative_spend=col("total_spend")
    )
    grand_total = sliced_df.agg(F.sum("total_spend")).scalar()
    return ranked_df.select(
        "vendor_name",
        "vendor_rank",
        "total_spend",
        col("cumulative_spend").cast(MONEY_SUM),
        ratio(col("cumulative_spend"), grand_total).alias("cumulative_share"),
    )
