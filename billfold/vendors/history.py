"""Vendor address history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number, struct

from billfold.functions.text import is_non_empty
from billfold.operators.joins import null_safe_join, union_all
from billfold.operators.latest import latest_per_key
from billfold.plans.current import HEADER_KEY
from billfold.plans.silver import conform_headers


def build_address_history(headers: DataFrame) -> DataFrame:
    """Return one row per range of invoice dates in which a vendor's address was unchanged.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Headers are first
    deduplicated to the latest per vendor and date, so each vendor's window partition is bounded by
    the number of dates, regardless of its invoice count.
    """
    address_records = (
        conform_headers(headers)
        .filter(is_non_empty("vendor_name") & is_non_empty("vendor_address"))
        .select("vendor_name", "invoice_date", "vendor_address", *HEADER_KEY)
        .dropna(subset="invoice_date")
    )
    daily_addresses = latest_per_key(
        address_records, ["vendor_name", "invoice_date"], HEADER_KEY
    )

    vendor_window = Window.partitionBy("vendor_name").orderBy("invoice_date")
    unbounded_window = vendor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    address_changes = daily_addresses.withColumns(
        {
            "day_no": row_number().over(vendor_window),
            "day_count": count("*").over(unbounded_window),
            "earlier_address": lag("vendor_address").over(vendor_window),
        }
    ).filter("NOT vendor_address <=> earlier_address")
    next_day_no = coalesce(lead("day_no").over(vendor_window), col("day_count") + 1)
    return address_changes.select(
        "vendor_name",
        row_number().over(vendor_window).alias("version_no"),
        "vendor_address",
        col("invoice_date").alias("valid_from"),
        lead("invoice_date").over(vendor_window).alias("valid_to"),
        (next_day_no - col("day_no")).cast("int").alias("invoice_days"),
    )


def with_address_version(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """Add the ``version_no`` and ``vendor_address`` valid on each invoice's date (an as-of join).

    Both are null if the vendor or date is missing, or the date precedes the vendor's first version.
    Versions are forward-filled over each vendor's distinct dates and then equi-joined to invoices,
    which avoids comparing each invoice with every version for its vendor.
    """
    join_keys = ["vendor_name", "invoice_date"]
    version = struct("version_no", "vendor_address").alias("version")
    version_starts = history.select(
        "vendor_name", col("valid_from").alias("invoice_date"), version
    )
    timeline = union_all(
        [invoices.select(*join_keys).dropna().distinct(), version_starts]
    )

    running_window = Window.partitionBy("vendor_name").orderBy("invoice_date")
    versions_by_date = (
        timeline.withColumn("valid", F.max("version").over(running_window))
        .filter("version IS NULL")
        .select(*join_keys, "valid.*")
    )
    return null_safe_join(invoices, versions_by_date, join_keys)
