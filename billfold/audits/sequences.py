"""Invoice sequence audits: double billing and gaps in invoice numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    shiftright,
    struct,
    substring_index,
    when,
    xxhash64,
)

from billfold.functions.text import is_non_empty
from billfold.operators.joins import null_safe_join, union_all
from billfold.operators.ordered import assign_range_slices, with_preceding_max
from billfold.plans.current import get_latest_headers

_DUPLICATE_INVOICE_KEY = ("vendor_name", "customer_name", "currency", "total_amount")

_SEQUENCE_NUMBER_PATTERN = r"\AINV-[0-9]{1,18}\z"

# Increasing block sizes, as powers of two. The last covers all 18-digit numbers.
_BLOCK_BITS = (12, 28, 44, 60)


def find_double_billing(headers: DataFrame, within_days: int = 14) -> DataFrame:
    """Find invoices with the same vendor, customer, currency and total as a recent invoice.

    Each invoice is compared only with its immediate predecessor by date and number. The result
    also identifies the first invoice in each chain of duplicates.
    """
    invoices = get_latest_headers(
        headers, "invoice_date", *_DUPLICATE_INVOICE_KEY
    ).filter(
        is_non_empty("vendor_name")
        & is_non_empty("customer_name")
        & expr("invoice_date IS NOT NULL AND total_amount > 0")
    )
    # Most invoices have a unique key, so filter them out before sorting.
    hashed = invoices.withColumn("kind", xxhash64(*_DUPLICATE_INVOICE_KEY))
    duplicate_hashes = hashed.groupBy("kind").count().filter("count > 1").drop("count")
    order_by = ["invoice_date", "invoice_number"]
    sliced = assign_range_slices(
        null_safe_join(hashed, duplicate_hashes, ["kind"], "inner"),
        [*_DUPLICATE_INVOICE_KEY, *order_by],
    )

    sort_key = struct(*order_by)
    with_previous = with_preceding_max(
        sliced, _DUPLICATE_INVOICE_KEY, order_by, previous=sort_key
    ).selectExpr(
        "*",
        "date_diff(invoice_date, previous.invoice_date) AS days_apart",
        f"(days_apart <= {within_days}) IS TRUE AS is_repeat",
    )
    with_first = with_preceding_max(
        with_previous,
        _DUPLICATE_INVOICE_KEY,
        order_by,
        first=when(~col("is_repeat"), sort_key),
    )
    return with_first.filter("is_repeat").selectExpr(
        "invoice_number",
        "previous.invoice_number AS previous_number",
        "first.invoice_number AS first_number",
        "days_apart",
        *_DUPLICATE_INVOICE_KEY,
    )


def find_number_gaps(headers: DataFrame) -> DataFrame:
    """Find ranges of missing ``INV-`` numbers between the minimum and the maximum.

    Gaps are first found within small blocks of numbers. Each block is then aggregated to its min
    and max and the search repeats over larger blocks, so no window partition sorts more than 2**16
    rows, regardless of skew.
    """
    numbered_headers = headers.filter(
        col("invoice_number").rlike(_SEQUENCE_NUMBER_PATTERN)
    )
    number = substring_index("invoice_number", "-", -1).try_cast("bigint")
    ranges = (
        numbered_headers.select(number.alias("low"))
        .distinct()
        .withColumn("high", col("low"))
    )

    gaps = []
    for bits in _BLOCK_BITS:
        blocks = ranges.withColumn("block", shiftright("low", bits))
        previous_high = lag("high").over(Window.partitionBy("block").orderBy("low"))
        gaps.append(
            blocks.select(previous_high.alias("below"), "low").filter("low - below > 1")
        )
        ranges = blocks.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_all(gaps).selectExpr(
        "below + 1 AS first_missing",
        "low - 1 AS last_missing",
        "low - below - 1 AS missing_count",
    )
