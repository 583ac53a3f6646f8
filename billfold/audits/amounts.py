"""Consistency checks on extracted amounts, and audits of missing or overstated spend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
)

from billfold.functions.money import MONEY_SUM, percent_of, sum_or_zero, to_money
from billfold.functions.text import is_non_empty
from billfold.operators.joins import null_safe_join, lookup_join, union_all
from billfold.operators.quantiles import lower_median
from billfold.plans.current import (
    LINE_KEY,
    get_latest_headers,
    get_latest_line_totals,
    filter_lines_with_invoice_number,
    filter_to_latest_extraction,
    with_file_names,
)
from billfold.plans.silver import AMOUNT_TOLERANCE, conform_headers, conform_lines
from billfold.plans.star import LiveStarSchema
from billfold.sources.scratch import materialise

_EXCEEDS_TOLERANCE = f"abs(difference) > {AMOUNT_TOLERANCE}"


def find_arithmetic_errors(headers: DataFrame) -> DataFrame:
    """Find headers whose tax doesn't match the rate, or whose total isn't subtotal plus tax."""

    def build_check(name: str, stated_col: str, expected: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            "invoice_number",
            col(stated_col).alias("stated_amount"),
            expected.cast(MONEY_SUM).alias("expected_amount"),
        )

    checks = array(
        build_check(
            "tax", "tax_amount", percent_of(col("subtotal"), col("tax_rate_pct"))
        ),
        build_check("total", "total_amount", col("subtotal") + col("tax_amount")),
    )
    # Deduplicate after filtering to the few failed checks, to avoid shuffling all headers.
    return (
        conform_headers(headers)
        .select("file_name", "extracted_at", inline(checks))
        .selectExpr(
            "*", f"CAST(stated_amount - expected_amount AS {MONEY_SUM}) AS difference"
        )
        .filter(_EXCEEDS_TOLERANCE)
        .distinct()
    )


def summarise_line_errors_by_vendor(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate the latest lines whose total isn't quantity times price, by vendor and currency.

    ``overbilled`` sums the differences above the expected total, and ``underbilled`` those below
    it. Lines without a matching latest header are grouped under a null vendor and currency.
    """
    numbered_lines = filter_lines_with_invoice_number(lines)
    with_product = numbered_lines.withColumn(
        "product", col("quantity") * col("unit_price")
    )
    excess = (col("line_total") - to_money("product")).alias("excess")
    # Mismatches are rare, so filter to them before dropping duplicates and earlier extractions.
    mismatches = (
        conform_lines(with_product)
        .filter("has_calculation_mismatch")
        .select(*LINE_KEY, excess)
        .distinct()
    )
    latest = filter_to_latest_extraction(mismatches, numbered_lines)
    joined = lookup_join(
        latest, get_latest_headers(headers, "vendor_name", "currency"), "invoice_number"
    )
    return joined.groupBy("vendor_name", "currency").agg(
        count("*").alias("mismatched_lines"),
        count_distinct("invoice_number").alias("invoices"),
        sum_or_zero(expr("greatest(excess, 0)")).alias("overbilled"),
        sum_or_zero(expr("greatest(-excess, 0)")).alias("underbilled"),
    )


def find_header_line_mismatches(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Find invoices with no header, no lines, or lines that don't sum to the subtotal."""
    subtotals = get_latest_headers(headers, "subtotal").withColumn(
        "has_header", lit(True)
    )
    joined = subtotals.join(
        get_latest_line_totals(lines), "invoice_number", "full"
    ).selectExpr("*", f"CAST(subtotal - line_sum AS {MONEY_SUM}) AS difference")
    findings = joined.selectExpr(
        "invoice_number",
        f"""CASE WHEN has_header IS NULL THEN 'no_header'
                 WHEN line_count IS NULL THEN 'no_lines'
                 WHEN difference IS NULL THEN 'not_comparable'
                 WHEN {_EXCEEDS_TOLERANCE} THEN 'differs' END AS finding""",
        "subtotal",
        "coalesce(line_count, 0) AS line_count",
        "line_sum",
        "difference",
    )
    return findings.dropna(subset="finding")


def recover_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Derive missing totals for the latest headers from their other amounts or line items."""
    amounts = get_latest_headers(
        headers, "subtotal", "tax_amount", "tax_rate_pct", "total_amount"
    )
    missing_total = amounts.filter("total_amount IS NULL")

    # Only aggregate lines for the few headers that are also missing the subtotal.
    missing_subtotal = conform_headers(headers).filter(
        "total_amount IS NULL AND subtotal IS NULL"
    )
    invoice_numbers = missing_subtotal.select("invoice_number").distinct()
    line_totals = get_latest_line_totals(
        null_safe_join(lines, invoice_numbers, ["invoice_number"], "left_semi")
    )

    net = coalesce("subtotal", "line_sum")
    return (
        missing_total.join(line_totals, "invoice_number", "left")
        .withColumns({"net": net, "tax_by_rate": percent_of(net, col("tax_rate_pct"))})
        .selectExpr(
            "invoice_number",
            "net AS net_amount",
            "nvl2(subtotal, 'header', nvl2(line_sum, 'lines', NULL)) AS net_source",
            "coalesce(tax_amount, tax_by_rate) AS tax_amount",
            "nvl2(tax_amount, 'header', nvl2(tax_by_rate, 'rate', NULL)) AS tax_source",
            f"CAST(net + coalesce(tax_amount, tax_by_rate) AS {MONEY_SUM}) AS recovered_total",
        )
    )


def compute_spend_overstatement(headers: DataFrame, star: LiveStarSchema) -> DataFrame:
    """Split each vendor's reported spend into current spend and three sources of overstatement.

    The sources are rows duplicated per address, rows without an invoice number, and duplicate or
    superseded extractions of numbered invoices.
    """
    extracted = star.invoices().selectExpr(
        "vendor_name",
        "total_amount * copies AS reported",
        "total_amount AS extracted",
        "IF(invoice_number <> '', total_amount, NULL) AS numbered",
    )
    latest = get_latest_headers(headers, "vendor_name", "total_amount").selectExpr(
        "vendor_name", "total_amount AS current"
    )
    spend_columns = ("reported", "extracted", "numbered", "current")
    vendor_totals = (
        union_all([extracted, latest])
        .groupBy("vendor_name")
        .agg(*(sum_or_zero(column).alias(column) for column in spend_columns))
    )
    return vendor_totals.selectExpr(
        "vendor_name",
        "reported AS reported_spend",
        f"CAST(reported - extracted AS {MONEY_SUM}) AS multiplied_spend",
        f"CAST(extracted - numbered AS {MONEY_SUM}) AS unnumbered_spend",
        f"CAST(numbered - current AS {MONEY_SUM}) AS superseded_spend",
        "current AS current_spend",
    )


def find_price_outliers(
    lines: DataFrame, factor: int = 5, min_lines: int = 10
) -> DataFrame:
    """Find lines priced over ``factor`` times above or below the median for their description."""
    priced_lines = (
        conform_lines(lines)
        .filter(is_non_empty("description"))
        .filter("unit_price > 0")
    )
    prices = (
        with_file_names(priced_lines)
        .select(*LINE_KEY, "description", "unit_price")
        .distinct()
    )
    medians = lower_median(prices, ["description"], "unit_price").filter(
        f"row_count >= {min_lines}"
    )
    return (
        null_safe_join(priced_lines, materialise(medians), ["description"], "inner")
        .filter(f"unit_price > median * {factor} OR unit_price * {factor} < median")
        .selectExpr(
            "line_number",
            "extracted_at",
            "invoice_number",
            "description",
            "unit_price",
            "median AS median_price",
            "row_count AS priced_lines",
            "IF(unit_price > median, 'high', 'low') AS direction",
        )
        .distinct()
    )
