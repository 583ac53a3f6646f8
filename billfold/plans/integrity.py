"""Data quality checks: column profiling, key uniqueness and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, explode, expr, lit

from billfold.operators.joins import union_all
from billfold.plans import silver
from billfold.plans.star import LiveStarSchema, StarSchema

_RELATIONSHIPS = {
    "invoice_vendor": "vendor_id",
    "invoice_customer": "customer_id",
    "invoice_date": "date_key",
    "line_invoice": "invoice_number",
}


def find_key_violations(headers: DataFrame, star: LiveStarSchema) -> DataFrame:
    """Find party names and invoice numbers that violate the star schema's uniqueness constraints.

    ``source_rows`` is the number of extracted headers with the duplicated value.
    """
    counts_by_column = {
        party.name: headers.groupBy(party.name, party.address)
        .count()
        .selectExpr(party.name, "1L AS occurrences", "count AS source_rows")
        for party in silver.PARTIES
    }
    counts_by_column["invoice_number"] = star.invoices().selectExpr(
        "invoice_number", "copies AS occurrences", "1L AS source_rows"
    )
    return union_all(
        df.dropna(subset=column)
        .groupBy(lit(column).alias("key_column"), col(column).alias("key_value"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("source_rows").alias("source_rows"),
        )
        .filter("occurrences > 1")
        for column, df in counts_by_column.items()
    )


def relationship_integrity(star: StarSchema) -> DataFrame:
    """Count null, unmatched, matched and ambiguous foreign keys, and unreferenced target rows.

    Both sides of all four relationships are counted per key in a single aggregation. There is no
    join on the keys being checked, so duplicate keys can't cause a fan-out.
    """

    def stack_keys(
        df: DataFrame, source_of: tuple[str, ...] = (), target_of: str = ""
    ) -> DataFrame:
        row_exprs = [
            f"'{name}', string({key}), {name == target_of}"
            for name, key in _RELATIONSHIPS.items()
            if name in source_of or name == target_of
        ]
        return _stack(df, row_exprs, "relationship, key, is_target")

    invoices = star.invoice_values("vendor_id", "customer_id")
    keys = union_all(
        [
            stack_keys(
                invoices,
                ("invoice_vendor", "invoice_customer", "invoice_date"),
                "line_invoice",
            ),
            stack_keys(star.lines, ("line_invoice",)),
            stack_keys(star.dimension(silver.VENDOR), target_of="invoice_vendor"),
            stack_keys(star.dimension(silver.CUSTOMER), target_of="invoice_customer"),
            stack_keys(star.calendar, target_of="invoice_date"),
        ]
    )
    key_counts = keys.groupBy("relationship", "key").agg(
        expr("count_if(NOT is_target) AS sources"),
        expr("count_if(is_target) AS targets"),
    )
    padded_counts = _add_placeholder_rows(
        key_counts, "relationship", list(_RELATIONSHIPS)
    )
    return padded_counts.groupBy("relationship").agg(
        _sum_where("sources", "true").alias("from_rows"),
        _sum_where("sources", "key IS NULL").alias("null_keys"),
        _sum_where("sources", "key IS NOT NULL AND targets = 0").alias("unmatched"),
        _sum_where("sources", "key IS NOT NULL AND targets = 1").alias("matched"),
        _sum_where("sources", "key IS NOT NULL AND targets > 1").alias("ambiguous"),
        _sum_where("targets", "key IS NULL OR sources = 0").alias("unused_targets"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, empty-string and exact distinct counts for every column."""
    return union_all(_profile_table(name, df) for name, df in tables.items())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Profile a table in one scan by unpivoting it and pre-aggregating before the shuffle."""

    def build_cell_expr(ordinal: int, column: str, data_type: str) -> str:
        typed_exprs = {
            "text": "string(NULL)",
            "fraction": "double(NULL)",
            "whole": "bigint(NULL)",
        }
        if data_type == "double":
            typed_exprs["fraction"] = column
        elif data_type == "timestamp":
            typed_exprs["whole"] = f"unix_micros({column})"
        elif data_type in ("boolean", "int", "bigint"):
            typed_exprs["whole"] = f"bigint({column})"
        else:
            typed_exprs["text"] = f"string({column})"
        return ", ".join([str(ordinal), *typed_exprs.values()])

    cell_exprs = [
        build_cell_expr(ordinal, f"`{column}`", data_type)
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    value_counts = (
        _stack(df, cell_exprs, "ordinal, text, fraction, whole")
        .groupBy("ordinal", "text", "fraction", "whole")
        .count()
    )
    is_null = "text IS NULL AND fraction IS NULL AND whole IS NULL"
    by_column = _add_placeholder_rows(
        value_counts, "ordinal", list(range(1, len(cell_exprs) + 1))
    ).groupBy("ordinal")
    profile = by_column.agg(
        _sum_where("count", "true").alias("row_count"),
        _sum_where("count", is_null).alias("null_count"),
        _sum_where("count", "text = ''").alias("empty_count"),
        expr(f"count_if(NOT ({is_null})) AS distinct_count"),
    )
    column_name = element_at(lit(df.columns), col("ordinal"))
    return profile.select(
        lit(table_name).alias("table_name"), column_name.alias("column_name"), "*"
    )


def _add_placeholder_rows(df: DataFrame, column: str, values: list) -> DataFrame:
    """Add a placeholder row per value, so that grouping by ``column`` includes empty groups."""
    single_row = df.sparkSession.range(1, numPartitions=1)
    return union_all([df, single_row.select(explode(lit(values)).alias(column))])


def _stack(df: DataFrame, row_exprs: list[str], columns: str) -> DataFrame:
    """Unpivot with ``stack``; each item of ``row_exprs`` lists the SQL values of one output row."""
    return df.selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({columns})"
    )


def _sum_where(column: str, condition: str) -> Column:
    return expr(f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)")
