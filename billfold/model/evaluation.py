"""Evaluate measures, grouped and filtered by any model columns.

Each fact table is aggregated separately before the results are combined, which avoids double
counting from join fan-out.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    collect_set,
    count,
    explode,
    expr,
    when,
)

from billfold.model import periods
from billfold.model.columns import DATE, INVOICES, LINE_ITEMS, ModelColumn, find_column
from billfold.model.context import QueryContext
from billfold.model.measures import (
    ISSUE_RATE,
    Measure,
    SumAggregate,
    find_measure,
    get_required_aggregates,
)
from billfold.operators.joins import null_safe_join, lookup_join, union_all
from billfold.plans.star import StarSchema


def measure_query(
    star: StarSchema,
    measures: Sequence[Measure | str],
    group_by: Sequence[str] = (),
    filters: Mapping[str, Any] | None = None,
    *,
    formatted: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Compute the measures for each group, or as a single row if ``group_by`` is empty.

    ``measures`` are names such as ``Total_Spend``, or IDs of numeric columns to use their default
    aggregation. ``filters`` maps a column ID to a value, a list of values or a filter object.
    ``formatted`` applies each measure's display format. ``ordered`` sorts by the grouping keys
    using the model's sort order, e.g. month names by month number.

    Evaluation rules:

    * A fact row without a vendor, customer, date or invoice belongs to the null group.
    * Groups whose measures are all null are dropped. ``Issue_Rate`` is 0 without invoices, so
      selecting it retains groups left empty by filters on other tables.
    * ``Invoices_with_Issues`` and ``Failed_Extractions`` ignore grouping and filters on the status
      column they test, and ``Spend_MoM_Change`` uses Date columns to define its period.
    * A line item counts once in each distinct group among the invoices with its invoice number.
    * Line item columns don't propagate to invoices. When grouping by one, invoice measures repeat
      across its values, and an invoice group with no line items appears once, with that key null.
    """
    if not measures:
        raise ValueError("Choose at least one measure.")
    resolved_measures = [find_measure(measure) for measure in measures]
    keep_empty_groups = any(
        measure.formula is ISSUE_RATE.formula for measure in resolved_measures
    )
    if formatted:
        resolved_measures = [measure.shown or measure for measure in resolved_measures]

    keys = QueryContext.of(group_by).keys
    sort_keys = (
        [name for key in keys for name in (key.sort_by, key.id) if name]
        if ordered
        else []
    )
    context = QueryContext.of([*group_by, *sort_keys], filters)
    aggregated_df = _compute_aggregates(
        star, resolved_measures, context, keep_empty_groups
    )
    if sort_keys:
        aggregated_df = aggregated_df.orderBy(
            *(find_column(name).alias for name in sort_keys)
        )

    measure_columns = [measure.column for measure in resolved_measures]
    measure_exprs = (measure.from_tallies() for measure in resolved_measures)
    result = aggregated_df.select(
        *_alias_group_keys(keys, measure_columns), *measure_exprs
    )
    return result.dropna(how="all", subset=measure_columns) if keys else result


def filter_lines(star: StarSchema, filters: Mapping[str, Any] | None) -> DataFrame:
    """Return each line item that passes the filters once, even if several invoices match."""
    context = QueryContext.of(filters=filters)
    lines = star.lines.filter(context.on_table(LINE_ITEMS).condition())
    return _join_lines_to_invoices(star, lines, context.without_table(LINE_ITEMS))


def get_detail_rows(
    star: StarSchema, columns: Sequence[str], filters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Return fact rows, including duplicates: line items if a line column is given, else invoices.

    Each line item appears once. Attributes that differ among its matching invoices are null.
    """
    context = QueryContext.of(columns, filters)
    line_context = context.on_table(LINE_ITEMS)
    invoice_context = context.without_table(LINE_ITEMS)
    if not line_context.keys:
        invoices = star.invoice_values(
            "vendor_address", "customer_address", *invoice_context.attributes
        )
        detail_df = invoices.filter(invoice_context.invoice_condition(star)).select(
            *invoice_context.key_values()
        )
        return detail_df.select(*_alias_group_keys(context.keys))

    detail_df = filter_lines(star, filters).select(
        "invoice_number", *line_context.key_values()
    )
    if invoice_context.keys:
        invoices = star.invoice_values(*invoice_context.attributes).filter(
            invoice_context.invoice_condition(star)
        )
        by_number = invoices.select(
            "invoice_number", *invoice_context.key_values()
        ).groupBy("invoice_number")
        detail_df = lookup_join(
            detail_df,
            by_number.agg(*map(_single_value_or_null, invoice_context.key_names)),
            "invoice_number",
        )
    return detail_df.select(*_alias_group_keys(context.keys))


def _single_value_or_null(column: str) -> Column:
    """Aggregate a column to its value if all rows in the group share it, otherwise to null."""
    is_constant = (F.min(column) == F.max(column)) & (count(column) == count("*"))
    return when(is_constant, F.min(column)).alias(column)


def _compute_aggregates(
    star: StarSchema,
    measures: list[Measure],
    context: QueryContext,
    keep_empty_groups: bool,
) -> DataFrame:
    """Return one row per group with its keys and all aggregates required by the measures."""
    aggs = get_required_aggregates(measures)
    invoice_aggs, period_aggs, line_aggs = (
        [agg for agg in aggs if agg.table == table]
        for table in (INVOICES, DATE, LINE_ITEMS)
    )
    invoice_context = context.without_table(LINE_ITEMS)
    override_aggs = [
        agg for agg in invoice_aggs if agg.overrides in invoice_context.keys
    ]
    direct_aggs = [agg for agg in invoice_aggs if agg not in override_aggs]

    partial_dfs = [
        _compute_override_aggregate(star, agg, invoice_context) for agg in override_aggs
    ]
    if direct_aggs:
        partial_dfs.append(
            _compute_invoice_aggregates(
                star, direct_aggs, invoice_context, keep_empty_groups
            )
        )
    if period_aggs:
        period_measures = [
            measure for measure in measures if measure.tallies[0] in period_aggs
        ]
        partial_dfs.append(
            _compute_period_aggregates(star, period_measures, invoice_context)
        )
    if keep_empty_groups and {key.table for key in invoice_context.keys} == {DATE}:
        partial_dfs.append(_get_calendar_days(star, invoice_context).drop("date_key"))

    if context.keys == invoice_context.keys:
        if line_aggs:
            partial_dfs.append(_compute_line_aggregates(star, line_aggs, context))
        return _merge_aggregates(partial_dfs, context, aggs)

    line_groups = _compute_line_aggregates(star, line_aggs, context)
    if not partial_dfs:
        return line_groups
    invoice_groups = _merge_aggregates(
        partial_dfs, invoice_context, invoice_aggs + period_aggs
    )
    return null_safe_join(
        line_groups, invoice_groups, invoice_context.key_names, "full"
    )


def _compute_invoice_aggregates(
    star: StarSchema,
    aggs: list[SumAggregate],
    context: QueryContext,
    keep_empty_groups: bool,
) -> DataFrame:
    """Compute the invoice aggregates in a single aggregation.

    Filters are pushed down to the scan, except those that an aggregate overrides or that must not
    drop a group. Those are applied through conditional aggregation.
    """
    grouped_tables = {key.table for key in context.keys}
    overridden_columns = {agg.overrides for agg in aggs}
    deferred_context = context.keeping(
        lambda column: column in overridden_columns
        or (
            keep_empty_groups
            and bool(grouped_tables)
            and column.table not in grouped_tables
        )
    )

    def build_sum_expr(agg: SumAggregate) -> Column:
        agg_context = deferred_context.without_columns(agg.overrides)
        return agg.over_rows(agg_context.condition() if agg_context.filters else None)

    pushdown_context = context.without_columns(*deferred_context.filters)
    invoices = star.invoices(*context.attributes).filter(
        pushdown_context.invoice_condition(star)
    )
    return invoices.groupBy(*context.key_values()).agg(*map(build_sum_expr, aggs))


def _compute_override_aggregate(
    star: StarSchema, agg: SumAggregate, context: QueryContext
) -> DataFrame:
    """Compute an aggregate grouped by the column it overrides, repeating the result per value.

    Only values that co-occur with the other Invoices grouping keys are used. Only the two status
    columns are ever overridden, so the collected sets stay small.
    """
    status_context = context.on_table(INVOICES)
    join_context = status_context.without_columns(agg.overrides)
    statuses = (
        star.invoice_values(*status_context.attributes)
        .filter(status_context.condition())
        .groupBy(*join_context.key_values())
        .agg(collect_set(agg.overrides.name).alias("statuses"))
    )
    counts = _compute_invoice_aggregates(
        star, [agg], context.without_columns(agg.overrides), False
    )
    return (
        null_safe_join(counts.dropna(subset=agg.name), statuses, join_context.key_names)
        .withColumn(agg.overrides.alias, explode("statuses"))
        .drop("statuses")
    )


def _compute_period_aggregates(
    star: StarSchema, measures: list[Measure], context: QueryContext
) -> DataFrame:
    """Compute current and previous spend, dropping groups whose period measures are all null."""
    non_date_context = context.without_table(DATE)
    invoices = star.invoices(*non_date_context.attributes).filter(
        non_date_context.invoice_condition(star)
    )
    daily_df = periods.daily_spend(invoices, non_date_context.key_values())
    period_keys = context.on_table(DATE).key_names
    comparison_df = periods.compare_periods(
        _get_calendar_days(star, context), period_keys, daily_df
    )
    first_non_null = coalesce(
        *(measure.from_tallies().cast("string") for measure in measures)
    )
    return (
        comparison_df.filter(first_non_null.isNotNull())
        if context.keys
        else comparison_df
    )


def _get_calendar_days(star: StarSchema, context: QueryContext) -> DataFrame:
    date_context = context.on_table(DATE)
    return star.calendar.filter(date_context.condition()).select(
        "date_key", *date_context.key_values()
    )


def _compute_line_aggregates(
    star: StarSchema, aggs: list[SumAggregate], context: QueryContext
) -> DataFrame:
    line_context = context.on_table(LINE_ITEMS)
    invoice_context = context.without_table(LINE_ITEMS)
    lines = star.lines.filter(line_context.condition())
    sums = [agg.over_rows() for agg in aggs]
    pre_aggregate = bool(invoice_context.attributes) and not line_context.keys
    if pre_aggregate:
        # Pre-aggregate to one row per invoice number so large invoices don't skew the join.
        lines = lines.groupBy("invoice_number").agg(*sums)
        sums = [agg.rolled_up() for agg in aggs]
    keys = [*line_context.key_values(), *invoice_context.key_names]
    joined_df = _join_lines_to_invoices(star, lines, invoice_context, pre_aggregate)
    return (
        joined_df.groupBy(*keys).agg(*sums)
        if sums
        else joined_df.select(*keys).distinct()
    )


def _join_lines_to_invoices(
    star: StarSchema,
    lines: DataFrame,
    context: QueryContext,
    pre_aggregated: bool = False,
) -> DataFrame:
    """Add invoice grouping keys to line items and keep those whose invoice passes the filters.

    Lines ``pre_aggregated`` by invoice number have no skew, so the join reuses their partitioning.
    """
    if not context.attributes:
        return lines

    def join_lines(lookup_df: DataFrame, how: str) -> DataFrame:
        if pre_aggregated:
            return lines.join(lookup_df, "invoice_number", how)
        return lookup_join(lines, lookup_df, "invoice_number", how)

    invoices = star.invoice_values(*context.attributes)
    keys = ["invoice_number", *context.key_values()]
    if not context.keeps_blank:
        filtered_invoices = (
            invoices.filter(context.invoice_condition(star)).select(*keys).distinct()
        )
        return join_lines(filtered_invoices, "inner")

    # An orphan line item is null in every invoice column, so it passes these filters.
    passes_filters = bool_or(context.condition().eqNullSafe(True)).alias("passes")
    flagged_df = join_lines(invoices.groupBy(*keys).agg(passes_filters), "left")
    return flagged_df.filter("passes IS NOT FALSE").drop("passes")


def _merge_aggregates(
    partial_dfs: list[DataFrame], context: QueryContext, aggs: list[SumAggregate]
) -> DataFrame:
    """Merge partial results by key, using union and sum as a single-shuffle full outer join."""
    if len(partial_dfs) == 1:
        return partial_dfs[0]
    return (
        union_all(partial_dfs)
        .groupBy(*context.key_names)
        .agg(*(agg.rolled_up() for agg in aggs))
    )


def _alias_group_keys(
    keys: Sequence[ModelColumn], reserved_names: Sequence[str] = ()
) -> list[Column]:
    """Alias keys to their unqualified names, keeping the table prefix where names would collide."""
    name_counts = Counter([*reserved_names, *(key.name for key in keys)])
    return [
        expr(key.alias).alias(key.name if name_counts[key.name] == 1 else key.alias)
        for key in keys
    ]
