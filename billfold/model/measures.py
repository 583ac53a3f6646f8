"""Measure definitions for the semantic model.

Each measure is a formula over sum aggregates (its ``tallies``). Sums support map-side partial
aggregation, roll up from any finer grain, and are null for empty input. The model uses null to
represent "blank", so a count over no rows is null, not 0.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, lit, try_divide, when

from billfold import statuses
from billfold.functions.display import DOLLARS, EXACT_RATIO, PERCENT, NumberFormat
from billfold.functions.money import MONEY_SUM
from billfold.model.columns import (
    AVERAGE,
    COLUMNS,
    DATE,
    INVOICES,
    LINE_ITEMS,
    SUM,
    ModelColumn,
    UnknownNameError,
)

# SQL expression for the number of fact rows that each star schema row represents.
_ROW_WEIGHT_BY_TABLE = {INVOICES: "copies", LINE_ITEMS: "1"}


@dataclass(frozen=True)
class SumAggregate:
    """The sum of the SQL expression ``term`` over the rows of ``table``.

    Grouping and filters on the ``overrides`` column are ignored. An aggregate on the Date table
    sums over the days returned by ``periods.get_comparison_days``.
    """

    name: str
    table: str
    term: str
    overrides: ModelColumn | None = None

    def over_rows(self, condition: Column | None = None) -> Column:
        """Sum ``term`` over all rows, or only over those matching ``condition``."""
        if condition is None:
            return expr(f"sum({self.term}) AS {self.name}")
        return F.sum(when(condition, expr(self.term))).alias(self.name)

    def rolled_up(self) -> Column:
        """Roll up partial sums computed at a finer grain."""
        return expr(f"sum({self.name}) AS {self.name}")


@dataclass(frozen=True)
class Measure:
    """A named formula over sum aggregates. ``shown`` is its display-formatted variant."""

    name: str
    tallies: tuple[SumAggregate, ...]
    formula: Callable[..., Column]
    shown: Self | None = None

    @property
    def column(self) -> str:
        """The measure's output column name."""
        return self.name.lower()

    def over_rows(self) -> Column:
        """Aggregate the measure directly from each group's rows."""
        sums = (expr(f"sum({agg.term})") for agg in self.tallies)
        return self.formula(*sums).alias(self.column)

    def rolled_up(self) -> Column:
        """Aggregate the measure from partial sums computed at a finer grain."""
        return self.formula(*(F.sum(agg.name) for agg in self.tallies)).alias(
            self.column
        )

    def from_tallies(self) -> Column:
        """Compute the measure from already aggregated columns."""
        return self.formula(*(expr(agg.name) for agg in self.tallies)).alias(
            self.column
        )

    def named(self, name: str) -> Self:
        """Return a copy of the measure with a new name."""
        return replace(self, name=name, shown=self.shown and self.shown.named(name))


def get_required_aggregates(measures: Iterable[Measure]) -> list[SumAggregate]:
    """Return the distinct aggregates that the measures depend on."""
    return list(dict.fromkeys(agg for measure in measures for agg in measure.tallies))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null when the denominator is null or 0."""
    return try_divide(numerator.cast("double"), denominator)


def count_measure(
    name: str, table: str, where: str = "true", overrides: str | None = None
) -> Measure:
    """Build a measure that counts the fact rows matching a SQL predicate."""
    term = f"IF({where}, {_ROW_WEIGHT_BY_TABLE[table]}, NULL)"
    agg = SumAggregate(
        f"tally_{name.lower()}", table, term, overrides and COLUMNS[overrides]
    )
    return Measure(name, (agg,), lambda count: count)


def total_of(name: str, column_id: str, display: NumberFormat | None) -> Measure:
    """Build a measure that sums an amount column."""
    aggs = (_build_sum_aggregate(COLUMNS[column_id]),)
    formatted = display and Measure(name, aggs, display)
    return Measure(name, aggs, _as_amount, formatted)


def mean_of(name: str, column_id: str, display: NumberFormat | None) -> Measure:
    """Build a measure that averages a column's non-null values."""
    column = COLUMNS[column_id]
    (count,) = count_measure(
        f"known_{column.name}", column.table, f"{column.name} IS NOT NULL"
    ).tallies
    formatted = display and Measure(
        name, (_build_sum_aggregate(column, exact=True), count), display
    )
    return Measure(name, (_build_sum_aggregate(column), count), ratio, formatted)


def _build_sum_aggregate(column: ModelColumn, exact: bool = False) -> SumAggregate:
    name, term = f"tally_{column.name}", column.name
    if exact and column.data_type == "double":
        name = f"{name}_exact"
        term = f"TRY_CAST({term} AS decimal(22,18))"
    if column.table == INVOICES:
        term = f"IF(copies = 1, {term}, {term} * CAST(copies AS decimal(15,0)))"
    return SumAggregate(name, column.table, term)


def _as_amount(total: Column) -> Column:
    return total.cast(MONEY_SUM)


def _issue_rate(issues: Column, invoices: Column) -> Column:
    """Compute the issue rate: null if invoices exist but none has issues, 0 if none exist."""
    return when(isnull(invoices), 0.0).otherwise(ratio(issues, invoices))


def _format_issue_rate(issues: Column, invoices: Column) -> Column:
    numerator = when(isnull(invoices), 0).otherwise(issues)
    return PERCENT(numerator.cast("decimal(20,0)"), coalesce(invoices, lit(1)))


def _change_ratio(current: Column, previous: Column) -> Column:
    """Compute the relative change: null without previous spend, -1 with only previous spend."""
    return ratio(coalesce(current, lit(0)) - previous, previous)


def _format_change_ratio(current: Column, previous: Column) -> Column:
    return PERCENT(_change_ratio(current, previous).try_cast(EXACT_RATIO))


def _derived_measure(
    name: str,
    base_measures: list[Measure],
    formula: Callable[..., Column],
    formatter: Callable[..., Column],
) -> Measure:
    aggs = tuple(get_required_aggregates(base_measures))
    return Measure(name, aggs, formula, Measure(name, aggs, formatter))


def _period_spend_measure(name: str, day_predicate: str) -> Measure:
    aggs = (
        SumAggregate(
            f"tally_{name.lower()}", DATE, f"IF({day_predicate}, day_spend, NULL)"
        ),
    )
    return Measure(name, aggs, _as_amount, Measure(name, aggs, DOLLARS))


TOTAL_SPEND = total_of("Total_Spend", "Invoices.total_amount", DOLLARS)
INVOICE_COUNT = count_measure("Invoice_Count", INVOICES)
AVG_INVOICE_AMOUNT = mean_of("Avg_Invoice_Amount", "Invoices.total_amount", DOLLARS)
INVOICES_WITH_ISSUES = count_measure(
    "Invoices_with_Issues",
    INVOICES,
    where=f"data_quality_status = '{statuses.HAS_ISSUES}'",
    overrides="Invoices.data_quality_status",
)
ISSUE_RATE = _derived_measure(
    "Issue_Rate", [INVOICES_WITH_ISSUES, INVOICE_COUNT], _issue_rate, _format_issue_rate
)
AVG_EXTRACTION_CONFIDENCE = mean_of(
    "Avg_Extraction_Confidence", "Invoices.extraction_confidence", PERCENT
)
FAILED_EXTRACTIONS = count_measure(
    "Failed_Extractions",
    INVOICES,
    where=f"extraction_status = '{statuses.FAILED}'",
    overrides="Invoices.extraction_status",
)
TOTAL_TAX = total_of("Total_Tax", "Invoices.tax_amount", DOLLARS)
CURRENT_SPEND = _period_spend_measure("Current_Spend", "is_current")
PREVIOUS_SPEND = _period_spend_measure("Previous_Spend", "NOT is_current")
SPEND_MOM_CHANGE = _derived_measure(
    "Spend_MoM_Change",
    [CURRENT_SPEND, PREVIOUS_SPEND],
    _change_ratio,
    _format_change_ratio,
)
TOTAL_LINE_ITEM_SPEND = total_of(
    "Total_Line_Item_Spend", "Line_Items.line_total", DOLLARS
)
LINE_ITEM_COUNT = count_measure("Line_Item_Count", LINE_ITEMS)

MEASURES = {
    measure.name: measure
    for measure in (
        TOTAL_SPEND,
        INVOICE_COUNT,
        AVG_INVOICE_AMOUNT,
        INVOICES_WITH_ISSUES,
        ISSUE_RATE,
        AVG_EXTRACTION_CONFIDENCE,
        FAILED_EXTRACTIONS,
        TOTAL_TAX,
        SPEND_MOM_CHANGE,
        TOTAL_LINE_ITEM_SPEND,
        LINE_ITEM_COUNT,
    )
}

_SUMMARY_FACTORIES = {SUM: total_of, AVERAGE: mean_of}

# A numeric column requested as a measure uses its default aggregation.
DEFAULT_SUMMARIES = {
    column.id: _SUMMARY_FACTORIES[column.summarize_by](
        column.name, column.id, column.display
    )
    for column in COLUMNS.values()
    if column.summarize_by
}


def find_measure(measure: Measure | str) -> Measure:
    """Look up a measure by exact name, or a column's default aggregation by column ID."""
    if isinstance(measure, Measure):
        return measure
    registry = MEASURES | DEFAULT_SUMMARIES
    if measure not in registry:
        raise UnknownNameError(
            f"Unknown measure {measure!r}. Choose from: {', '.join(registry)}"
        )
    return registry[measure]
