"""Batch evaluation of saved requests, each specifying a measure and its own filters.

Requests stay in a DataFrame, and each fact table is read once regardless of the number of requests.
Each invoice is first reduced to a *profile*: its filterable values, with values that no request
references set to null. Only distinct profiles are matched against the requests, and their number is
bounded by the requests and the calendar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, expr, sort_array, when

from billfold.model import periods
from billfold.model.columns import COLUMNS, DATE, INVOICES, LINE_ITEMS, ModelColumn
from billfold.model.measures import (
    MEASURES,
    SPEND_MOM_CHANGE,
    TOTAL_SPEND,
    get_required_aggregates,
)
from billfold.operators.joins import null_safe_join, lookup_join, union_all
from billfold.plans.gold import build_date_dimension
from billfold.plans.star import StarSchema
from billfold.sources.scratch import materialise

# The columns that a request may filter on, most selective first.
FILTER_COLUMNS = [
    COLUMNS[column_id]
    for column_id in (
        "Vendors.vendor_address",
        "Vendors.vendor_name",
        "Customers.customer_name",
        "Line_Items.description",
        "Date.month_label",
        "Date.quarter_label",
        "Date.year",
        "Invoices.currency",
        "Invoices.extraction_status",
        "Invoices.data_quality_status",
    )
]
_INVOICE_FILTER_COLUMNS = [
    column for column in FILTER_COLUMNS if column.table != LINE_ITEMS
]
_PARTY_FILTER_COLUMNS = [
    column for column in _INVOICE_FILTER_COLUMNS if column.table not in (DATE, INVOICES)
]
_DATE_FILTER_COLUMNS = [column for column in FILTER_COLUMNS if column.table == DATE]
_LINE_FILTER_COLUMNS = [
    column for column in FILTER_COLUMNS if column.table == LINE_ITEMS
]
_PROFILE_COLUMNS = [column.name for column in _INVOICE_FILTER_COLUMNS]

_AGGREGATES = get_required_aggregates(MEASURES.values())
_INVOICE_AGGREGATES = [agg for agg in _AGGREGATES if agg.table == INVOICES]
_LINE_AGGREGATES = [agg for agg in _AGGREGATES if agg.table == LINE_ITEMS]
_LINE_MEASURES = [
    name for name, measure in MEASURES.items() if measure.tallies[0] in _LINE_AGGREGATES
]


def evaluate_requests(star: StarSchema, requests: DataFrame) -> DataFrame:
    """Return the ``status`` and ``measure_value`` of every request.

    A request with an unknown measure or column is rejected without affecting the others.
    Values are compared as exact strings. Multiple values for one column are combined with OR, and
    filters on different columns with AND.
    """
    parsed = materialise(_parse_requests(requests))
    valid_requests = parsed.filter("is_valid")
    invoices = materialise(_build_invoice_profiles(star, valid_requests))
    is_line_measure = col("measure_name").isin(_LINE_MEASURES)
    aggregates = union_all(
        [
            _compute_invoice_aggregates(
                invoices, valid_requests.filter(~is_line_measure)
            ),
            _compute_line_aggregates(
                star.lines, invoices, valid_requests.filter(is_line_measure)
            ),
        ]
    )
    measure_values = [
        when(expr(f"measure_name = '{name}'"), measure.from_tallies().cast("double"))
        for name, measure in MEASURES.items()
    ]
    return parsed.join(aggregates, "request_id", "left").select(
        "request_id",
        expr("IF(is_valid, 'answered', 'rejected') AS status"),
        when(col("is_valid"), coalesce(*measure_values)).alias("measure_value"),
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Derive ``is_valid`` and a ``wanted_*`` value array per filter column (null if unfiltered)."""

    def build_filter_values_sql(column: ModelColumn) -> str:
        entries = f"filter(filters, entry -> entry.column_name = '{column.id}')"
        values = f"array_distinct(array_compact({entries}.match_value))"
        return f"IF(size({entries}) > 0, {values}, NULL) AS wanted_{column.name}"

    known_columns = tuple(column.id for column in FILTER_COLUMNS)
    is_valid = f"""
        (measure_name IN {tuple(MEASURES)}) IS TRUE
        AND forall(filters, entry -> (entry.column_name IN {known_columns}) IS TRUE) IS NOT FALSE
    """
    return requests.selectExpr(
        "request_id",
        "measure_name",
        f"{is_valid} AS is_valid",
        *map(build_filter_values_sql, FILTER_COLUMNS),
    )


def _build_invoice_profiles(star: StarSchema, requests: DataFrame) -> DataFrame:
    """Return each invoice's number, date, profile columns, profile hash and aggregate inputs."""
    hash_inputs = (f"{name}, isnull({name})" for name in _PROFILE_COLUMNS)
    return _nullify_unrequested_values(
        star.invoices(*_PROFILE_COLUMNS), requests, _PARTY_FILTER_COLUMNS
    ).selectExpr(
        "invoice_number",
        "date_key",
        *_PROFILE_COLUMNS,
        f"xxhash64({', '.join(hash_inputs)}) AS profile",
        *(f"{agg.term} AS {agg.name}" for agg in _INVOICE_AGGREGATES),
    )


def _compute_invoice_aggregates(invoices: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute aggregates per request from invoices pre-aggregated by profile and day."""
    rollup_exprs = (agg.rolled_up() for agg in _INVOICE_AGGREGATES)
    daily_totals = invoices.groupBy("date_key", *_PROFILE_COLUMNS).agg(*rollup_exprs)
    calendar = build_date_dimension(invoices.selectExpr("date_key AS invoice_date"))

    # For the month-over-month measure, date filters select the period and don't restrict invoices.
    is_mom_measure = f"measure_name = '{SPEND_MOM_CHANGE.name}'"
    period_days = _join_matching_requests(
        calendar, requests.filter(is_mom_measure), _DATE_FILTER_COLUMNS
    )
    effective_requests = requests.withColumns(
        {
            f"wanted_{column.name}": expr(
                f"IF({is_mom_measure}, NULL, wanted_{column.name})"
            )
            for column in _DATE_FILTER_COLUMNS
        }
    )

    overridden = [agg.overrides for agg in _INVOICE_AGGREGATES if agg.overrides]
    matched = _join_matching_requests(
        daily_totals,
        effective_requests,
        [c for c in _INVOICE_FILTER_COLUMNS if c not in overridden],
    )
    agg_inputs = matched.withColumns(
        {
            agg.name: when(
                _matches_filters([c for c in overridden if c != agg.overrides]),
                expr(agg.name),
            )
            for agg in _INVOICE_AGGREGATES
        }
    ).withColumn("day_spend", TOTAL_SPEND.from_tallies())

    comparison_days = periods.get_comparison_days(period_days, ["request_id"])
    return (
        null_safe_join(agg_inputs, comparison_days, ["request_id", "date_key"])
        .groupBy("request_id")
        .agg(
            *(agg.rolled_up() for agg in _INVOICE_AGGREGATES),
            *(agg.over_rows() for agg in SPEND_MOM_CHANGE.tallies),
        )
    )


def _compute_line_aggregates(
    lines: DataFrame, invoices: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute line item aggregates per request.

    A line passes invoice filters if any invoice with the same number matches them. A line without
    an invoice has a null profile, which matches no invoice filter.
    """
    line_columns = [column.name for column in _LINE_FILTER_COLUMNS]
    rollup_exprs = [agg.rolled_up() for agg in _LINE_AGGREGATES]
    profiles_by_invoice = (
        invoices.dropna(subset="invoice_number")
        .groupBy("invoice_number")
        .agg(sort_array(collect_set("profile")).alias("profiles"))
    )
    line_groups = (
        _nullify_unrequested_values(lines, requests, _LINE_FILTER_COLUMNS)
        .groupBy("invoice_number", *line_columns)
        .agg(*(agg.over_rows() for agg in _LINE_AGGREGATES))
        .join(profiles_by_invoice, "invoice_number", "left")
        .groupBy("profiles", *line_columns)
        .agg(*rollup_exprs)
        .selectExpr("*", "xxhash64(profiles) AS line_group")
        .selectExpr("*", "explode_outer(profiles) AS profile")
    )
    null_profile = invoices.sparkSession.range(1).selectExpr("bigint(NULL) AS profile")
    profiles = union_all(
        [invoices.select("profile", *_PROFILE_COLUMNS).distinct(), null_profile]
    )
    matched_profiles = _join_matching_requests(
        profiles, requests, _INVOICE_FILTER_COLUMNS
    )
    return (
        null_safe_join(line_groups, matched_profiles, ["profile"], "inner")
        .filter(_matches_filters(_LINE_FILTER_COLUMNS))
        .select(
            "request_id",
            "line_group",
            *line_columns,
            *(agg.name for agg in _LINE_AGGREGATES),
        )
        .distinct()
        .groupBy("request_id")
        .agg(*rollup_exprs)
    )


def _join_matching_requests(
    rows: DataFrame, requests: DataFrame, columns: Sequence[ModelColumn]
) -> DataFrame:
    """Join each row to the requests whose filters on ``columns`` it matches.

    Each request is indexed by the values of its first filtered column, or by a catch-all key if it
    has none. Each row probes the index once per column, and the remaining filters are applied after
    the join.
    """

    def build_join_key(position: int, value: str) -> str:
        return f"struct({position} AS anchor_column, string({value}) AS anchor_value)"

    catch_all_key = build_join_key(len(columns), "''")
    index_keys = [
        f"transform(wanted_{column.name}, value -> {build_join_key(position, 'value')})"
        for position, column in enumerate(columns)
    ]
    probe_keys = [
        build_join_key(position, column.name) for position, column in enumerate(columns)
    ]
    request_index = requests.selectExpr(
        "*", f"inline(coalesce({', '.join(index_keys)}, array({catch_all_key})))"
    )
    probe_rows = rows.selectExpr(
        "*", f"inline(array({', '.join(probe_keys)}, {catch_all_key}))"
    )
    join_keys = ["anchor_column", "anchor_value"]
    return (
        probe_rows.join(request_index, join_keys)
        .filter(_matches_filters(columns))
        .drop(*join_keys)
    )


def _matches_filters(columns: Sequence[ModelColumn]) -> Column:
    conditions = (
        f"(wanted_{name} IS NULL OR array_contains(wanted_{name}, string({name})))"
        for name in (column.name for column in columns)
    )
    return expr(" AND ".join(conditions))


def _nullify_unrequested_values(
    rows: DataFrame, requests: DataFrame, columns: Sequence[ModelColumn]
) -> DataFrame:
    """Set unrequested values to null; they match no filter, so they can be grouped together."""
    for column in columns:
        requested_values = requests.selectExpr(
            f"explode(wanted_{column.name}) AS requested"
        ).distinct()
        rows = (
            lookup_join(
                rows,
                requested_values.withColumn(column.name, expr("requested")),
                column.name,
            )
            .drop(column.name)
            .withColumnRenamed("requested", column.name)
        )
    return rows
