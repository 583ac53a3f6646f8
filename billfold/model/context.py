"""Evaluation context for measures: grouping keys and filters."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any, Self

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from billfold.model.columns import DATE, ModelColumn, find_column
from billfold.plans.star import StarSchema


class OneOf:
    """Filter that includes only the listed values. ``None`` represents the blank (null) member."""

    def __init__(self, *values: Any):
        self.values = [value for value in values if value is not None]
        self.keeps_blank = None in values

    def condition(self, column: Column) -> Column:
        """Build the filter predicate for ``column``."""
        is_listed = column.isin(self.values)
        return is_listed | column.isNull() if self.keeps_blank else is_listed


class Excluding:
    """Filter that excludes the listed values. ``None`` represents the blank (null) member."""

    def __init__(self, *values: Any):
        self.values = [value for value in values if value is not None]
        self.keeps_blank = None not in values

    def condition(self, column: Column) -> Column:
        """Build the filter predicate for ``column``."""
        not_listed = ~column.isin(self.values)
        return (
            not_listed | column.isNull()
            if self.keeps_blank
            else not_listed & column.isNotNull()
        )


class Between:
    """Range filter from ``low`` to ``high``, inclusive."""

    keeps_blank = False

    def __init__(self, low: Any, high: Any):
        self.low, self.high = low, high

    def condition(self, column: Column) -> Column:
        """Build the filter predicate for ``column``."""
        return column.between(self.low, self.high)


Filter = OneOf | Excluding | Between


@dataclass(frozen=True)
class QueryContext:
    """Grouping keys and filters, resolved against the model."""

    keys: tuple[ModelColumn, ...]
    filters: Mapping[ModelColumn, Filter]

    @classmethod
    def of(
        cls, group_by: Iterable[str] = (), filters: Mapping[str, Any] | None = None
    ) -> Self:
        """Build a context from column IDs. A scalar or list filter is shorthand for ``OneOf``."""
        resolved = {
            find_column(name): _as_filter(spec)
            for name, spec in (filters or {}).items()
        }
        return cls(tuple(map(find_column, dict.fromkeys(group_by))), resolved)

    def keeping(self, predicate: Callable[[ModelColumn], bool]) -> Self:
        """Return a context with only the keys and filters whose column satisfies ``predicate``."""
        filters = {
            column: spec for column, spec in self.filters.items() if predicate(column)
        }
        return type(self)(tuple(filter(predicate, self.keys)), filters)

    def on_table(self, table: str) -> Self:
        """Return a context with only the keys and filters on ``table``."""
        return self.keeping(lambda column: column.table == table)

    def without_table(self, table: str) -> Self:
        """Return a context without the keys and filters on ``table``."""
        return self.keeping(lambda column: column.table != table)

    def without_columns(self, *columns: ModelColumn | None) -> Self:
        """Return a context without the keys and filters on ``columns``."""
        return self.keeping(lambda column: column not in columns)

    @property
    def attributes(self) -> list[str]:
        """The star schema columns referenced by the keys and filters."""
        return [column.name for column in (*self.keys, *self.filters)]

    @property
    def keeps_blank(self) -> bool:
        """Whether a row that is null in every column passes the filters."""
        return all(spec.keeps_blank for spec in self.filters.values())

    @property
    def key_names(self) -> list[str]:
        """The column aliases of the ``key_values`` expressions."""
        return [key.alias for key in self.keys]

    def key_values(self) -> list[Column]:
        """Return the grouping keys as expressions over the star schema columns."""
        return [key.value(key.alias) for key in self.keys]

    def condition(self) -> Column:
        """Combine all filters into a single predicate with AND."""
        conditions = [
            spec.condition(col(column.name)) for column, spec in self.filters.items()
        ]
        return reduce(and_, conditions) if conditions else lit(True)

    def invoice_condition(self, star: StarSchema) -> Column:
        """Build ``condition`` for invoices, adding a date predicate that can be pushed down."""
        date_context = self.on_table(DATE)
        if date_context.keeps_blank:
            return self.condition()
        return star.spanning(date_context.condition()) & self.condition()


def _as_filter(spec: Any) -> Filter:
    if isinstance(spec, Filter):
        return spec
    return OneOf(*spec) if isinstance(spec, list | tuple | set) else OneOf(spec)
