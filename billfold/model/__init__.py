"""Semantic model over the star schema: named columns, measures and the queries that use them."""

from billfold.model.context import Between, Excluding, OneOf
from billfold.model.evaluation import measure_query

__all__ = ["Between", "Excluding", "OneOf", "measure_query"]
