"""Aggregation steps over a search's matches.

An aggregation is an ordered list of steps, each a ``DataFrame`` transform,
and steps may repeat: load fields, apply an expression, filter, group with
reducers, sort.  :class:`Aggregation` records the steps and runs them on the
matches of a query; a page can be cut at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.operators import search

Step = Callable[[DataFrame], DataFrame]


def load(df: DataFrame, fields: Sequence[str] | None = None, aliases: dict[str, str] | None = None) -> DataFrame:
    """Bring fields into the aggregation; an alias adds a copy under a new
    name, and the original name stays usable.  ``fields=None`` loads all."""
    aliases = aliases or {}
    names = list(df.columns) if fields is None else list(dict.fromkeys([*fields, *aliases]))
    cols = [F.col(c) for c in names]
    cols += [F.col(src).alias(dst) for src, dst in aliases.items()]
    return df.select(*cols)


def apply(df: DataFrame, expr: Column, alias: str) -> DataFrame:
    """Add a computed column."""
    return df.withColumn(alias, expr)


def filter_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Keep rows (or groups, after a grouping step) where ``cond`` holds."""
    return df.where(cond)


def group_by(df: DataFrame, keys: Sequence[str], *reducers: Column) -> DataFrame:
    """Group by zero or more keys; NULL is a group of its own.  With no
    reducers the distinct key combinations are returned."""
    if not reducers:
        return df.select(*keys).distinct()
    if not keys:
        return df.agg(*reducers)
    return df.groupBy(*keys).agg(*reducers)


def sort_by(df: DataFrame, keys: Sequence[tuple[str, bool]], rank: str | None = "rank") -> DataFrame:
    """Sort by several keys, each ``(field, descending)``; NULL sorts lowest.

    With ``rank`` every row gets its 1-based position (computed without a
    single-task window, see :func:`seekframe.operators.search.rank_all`).
    """
    order = [F.col(k).desc_nulls_last() if d else F.col(k).asc_nulls_first() for k, d in keys]
    if rank:
        return search.rank_all(df, order, name=rank)
    return df.orderBy(*order)


@dataclass
class Aggregation:
    """A recorded list of aggregation steps, applied in call order."""

    steps: list[Step] = field(default_factory=list)

    def load(self, fields: Sequence[str] | None = None, aliases: dict[str, str] | None = None) -> "Aggregation":
        self.steps.append(lambda df: load(df, fields, aliases))
        return self

    def apply(self, expr: Column, alias: str) -> "Aggregation":
        self.steps.append(lambda df: apply(df, expr, alias))
        return self

    def filter(self, cond: Column) -> "Aggregation":
        self.steps.append(lambda df: filter_rows(df, cond))
        return self

    def group_by(self, keys: Sequence[str], *reducers: Column) -> "Aggregation":
        self.steps.append(lambda df: group_by(df, keys, *reducers))
        return self

    def step(self, fn: Step) -> "Aggregation":
        """Any other DataFrame transform, e.g. an exact quantile."""
        self.steps.append(fn)
        return self

    def sort_by(self, keys: Sequence[tuple[str, bool]], rank: str | None = "rank") -> "Aggregation":
        self.steps.append(lambda df: sort_by(df, keys, rank))
        return self

    def run(self, matches: DataFrame, page_no: int | None = None, size: int | None = None, order: Sequence[Column] = ()) -> DataFrame:
        out = matches
        for s in self.steps:
            out = s(out)
        if size is not None:
            out = search.page(out, list(order) or [F.col(c) for c in out.columns], page_no, size)
        return out
