"""Running values over long ordered groups, which are split into spans.

A window over a whole group sorts it in one task.  Where a group may grow without
bound, its rows are cut into spans of their order: each span is sorted by itself,
and what the earlier spans amount to comes from one summary row for each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier_spans(rows: DataFrame, group: Sequence[str], span: str,
                       **summaries: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """Add, for each summary, its value over all earlier spans of the row's group.

    A summary is an aggregate function that can be applied to its own results
    (such as sum or max) and the column it reads.  It is null in a group's first
    span.  Null is one group, and the first span.
    """
    keys = [*group, span]
    totals = rows.groupBy(*keys).agg(*[function(column).alias(name) for name, (function, column) in summaries.items()])
    earlier = Window.partitionBy(*group).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*[F.col(key).alias(f"_{key}") for key in keys],
                            *[function(F.col(name)).over(earlier).alias(name) for name, (function, _) in summaries.items()])
    same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    return rows.join(carried, same).drop(*[f"_{key}" for key in keys])
