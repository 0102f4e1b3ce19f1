"""A price index by month from houses that sold more than once.

Only price changes of the same house count, so the index doesn't move when other kinds of
houses sell.  Each pair of consecutive sales says how far the levels of its two months
are apart; the index is the least-squares fit of all levels.

Spark reduces the pairs to one row for each two months.  There are few months, whatever the
number of sales, so the levels are found on the driver.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import month_start


def repeat_sale_months(sales: DataFrame) -> DataFrame:
    """Consecutive sales of the same house by their months: ``earlier``, ``later``, ``pairs`` and the summed log ratio.

    ``sales`` has one row per ``(id, date)``, so a house has no more of them than there are days.
    """
    by_date = Window.partitionBy("id").orderBy("date")
    return (sales.where("price > 0 AND id IS NOT NULL AND date IS NOT NULL")
            .select(F.lag(month_start("date")).over(by_date).alias("earlier"), month_start("date").alias("later"),
                    F.log(F.col("price") / F.lag("price").over(by_date)).alias("ratio"))
            .where("earlier IS NOT NULL").groupBy("earlier", "later")
            .agg(F.count("*").alias("pairs"), F.sum("ratio").alias("ratio")))


def month_levels(edges: list[tuple[dt.date, dt.date, int, float]]) -> dict[dt.date, float | None]:
    """The least-squares level of each month; 0 in the first, and None where no pairs link a month with it."""
    months = sorted({month for edge in edges for month in edge[:2]})
    if not months:
        return {}
    near: dict[dt.date, set[dt.date]] = {month: set() for month in months}
    for earlier, later, *_ in edges:
        near[earlier].add(later)
        near[later].add(earlier)
    linked, waiting = {months[0]}, [months[0]]
    while waiting:
        new = near[waiting.pop()] - linked
        linked |= new
        waiting += new
    place = {month: i for i, month in enumerate(sorted(linked))}
    weights, pull = np.zeros((len(place), len(place))), np.zeros(len(place))
    for earlier, later, pairs, ratio in edges:
        if earlier in place and earlier != later:
            a, b = place[earlier], place[later]
            weights[[a, b], [a, b]] += pairs
            weights[[a, b], [b, a]] -= pairs
            pull[a] -= ratio
            pull[b] += ratio
    levels = np.zeros(len(place))
    if len(place) > 1:
        levels[1:] = np.linalg.solve(weights[1:, 1:], pull[1:])
    return {month: float(levels[place[month]]) if month in place else None for month in months}


def monthly_price_index(sales: DataFrame) -> DataFrame:
    """Per month of a repeat sale: the pairs whose later sale falls in it, and the index, 100 in the first month.

    ``sales`` has one row per sale with ``id``, ``date`` and ``price``; prices of 0 or less don't count.
    The index is null where no chain of pairs links the month with the first.
    """
    edges = [tuple(row) for row in repeat_sale_months(sales).collect()]
    ending: dict[dt.date, int] = {}
    for _, later, pairs, _ in edges:
        ending[later] = ending.get(later, 0) + pairs
    rows = [(month, ending.get(month, 0), None if level is None else 100 * math.exp(level))
            for month, level in month_levels(edges).items()]
    return sales.sparkSession.createDataFrame(rows, "month date, pairs bigint, price_index double")
