"""Connected components of a graph given as a table of links.

Links are rewritten until every node points straight at the smallest node of
its component.  Each round links the larger neighbours of a node to its
smallest neighbour, then the smaller ones, so long chains shorten by half or
more per round.  No component is ever gathered in one task: the links of a
node are spread over up to ``PARTS`` of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.session import stage

#: Parts into which the rows of one group are spread.
PARTS = 256


def with_group_values(rows: DataFrame, group: str, spread_by: str,
                      **values: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """Add to every row values of its whole group, also where a group is huge.

    Each value is a function and its column, such as ``low=(F.min, F.col("x"))``;
    the function must combine its own results (``F.min``, ``F.max``, ``F.sum``).
    A group is summed up in parts, chosen by a hash of ``spread_by``; only one
    row per part meets in one place, and each part gets the result back.  Rows
    without a group are dropped.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).alias("__part")
    parts = rows.groupBy(group, part).agg(*[of(column).alias(name) for name, (of, column) in values.items()])
    whole = Window.partitionBy(group)
    totals = parts.select(group, "__part", *[of(F.col(name)).over(whole).alias(name) for name, (of, _) in values.items()])
    return rows.select("*", part).join(totals, [group, "__part"]).drop("__part")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every
    node of a link except the smallest ones themselves.

    Links with a NULL end, links of a node to itself and repeated links add
    nothing.  Nodes may be of any type that sorts.
    """
    a, b = F.col(left), F.col(right)
    current = stage(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                    .distinct(), "links")
    seen = _fingerprint(current)
    while True:
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        up = with_group_values(both, "node", "root", low=(F.min, F.col("root"))).filter(F.col("root") > F.col("node")).select(
            F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct()
        up = stage(up, "links")
        down = with_group_values(up, "node", "root", low=(F.min, F.col("root"))).select(
            F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root"))))
            .alias("link")).select("link.*").filter(F.col("node") != F.col("root")).distinct()
        current = stage(down, "links")
        now = _fingerprint(current)
        if now == seen:
            return current
        seen = now
