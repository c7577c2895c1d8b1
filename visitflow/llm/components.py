"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.frames import settled


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    links has two columns of one type, a link per row, in any direction.
    Each pass points every node's larger neighbours at its smallest one, then
    does the same for the smaller ones, until only stars are left. The links
    never outgrow their first number, and no group of neighbours is gathered
    in one place: only minima are. Nodes without links, and null ones, are
    left out.
    """
    a, b = links.columns
    links = settled(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where("u > v").distinct())
    before = None
    while (now := _summary(links)) != before:
        before = now
        links = settled(_join_smaller(_join_larger(links)))
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(links.select("v", "v").distinct()))


def _summary(links: DataFrame) -> tuple:
    """Number of links and a sum over them that tells two sets apart."""
    part = F.pmod(F.xxhash64("u", "v"), F.lit(1 << 40))
    return tuple(links.agg(F.count("u"), F.sum(part)).first())


def _join_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least"))
    return (both.where("v > u").join(least, F.col("u") == F.col("node"))
            .select(F.col("v").alias("u"), F.least("least", "node").alias("v")).distinct())


def _join_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least"))
    moved = links.join(least, F.col("u") == F.col("node")).where("v > least").select(
        F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least).distinct()
