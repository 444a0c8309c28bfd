"""Connected components of a link table, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoscope.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Rows (a, b) -> (id, component): each linked id with the smallest id it can reach.

    Alternates two steps until every link points straight at the smallest id: every id hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each step is a grouped minimum and a
    join, so an id with very many links is spread over tasks.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links)
    while not _settled(links):
        both = _pairs(links, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(_pairs(large.join(least, "a"), ("a", "m"), ("b", "m")).where("a <> b").distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _pairs(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Several (a, b) rows from the columns of each row, in one pass over them."""
    made = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])
    return rows.select(F.inline(made))


def _settled(links: DataFrame) -> bool:
    """Whether each id with a smaller neighbour has just one, which itself has none."""
    ends = links.select(F.inline(F.expr("array(struct(a as id, 1 as up, 0 as down), struct(b as id, 0 as up, 1 as down))")))
    ids = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ids.where("up > 1 or (up = 1 and down = 1)").isEmpty()
