"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component`` for every id in ``links``; a component is named by its smallest id.

    Links are rewritten until each id points straight at the smallest one of its component.
    A round first hangs every larger neighbour of an id on the smallest neighbour, then every
    id and its smaller neighbours on the smallest of those.  The rounds grow with the logarithm
    of the longest path.  Minima are combined before the shuffle, so a hub of many links stays
    spread out.  Null ids and links of an id to itself are ignored.
    """
    pair = lambda big, small: F.struct(F.greatest(big, small).alias("big"), F.least(big, small).alias("small"))
    edges = stored(links.where(F.col(a) != F.col(b)).select(pair(F.col(a), F.col(b)).alias("e")).select("e.*").distinct(), "links")
    seen = None
    while True:
        ends = edges.select(F.col("big").alias("id"), F.col("small").alias("other")).union(edges.select("small", "big"))
        least = ends.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("low"))
        large = ends.where("other > id").join(least, "id").select(F.col("other").alias("big"), F.col("low").alias("small"))
        large = large.where("big != small").distinct()
        low = large.groupBy("big").agg(F.min("small").alias("low"))
        small = large.join(low, "big").select(F.col("small").alias("big"), F.col("low").alias("small"))
        edges = stored(small.where("big != small").union(low).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    members = edges.select(F.col("big").alias("id"), F.col("small").alias("component"))
    return members.union(edges.select("small", "small").distinct())
