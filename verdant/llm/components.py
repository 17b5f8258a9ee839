"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.text import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component: smallest node of its component) for every node that has a link.

    `links` has two long columns u and v. Each pass hangs the larger neighbours of a
    node on its smallest neighbour, then its smaller neighbours likewise, until every
    component is a star around its smallest node; the number of passes grows with the
    logarithm of the longest path. Links with a null end and loops are ignored.
    """
    links = written(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = state
        both = links.union(links.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        hung = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        moved = hung.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = written(moved.union(lowest).distinct(), "links")
