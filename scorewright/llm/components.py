"""Connected components of a graph held as a table of links.

Randomised contraction: in each round every node joins the neighbour (or itself) with
the smallest random rank, and the links between the joined groups remain. The expected
number of nodes at least halves, so the work over all rounds stays in proportion to the
links, whatever the shape of the graph (long chains and hubs included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node its component.

    links: two columns of one type, a pair of nodes each, in any order; repeated pairs,
    pairs in both orders, and links of a node with itself are allowed, and pairs with a
    null are ignored. Returns (node, root), one row for each node that has a link with
    another; ``root`` is some node of the component, the same for all its nodes. Nodes
    without such a link are not listed.
    """
    job = "components"
    a, b = links.columns
    links = stored(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
                   .distinct(), job)
    rounds = []
    while not links.isEmpty():
        def ranked(node: str, turn: int = len(rounds)):
            return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("rank"),
                            F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        joined = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(ranked("b")).alias("near"))
                        .select("node", F.least(ranked("node"), "near")["node"].alias("root")), job)
        rounds.append(joined)
        left = joined.select(F.col("node").alias("a"), F.col("root").alias("u"))
        right = joined.select(F.col("node").alias("b"), F.col("root").alias("v"))
        links = stored(links.join(left, "a").join(right, "b").where("u <> v")
                       .select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"))
                       .distinct(), job)
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds.pop()
    for joined in reversed(rounds):
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = stored(joined.join(later, "root", "left")
                       .select("node", F.coalesce("last", "root").alias("root")), job)
    return found
