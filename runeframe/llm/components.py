"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import files_for, pin


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round, every node takes the smallest name among its own and its neighbours', then the name
    that this name's node has taken itself, so names travel twice as far with each round. Only
    aggregations and joins on node ids: a node with very many links is combined before the shuffle,
    and no component is gathered anywhere. Each round is checkpointed, which cuts the lineage, in as
    many files as the number of links asks for. ``links`` is read more than once."""
    files = files_for(links.count())
    both = pin(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), files)
    names = pin(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), files)
    while True:
        seen = (both.join(names, both.b == names.node).groupBy("a").agg(F.min("component").alias("near")))
        nearer = names.join(seen, names.node == seen.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("name"))
        step = nearer.alias("x").join(names.alias("y"), F.col("x.name") == F.col("y.node"))
        moved = pin(step.select("x.node", "x.old", F.least("x.name", "y.component").alias("component")), files)
        names = moved.select("node", "component")
        if not moved.filter("component <> old").count():
            return names
