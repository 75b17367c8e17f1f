"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.exchange import Steps


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each pass gives a node the smallest name among its neighbours, then follows that
    name one step on, so names travel twice as far every time. The table of names is
    written after each pass, which ends its lineage. Neither step gathers the links
    of a node in one place.
    """
    steps, passes = Steps(links.sparkSession), 0
    both = steps.write("links", links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    names = steps.write("components_0", both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        heard = both.join(names.select(F.col("node").alias("b"), "component"), "b").select(F.col("a").alias("node"), "component")
        nearer = names.union(heard).groupBy("node").agg(F.min("component").alias("component"))
        onward = names.select(F.col("node").alias("component"), F.col("component").alias("next"))
        step = nearer.join(onward, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        step = steps.write(f"components_{passes + 1}", step)
        done = step.join(names.withColumnRenamed("component", "before"), "node").where("component <> before").isEmpty()
        steps.remove(f"components_{passes}")
        if done:
            steps.remove("links")
            return step
        names, passes = step, passes + 1
