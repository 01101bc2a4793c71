"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``. In each round every node joins
    its smallest neighbour, and links then connect what is left; stars and other
    shallow groups are done after one or two rounds. Each round is written to
    the shared work folder, and nothing but a flag returns to the driver.
    """
    links = staged(links.select("a", "b").where("a != b").distinct(), "links")
    rounds = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
                        .withColumnRenamed("a", "node"), "joined_nodes")
        rounds.append(joined)
        links = staged(
            links.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a != b").distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop().withColumnRenamed("to", "component")
    while rounds:
        later = found.withColumnRenamed("node", "to")
        found = rounds.pop().join(later, "to", "left").select(
            "node", F.coalesce("component", "to").alias("component"))
    return found
