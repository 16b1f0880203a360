"""Connected components of a graph held as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import new_run_dir


def stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """The rows, written to the shared folder and read back, so that no lost executor makes them anew."""
    path = f"{new_run_dir(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Per node that has a link, the smallest node it can reach: columns node and component.

    links has long columns a and b, in any direction. Each turn gives every node the smallest label among
    itself and its neighbours, then the label of that label, so long chains shrink quickly. All steps are
    grouped minima and plain joins, whose large partitions Spark splits; only a count reaches the driver.
    """
    both = stored(spark, links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = stored(spark, labels, "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lowest = labels.join(near, "node").select("node", F.least("component", "near").alias("lowest"), F.col("component").alias("before"))
        next_labels = labels.select(F.col("node").alias("lowest"), F.col("component").alias("beyond"))
        moved = stored(spark, lowest.join(next_labels, "lowest").select(
            "node", F.least("lowest", "beyond").alias("component"), "before"), "labels")
        labels = moved.drop("before")
        if not moved.filter("component != before").limit(1).count():
            return labels


def clusters_of_keys(spark: SparkSession, keyed: DataFrame) -> DataFrame:
    """Per node that has a key in common with another, the smallest node it is joined to, directly or through others.

    keyed has long columns node and key; the result has node and component. Each turn, every cluster follows one
    link, to the smallest cluster that one of its keys leads to, and what has met counts as one from then on. So
    no turn has more rows than keyed, however many nodes share a key, and few turns are needed.
    """
    def shared(rows: DataFrame) -> DataFrame:
        ends = rows.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
        return stored(spark, rows.join(ends.drop("last"), "key"), "keys")

    rows = shared(keyed)
    found = rows.select("node", F.col("node").alias("component")).distinct()
    while rows.limit(1).count():
        parents = rows.groupBy("node").agg(F.min("first").alias("parent"))
        while True:
            beyond = parents.select(F.col("node").alias("parent"), F.col("parent").alias("beyond"))
            moved = stored(spark, parents.join(beyond, "parent").select("node", "parent", "beyond"), "parents")
            parents = moved.select("node", F.col("beyond").alias("parent"))
            if not moved.filter("parent != beyond").limit(1).count():
                break
        found = stored(spark, found.join(parents.withColumnRenamed("node", "component"), "component", "left").select(
            "node", F.coalesce("parent", "component").alias("component")), "clusters")
        rows = shared(stored(spark, rows.join(parents, "node").select(F.col("parent").alias("node"), "key").distinct(), "keys"))
    return found
