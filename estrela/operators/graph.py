"""Groups of rows that links join, and the saved steps that such iterative work needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.session import job_dir


class Steps:
    """Intermediate tables of one run in the cluster's shared folder, read back after they are written.

    Writing cuts the lineage: a lost executor costs a reread, not a
    recomputation. A step that is saved again takes the place of its former
    self, whose folder is removed once the new one is complete.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, job_dir(spark, name)
        self.paths: dict[str, str] = {}
        self.written = 0

    def save(self, name: str, df: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.root}/{name}-{self.written}"
        df.write.parquet(path)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Removes a step that nothing reads any more."""
        if name in self.paths:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest node.

    Each round maps every node to the first of itself and its neighbours in a
    pseudo-random order and contracts the edges, so long chains shrink by a
    constant factor a round. Rounds are joins of the shrinking edges; nothing
    is gathered on the driver.
    """
    def ranked(column: str) -> Column:
        return F.struct(F.xxhash64(column).alias("h"), F.col(column).alias("id"))

    steps = Steps(edges.sparkSession, "components")
    edges = steps.save("edges", edges.select("a", "b").where("a <> b").distinct())
    labels = steps.save("labels", edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("label", F.col("node")))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = steps.save("parents", both.groupBy(F.col("a").alias("id")).agg(F.min(ranked("b")).alias("first")).select(
            "id", F.least(ranked("id"), "first")["id"].alias("parent")))
        of_a = parents.select(F.col("id").alias("a"), F.col("parent").alias("pa"))
        of_b = parents.select(F.col("id").alias("b"), F.col("parent").alias("pb"))
        edges = steps.save("edges", edges.join(of_a, "a").join(of_b, "b").where("pa <> pb").select(
            F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
        labels = steps.save("labels", labels.join(parents.withColumnRenamed("id", "label"), "label", "left").select(
            "node", F.coalesce("parent", "label").alias("label")))
    steps.drop("edges")
    steps.drop("parents")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
