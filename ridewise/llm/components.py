"""Connected components of a link table, as Spark joins over narrow rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id that occurs in ``links(a, b)``; the component is its smallest id.

    Each step hooks every id to its smallest neighbour, follows the hook once more, and
    contracts the links to the ids hooked to.  Aggregates combine before the shuffle, so an
    id with a huge number of links costs one row per task.  Every step is written to the
    shared work folder, which also cuts the lineage.  Missing ids and self-links are ignored.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .filter("a < b").distinct(), "links")
    ids = links.select("a").union(links.select("b")).distinct()
    roots = ids.select(F.col("a").alias("id"), F.col("a").alias("component"))
    step = 0
    while not links.isEmpty():
        hooks = (links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
                 .select(F.col("a").alias("id"), F.least("a", "b").alias("to")))
        onward = hooks.select(F.col("id").alias("to"), F.col("to").alias("onward"))
        moves = stored(hooks.join(onward, "to").select("id", F.col("onward").alias("to")), f"moves-{step}")
        links = stored(links.join(moves.toDF("a", "a_to"), "a").join(moves.toDF("b", "b_to"), "b")
                       .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                       .filter("a < b").distinct(), f"links-{step}")
        roots = (roots.join(moves.withColumnRenamed("id", "component"), "component", "left")
                 .select("id", F.coalesce("to", "component").alias("component")))
        step += 1
    return stored(roots, "roots")
