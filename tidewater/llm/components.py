"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import write_and_free
from tidewater.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a long, b long``).

    ``component`` is the smallest node reachable.  Two steps alternate until
    nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows.  The links are written to shared
    storage after each round, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    root, turn, last = new_run_dir(spark, "components"), 0, None
    # ``a`` is the larger end from here on.
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    while True:
        path = f"{root}/{turn}"
        write_and_free(edges.distinct(), path)
        edges = spark.read.schema("a long, b long").parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last, turn = state, turn + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).where("a <> b"))
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
