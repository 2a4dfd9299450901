"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def materialize(frame: DataFrame) -> DataFrame:
    """``frame`` written to the folder the cluster shares and read again.

    Its lineage is cut there, so the loss of an executor costs no recomputation.
    """
    path = f"{shared_dir(frame.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Smallest member reachable from each end of the links ``(a, b)``.

    Returns ``(member, root)`` for every value that occurs in a link.  Each round
    ties the larger neighbours of a node to its smallest neighbour, then the
    smaller ones, which keeps the number of links and halves the depth; rounds
    end when nothing moves.  Only one number a round reaches the driver.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("l"))
                 .select("l.*").where("a <> b").distinct())
        links = materialize(small)
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("member"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("member"), F.col("b").alias("root"))).distinct())
