"""Groups of titles that the same raters like, by merging groups for modularity.

Every title starts as its own group. In each round every group looks for the neighbour
whose merger would raise modularity most, and pairs that choose each other merge. Others
that chose the pair's first group join it too, if that pays whoever else joins; so a group with
very many neighbours needs few rounds. All weights are whole numbers, so no sum depends on the order of the rows.
A round's links are written and read again: a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.plans.learning import stored

#: A link of weight 1 as a whole number.
UNIT = 1 << 30


def title_links(similar: DataFrame) -> DataFrame:
    """``a, b, weight`` (a < b) for titles of which either is listed as similar to the other."""
    pair = [f("title", "similar_title") for f in (F.least, F.greatest)]
    return similar.groupBy(pair[0].alias("a"), pair[1].alias("b")).agg(F.max("similarity").alias("weight"))


def _both_ways(links: DataFrame) -> DataFrame:
    ways = [F.struct(F.col(x).alias("one"), F.col(y).alias("other")) for x, y in ("ab", "ba")]
    return links.select(F.explode(F.array(*ways)).alias("way"), "weight").select("way.*", "weight")


def communities(links: DataFrame) -> DataFrame:
    """``node, community`` for every linked node; a community is named by its smallest node.

    ``links`` holds ``a, b, weight`` once for each linked pair, with a < b and a positive weight.
    """
    links = stored(links.select("a", "b", F.greatest(F.round(F.col("weight") * UNIT), F.lit(1)).cast("long").alias("weight")), "title-links")
    whole = links.agg(F.sum("weight")).first()[0] or 1
    degrees = stored(_both_ways(links).groupBy(F.col("one").alias("group")).agg(F.sum("weight").alias("degree")), "group-degrees")
    members = degrees.select(F.col("group").alias("node"), F.col("group").alias("community"))
    while True:
        sides = [degrees.select(F.col("group").alias(c), F.col("degree").alias(f"degree_{c}")) for c in ("one", "other")]
        gain = F.col("weight") - F.col("degree_one").cast("double") * F.col("degree_other") / (2.0 * whole)
        # Both ends see the same gain and the same tie-break, so the best pair of all always merges.
        choice = F.struct(gain.alias("gain"), F.hash(F.least("one", "other"), F.greatest("one", "other")), F.least("one", "other"), F.greatest("one", "other"))
        choices = stored(
            _both_ways(links).join(sides[0], "one").join(sides[1], "other").where(gain > 0)
            .groupBy("one").agg(F.max_by(F.struct("other", "weight", "degree_one", "degree_other"), choice).alias("best")).select("one", "best.*"),
            "group-choices",
        )
        pairs = choices.groupBy(F.least("one", "other").alias("into"), F.greatest("one", "other").alias("partner")).agg(F.count("*").alias("n"))
        wishes = choices.withColumnRenamed("other", "into").join(pairs.where("n = 2").drop("n"), "into")
        # Even next to all others that wish to join the same group, a newcomer must raise modularity.
        joining = wishes.groupBy("into").agg(F.sum("degree_one").alias("joining"))
        still = F.col("weight") > F.col("degree_one").cast("double") * (F.col("degree_other") + F.col("joining")) / (2.0 * whole)
        merged = stored(wishes.join(joining, "into").where((F.col("one") == F.col("partner")) | still).select(F.col("one").alias("group"), "into"), "merged-groups")
        if merged.isEmpty():
            names = members.groupBy("community").agg(F.min("node").alias("name"))
            return members.join(names, "community").select("node", F.col("name").alias("community"))

        def renamed(rows: DataFrame, column: str) -> DataFrame:
            return rows.join(merged.withColumnRenamed("group", column), column, "left").withColumn(column, F.coalesce("into", column)).drop("into")

        members = stored(renamed(members, "community"), "group-members")
        degrees = stored(renamed(degrees, "group").groupBy("group").agg(F.sum("degree").alias("degree")), "group-degrees")
        between = renamed(renamed(links, "a"), "b").where("a <> b")
        links = stored(between.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("weight").alias("weight")), "title-links")


def title_communities(similar: DataFrame) -> DataFrame:
    """``title, community`` for every title in ``similar`` (title, similar_title, similarity)."""
    return communities(title_links(similar)).select(F.col("node").alias("title"), "community")
