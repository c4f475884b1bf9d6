"""Countries linked by shared coverage, grouped into connected components.

Two countries are linked when one article URL reports events in both. Rather
than pairing every country of a URL with every other, each URL links its
countries to its least country (a star), which has the same components and
grows linearly. Components are then found by iterative min-label propagation
on the small country graph; each round cuts its lineage with a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 1000


def coverage_links(log: DataFrame) -> DataFrame:
    """Undirected country links ``a, b`` (both directions), one per pair."""
    # A URL's country set is bounded by the country list (the boundary table),
    # so collecting it per URL is bounded whatever the URL's event count.
    per_url = (log.where(F.col("source_url").isNotNull()).groupBy("source_url")
               .agg(F.array_sort(F.collect_set("country_code")).alias("cs"))
               .where(F.size("cs") > 1))
    star = (per_url.select(F.col("cs")[0].alias("a"),
                           F.explode(F.slice("cs", 2, F.size("cs") - 1)).alias("b"))
            .distinct())
    return star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(nodes: DataFrame, links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, label`` where ``label`` is the least node of its component.

    ``nodes`` has a ``node`` column; ``links`` has ``a, b`` in both directions.
    """
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_rounds):
        # One label per node; the nodes here are country codes (a bounded list).
        offered = (links.join(F.broadcast(labels.withColumnRenamed("node", "a")), "a")
                   .groupBy(F.col("b").alias("node")).agg(F.min("label").alias("offer")))
        updated = (labels.join(offered, "node", "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"),
                           (F.col("offer") < F.col("label")).alias("changed"))
                   .checkpoint())
        labels = updated.select("node", "label")
        if updated.where("changed").isEmpty():
            return labels
    raise RuntimeError("connected components did not converge")


def linked_country_groups(log: DataFrame) -> DataFrame:
    """Per country: ``group_id`` (least code of its group) and ``group_size``."""
    nodes = log.select(F.col("country_code").alias("node")).distinct()
    # Written once: every round reads these few links, not the log.
    labels = connected_components(nodes, coverage_links(log).checkpoint())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return (labels.join(F.broadcast(sizes), "label")
            .select(F.col("node").alias("country_code"), F.col("label").alias("group_id"), "group_size"))
