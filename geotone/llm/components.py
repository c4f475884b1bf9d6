"""Connected components of a distributed graph of ids.

Alternates two star operations until the links stop changing: every node hands
its larger neighbours to its least neighbour, then every node joins its smaller
neighbours to the least of them. Links only ever shrink towards stars, so rounds
grow with the logarithm of the longest path and no component is gathered in
one place. A node with very many links is combined before the shuffle and
its join is split at run time (adaptive skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 100


def _hand_over(links: DataFrame, from_larger: bool) -> DataFrame:
    """One star operation over links ``a > b``."""
    if from_larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    joined = links.join(least, "a")
    if from_larger:
        handed = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        handed = (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .unionByName(least.select("a", F.col("least").alias("b"))))
    return handed.where("a > b").distinct()


def component_roots(links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, root`` for every linked node but the roots themselves.

    ``links`` has integer columns ``a, b`` in any direction; ``root`` is the
    least node of the component. Links to NULL or to itself are ignored. Each
    round is written by ``checkpoint()``, so a lost executor costs one round.
    """
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    for _ in range(max_rounds):
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or seen[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        links = _hand_over(_hand_over(links, True), False).checkpoint()
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
