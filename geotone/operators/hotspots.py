"""Geographic hotspots: k-means clusters of located event points per country.

Lloyd's algorithm as DataFrame steps. Centres start at points of the
country that lie far apart. Each round
attaches to every point its country's array of k centres (a many-to-one
broadcast join, so points are neither shuffled nor multiplied), picks the
nearest centre with ``array_min``, and moves each centre to the mean of its
points with a map-side aggregate: only k partial sums per country and task
cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_K = 5
MAX_ROUNDS = 500
# Centres have settled when none moves farther; about a hundred metres.
TOLERANCE_DEG = 1e-3


def _assign(points: DataFrame, centres: DataFrame) -> DataFrame:
    # At most k centres per country: bounded by k times the country list.
    per_country = centres.groupBy("country_code").agg(
        F.collect_list(F.struct("cluster", "c_lon", "c_lat")).alias("centres"))
    nearest = F.array_min(F.transform(
        "centres", lambda c: F.struct(
            ((F.col("lon") - c["c_lon"]) ** 2 + (F.col("lat") - c["c_lat"]) ** 2).alias("d2"),
            c["cluster"].alias("cluster"))))
    return (points.join(F.broadcast(per_country), "country_code")
            .withColumn("near", nearest).withColumns({"cluster": F.col("near.cluster"), "d2": F.col("near.d2")})
            .drop("centres", "near"))


def event_hotspots(points: DataFrame, k: int = DEFAULT_K, tolerance: float = TOLERANCE_DEG) -> DataFrame:
    """Cluster centres per country: ``country_code, cluster, centre_lon,
    centre_lat, events, radius_deg`` (root mean square distance to the centre).

    ``points`` has ``country_code, lon, lat``. A country with fewer than ``k``
    different points has a cluster for each.
    """
    # Every round rescans the points: checkpoint them once so rounds read
    # files instead of recomputing the points' lineage.
    points = points.select("country_code", "lon", "lat").checkpoint()
    # Start from points that lie apart: the least one, then k - 1 times the farthest from all so far.
    place = F.struct("lon", "lat")
    centres = points.groupBy("country_code").agg(F.min(place).alias("p")).select(
        "country_code", F.lit(0).alias("cluster"), F.col("p.lon").alias("c_lon"), F.col("p.lat").alias("c_lat")).checkpoint()
    for cluster in range(1, k):
        farthest = (_assign(points, centres).groupBy("country_code").agg(F.max(F.struct("d2", "lon", "lat")).alias("p"))
                    .where("p.d2 > 0"))
        centres = centres.unionByName(farthest.select(
            "country_code", F.lit(cluster).alias("cluster"), F.col("p.lon").alias("c_lon"), F.col("p.lat").alias("c_lat"))).checkpoint()
    for _ in range(MAX_ROUNDS):
        moved = (_assign(points, centres).groupBy("country_code", "cluster")
                 .agg(F.avg("lon").alias("n_lon"), F.avg("lat").alias("n_lat")))
        # A centre that lost its points stays where it was and may win some back.
        both = (centres.join(moved, ["country_code", "cluster"], "left")
                .select("country_code", "cluster", F.coalesce("n_lon", "c_lon").alias("n_lon"),
                        F.coalesce("n_lat", "c_lat").alias("n_lat"), "c_lon", "c_lat").checkpoint())
        shift = both.agg(F.max(F.greatest(F.abs(F.col("n_lon") - F.col("c_lon")), F.abs(F.col("n_lat") - F.col("c_lat"))))).first()[0]
        centres = both.select("country_code", "cluster", F.col("n_lon").alias("c_lon"), F.col("n_lat").alias("c_lat"))
        if shift is None or shift < tolerance:
            break
    else:
        raise RuntimeError(f"hotspot centres still moved by {shift} degrees after {MAX_ROUNDS} rounds")
    final = _assign(points, centres).join(F.broadcast(centres), ["country_code", "cluster"])
    sq = (F.col("lon") - F.col("c_lon")) ** 2 + (F.col("lat") - F.col("c_lat")) ** 2
    return (final.groupBy("country_code", "cluster", "c_lon", "c_lat")
            .agg(F.count(F.lit(1)).alias("events"), F.sqrt(F.avg(sq)).alias("radius_deg"))
            .select("country_code", "cluster", F.col("c_lon").alias("centre_lon"),
                    F.col("c_lat").alias("centre_lat"), "events", "radius_deg"))
