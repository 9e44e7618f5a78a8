"""Data-driven alternatives to the fixed longitude areas: equal-count bands and k-means clusters.

Both work on the distinct purchase locations with a row count each: shops sit
at fixed positions, so many purchases share a point and the distinct points
are far fewer than rows, while every row still counts with its weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import running_sum
from shelfwise.plans.lineage import cut_lineage


def _valid_lon():
    lon = F.col("location.lon")
    return lon.isNotNull() & ~F.isnan(lon) & (lon >= -180.0) & (lon <= 180.0)


def balanced_longitude_bands(p: DataFrame, bands: int = 5) -> DataFrame:
    """``bands`` longitude bands holding equal numbers of purchases.

    With the valid longitudes sorted as v(1) to v(N), cut(b) = v(ceil(b*N/bands)):
    band 1 holds lon <= cut(1), band b holds cut(b-1) < lon <= cut(b), the last
    band lon > cut(bands-1). Positions come from a range-partitioned running
    count over the distinct longitudes, so no task sorts the whole table.
    """
    counted = (
        p.filter(_valid_lon())
        .groupBy(F.col("location.lon").alias("lon"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    cum = running_sum(counted, [F.asc("lon")], "_c", "_cum")
    total = counted.select(F.sum("_c")).scalar()
    # all cut points in one aggregation: cut(b) is the first lon whose running count reaches ceil(b*N/bands)
    firsts = [
        F.min(
            F.when(F.col("_cum") >= F.call_function("div", total * b + (bands - 1), F.lit(bands)), F.col("lon"))
        ).alias(f"c{b}")
        for b in range(1, bands)
    ]
    cut_struct = cum.agg(F.struct(*firsts).alias("cuts")).scalar()
    cuts = [cut_struct.getField(f"c{b}") for b in range(1, bands)]
    band = F.lit(1)
    for c in cuts:
        band = band + F.when(F.col("lon") > c, 1).otherwise(0)
    per_band = counted.groupBy(band.cast("int").alias("band")).agg(
        F.sum("_c").alias("units"), F.min("lon").alias("lower_lon"), F.max("lon").alias("upper_lon")
    )
    all_bands = p.sparkSession.range(1, bands + 1).select(F.col("id").cast("int").alias("band"))
    # per_band has at most ``bands`` rows, so broadcasting it is bounded
    return (
        all_bands.join(F.broadcast(per_band), "band", "left")
        .select("band", "lower_lon", "upper_lon", F.coalesce("units", F.lit(0)).cast("long").alias("units"))
        .orderBy("band")
    )


def _valid_point():
    lat, lon = F.col("location.lat"), F.col("location.lon")
    return (
        lat.isNotNull() & ~F.isnan(lat) & (lat >= -90.0) & (lat <= 90.0) & _valid_lon()
    )


def _nearest(centers: list[tuple[float, float]]):
    """Index of the nearest center to (lon, lat); ties go to the lower index."""
    best = F.lit(0)
    best_d = (F.col("lon") - centers[0][0]) ** 2 + (F.col("lat") - centers[0][1]) ** 2
    for i, (cx, cy) in enumerate(centers[1:], start=1):
        d = (F.col("lon") - cx) ** 2 + (F.col("lat") - cy) ** 2
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def location_clusters(p: DataFrame, k: int = 5) -> DataFrame:
    """k geographic clusters of purchase locations (Lloyd's k-means on lon/lat degrees).

    The weighted distinct points are checkpointed once; each iteration is one
    aggregation returning k rows, so only k centers ever reach the Spark driver.
    Initial centers are the point nearest the weighted mean, then repeatedly
    the point farthest from the chosen centers; an emptied cluster is
    re-seeded the same way. Iteration stops at a fixed point: every center is
    the mean of the points nearest to it.
    """
    points = (
        p.filter(_valid_point())
        .groupBy(F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    points = cut_lineage(points)

    def farthest(centers):
        d = F.least(*[(F.col("lon") - x) ** 2 + (F.col("lat") - y) ** 2 for x, y in centers]) if len(
            centers
        ) > 1 else (F.col("lon") - centers[0][0]) ** 2 + (F.col("lat") - centers[0][1]) ** 2
        row = points.orderBy(F.desc(d), "lon", "lat").select("lon", "lat").first()
        return (row["lon"], row["lat"])

    mean = points.agg(
        (F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("x"),
        (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("y"),
    ).first()
    if mean is None or mean["x"] is None:
        return p.sparkSession.createDataFrame(
            [], "cluster_id int, center_lon double, center_lat double, members bigint"
        )
    first = points.orderBy(
        (F.col("lon") - mean["x"]) ** 2 + (F.col("lat") - mean["y"]) ** 2, "lon", "lat"
    ).select("lon", "lat").first()
    centers = [(first["lon"], first["lat"])]
    while len(centers) < k:
        centers.append(farthest(centers))

    # Each step lowers the total squared distance, so the finitely many assignments come to an end.
    while True:
        stats = (
            points.groupBy(_nearest(centers).alias("cluster_id"))
            .agg(
                F.sum("w").alias("members"),
                (F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("x"),
                (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("y"),
            )
            .collect()
        )
        by_id = {r["cluster_id"]: (r["x"], r["y"]) for r in stats}
        updated = []
        for i in range(k):
            updated.append(by_id[i] if i in by_id else farthest([c for j, c in enumerate(centers) if j != i]))
        moved = max(
            abs(a - c) + abs(b - d) for (a, b), (c, d) in zip(updated, centers)
        )
        centers = updated
        if moved <= 1e-9 and len(by_id) == k:
            break

    assigned = points.withColumn("cluster_id", _nearest(centers))
    return (
        assigned.groupBy("cluster_id")
        .agg(
            (F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("center_lon"),
            (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("center_lat"),
            F.sum("w").alias("members"),
        )
        .select(F.col("cluster_id").cast("int"), "center_lon", "center_lat", F.col("members").cast("long"))
        .orderBy("cluster_id")
    )
