"""Where physical shops stand, and which of them is nearest to an online buyer.

Positions are points on a unit sphere, where the straight distance grows with
the great-circle distance and neither the poles nor the date line are special.
A cube grid holds, for each cell, the shops in it and in the cells around it: a
buyer needs one look-up to know every shop within one cell width. Those who have
none so near look again in a grid three times as wide.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import money, unit_price
from shelfwise.operators.breakdowns import ONLINE_SHOP_IDS
from shelfwise.plans.lineage import cut_lineage

EARTH_RADIUS_KM = 6371.0

#: Cell widths in earth radii, from about 250 km to the whole sphere.
_WIDTHS = (0.04, 0.12, 0.36, 1.08, 2.1)
#: With up to this many shops (27 times as many grid entries) each task gets the whole grid.
BROADCAST_SHOPS = 20_000


def location_is_valid(location: str = "location") -> Column:
    """True when both degrees are numbers in range; never NULL."""
    lat, lon = F.col(f"{location}.lat"), F.col(f"{location}.lon")
    return F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))


def shop_positions(p: DataFrame) -> DataFrame:
    """Each physical shop's most frequent valid location, ties to the lower latitude, then longitude: shop_id, location."""
    physical = p.where(~F.col("shop_id").isin(*ONLINE_SHOP_IDS) & location_is_valid())
    counts = physical.groupBy("shop_id", "location").count()
    usual = F.min(F.struct((-F.col("count")).alias("order"), "location.lat", "location.lon"))
    return counts.groupBy("shop_id").agg(usual.alias("usual")).select(
        "shop_id", F.struct("usual.lat", "usual.lon").alias("location")
    )


def online_demand_by_nearest_shop(p: DataFrame) -> DataFrame:
    """Online purchases assigned to the nearest physical shop: one row per shop that has a position.

    Columns: shop_id, online_units (0 if none), online_revenue and
    mean_distance_km (NULL if none). Equal distances go to the lower shop_id.
    """
    shops = cut_lineage(shop_positions(p))
    online = p.where(F.col("shop_id").isin(*ONLINE_SHOP_IDS) & location_is_valid())
    buyers = online.select(unit_price().alias("price"), _on_sphere("location").alias("at"))
    demand = _with_nearest(buyers, shops).groupBy(F.col("nearest.shop_id").alias("shop_id")).agg(
        F.count(F.lit(1)).alias("online_units"),
        money(F.sum("price")).alias("online_revenue"),
        F.avg(2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt("nearest.square") / 2, F.lit(1.0)))).alias("mean_distance_km"),
    )
    return shops.select("shop_id").join(demand, "shop_id", "left").withColumn(
        "online_units", F.coalesce("online_units", F.lit(0))
    )


def _with_nearest(buyers: DataFrame, shops: DataFrame) -> DataFrame:
    """``buyers`` (price, at) with ``nearest``: the squared straight distance and the shop."""
    few = shops.count() <= BROADCAST_SHOPS
    found = buyers.withColumn("nearest", F.lit(None).cast("struct<square:double,shop_id:bigint>"))
    for width in _WIDTHS:
        grid = _grid(shops, width)
        # who has a shop already asks for no cell
        cell = F.when(F.col("nearest").isNull(), _cell(F.col("at"), width))
        near = F.array_min(F.transform("shops", lambda s: F.struct(_square(F.col("at"), s["at"]).alias("square"), s["shop_id"])))
        near = F.when(near["square"] <= width * width, near)
        found = found.withColumn("cell", cell).join(F.broadcast(grid) if few else grid, "cell", "left").select(
            "price", "at", F.coalesce("nearest", near).alias("nearest")
        )
    return found


def _grid(shops: DataFrame, width: float) -> DataFrame:
    """For each cell with a shop in it or beside it, those shops: cell, shops."""
    placed = shops.select("shop_id", _on_sphere("location").alias("at")).withColumn("own", _cell(F.col("at"), width))
    around = F.array(*(
        F.struct(*((F.col("own")[axis] + step).alias(axis) for axis, step in zip("xyz", steps)))
        for steps in product((-1, 0, 1), repeat=3)
    ))
    return placed.select(F.explode(around).alias("cell"), F.struct("shop_id", "at").alias("shop")).groupBy("cell").agg(
        F.collect_list("shop").alias("shops")
    )


def _on_sphere(location: str) -> Column:
    lat, lon = F.radians(f"{location}.lat"), F.radians(f"{location}.lon")
    return F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _cell(at: Column, width: float) -> Column:
    return F.struct(*(F.floor(at[axis] / width).alias(axis) for axis in "xyz"))


def _square(a: Column, b: Column) -> Column:
    x, y, z = (a[axis] - b[axis] for axis in "xyz")
    return x * x + y * y + z * z
