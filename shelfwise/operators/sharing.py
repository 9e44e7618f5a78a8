"""A copy of purchases for partners that does not show where single buyers live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.breakdowns import ONLINE_SHOP_IDS

#: Cell sizes in quarters of a degree, finest first; each divides the next, so that cells nest, and 72 degrees, so that none crosses an area's edge.
CELL_QUARTERS = [1, 4, 36]
MIN_PURCHASES = 10


def shareable_purchases(p: DataFrame, least: int = MIN_PURCHASES) -> DataFrame:
    """Purchases whose buyers' locations are coarsened until at least ``least`` different purchases share each.

    Purchases of online shops and of unknown shops hold a buyer's location. It
    becomes the lowest corner of the smallest cell of 0.25, 1 or 9 degrees with
    enough purchases that no smaller cell has served; ``cell_degrees`` tells the
    size. Without such a cell, or without a valid location, both are NULL. Other
    rows keep their location, with ``cell_degrees`` NULL.
    """
    lat, lon = F.col("location.lat"), F.col("location.lon")
    buyer = F.col("shop_id").isNull() | F.col("shop_id").isin(ONLINE_SHOP_IDS)
    placed = F.coalesce(buyer & lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))
    quarter = lambda degrees: F.when(placed, F.floor(degrees * 4).cast("int"))
    different = p.where(placed).distinct().groupBy(quarter(lat).alias("cell_lat"), quarter(lon).alias("cell_lon")).count()
    # the globe has 721 x 1441 of the smallest cells, which bounds the broadcast
    cells = F.broadcast(_with_cell_size(different, least))
    rows = p.select(F.struct("*").alias("row"), buyer.alias("buyer"), quarter(lat).alias("row_lat"), quarter(lon).alias("row_lon"))
    joined = rows.join(cells, F.expr("row_lat = cell_lat AND row_lon = cell_lon"), "left")
    corner = lambda at: F.floor(F.col(at) / F.col("size")) * F.col("size") / 4
    coarse = F.when(F.col("size").isNotNull(), F.struct(corner("cell_lat").alias("lat"), corner("cell_lon").alias("lon")))
    location = F.when(F.col("buyer"), coarse).otherwise(F.col("row.location")).alias("location")
    kept = [location if c == "location" else F.col(f"row.{c}").alias(c) for c in p.columns]
    return joined.select(*kept, (F.col("size") / 4).alias("cell_degrees"))


def write_shareable(p: DataFrame, path: str) -> None:
    """Write the shareable purchases to the new table ``path``, partitioned by file_date."""
    shareable_purchases(p).hint("rebalance", "file_date").write.partitionBy("file_date").parquet(path)


def _with_cell_size(cells: DataFrame, least: int) -> DataFrame:
    """Add ``size``: the quarters of a degree of the cell that serves each smallest cell, NULL if none does."""
    size: Column = F.lit(None).cast("int")
    for quarters in CELL_QUARTERS:
        around = Window.partitionBy(F.floor(F.col("cell_lat") / quarters), F.floor(F.col("cell_lon") / quarters))
        cells = cells.withColumn("size", size)
        left = F.sum(F.when(F.col("size").isNull(), F.col("count"))).over(around)
        size = F.coalesce("size", F.when(left >= least, quarters))
    return cells.select("cell_lat", "cell_lon", size.alias("size"))
