"""The eleven retail analyses, Spark SQL form.

Each function runs one SQL statement over the DataFrames it is given, bound
through ``spark.sql`` placeholders, with parameters bound as named arguments.
They return the same rows and schema as the DataFrame forms in
``shelfwise.operators.retail``; Catalyst produces the same kind of plan for
both. ``register_views`` exposes the inputs by name for ad-hoc SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.functions.geo import AREA_BANDS, OTHER_AREA

# A price rounded half-up to 6 decimals as an exact decimal; NaN and NULL are NULL.
UNIT_PRICE_SQL = (
    "CASE WHEN isnan(price) THEN NULL "
    "ELSE CAST(round(price, 6) AS DECIMAL(38,6)) END"
)


def area_sql(lon: str = "location.lon") -> str:
    """SQL CASE giving the longitude band of ``lon``, as ``shelfwise.functions.area_of``."""
    parts = [f"CASE WHEN {lon} IS NULL OR isnan({lon}) THEN '{OTHER_AREA}'"]
    *half_open, (last, low_last, high_last) = AREA_BANDS
    for label, low, high in half_open:
        parts.append(f"WHEN {lon} >= {low} AND {lon} < {high} THEN '{label}'")
    parts.append(f"WHEN {lon} >= {low_last} AND {lon} <= {high_last} THEN '{last}'")
    parts.append(f"ELSE '{OTHER_AREA}' END")
    return " ".join(parts)


def ratio_sql(num: str, den: str, places: int = 2) -> str:
    """SQL for ``num / den`` rounded half away from zero, exactly, as a double."""
    scale = 10**places
    n = f"(({num}) * {scale})"
    q = f"({n} div ({den}))"
    bump = f"CASE WHEN abs({n} - {q} * ({den})) * 2 >= abs({den}) THEN sign({n}) * sign({den}) ELSE 0 END"
    return f"CASE WHEN ({den}) <> 0 THEN CAST({q} + CAST({bump} AS BIGINT) AS DOUBLE) / {scale} END"


def percent_sql(part: str, whole: str, places: int = 2) -> str:
    """SQL for ``part * 100 / whole`` rounded half-up, exactly."""
    return ratio_sql(f"({part}) * 100", whole, places)


def register_views(purchases: DataFrame, stock: DataFrame | None = None) -> None:
    """Expose the inputs to SQL as temp views ``purchases``, ``stock`` and ``purchases_with_area``.

    ``purchases_with_area`` is every purchase with its longitude area, defined
    by the SQL form of ``with_area``, so ad-hoc queries can group by area.
    Views are session-wide: call this again when the inputs change.
    """
    purchases.createOrReplaceTempView("purchases")
    with_area_sql(purchases).createOrReplaceTempView("purchases_with_area")
    if stock is not None:
        stock.createOrReplaceTempView("stock")


def _sql(p: DataFrame, text: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    return p.sparkSession.sql(text, args=args or {}, purchases=p, **frames)


def top_products_sql(p: DataFrame, n: int = 10) -> DataFrame:
    return _sql(
        p,
        """
        SELECT product_id, count(*) AS total_purchases
        FROM {purchases}
        GROUP BY product_id
        ORDER BY total_purchases DESC, product_id ASC NULLS LAST
        LIMIT :n
        """,
        {"n": n},
    )


def item_type_share_sql(p: DataFrame) -> DataFrame:
    pct = percent_sql("count(*)", "(SELECT count(*) FROM {purchases})")
    return _sql(
        p,
        f"""
        SELECT item_type, {pct} AS purchase_percentage
        FROM {{purchases}}
        GROUP BY item_type
        ORDER BY count(*) DESC, item_type ASC NULLS LAST
        """,
    )


def top_products_per_item_type_sql(p: DataFrame, n: int = 3) -> DataFrame:
    return _sql(
        p,
        """
        WITH ranked AS (
          SELECT product_id, item_type, count(*) AS purchase_count,
                 row_number() OVER (PARTITION BY item_type
                                    ORDER BY count(*) DESC, product_id ASC NULLS LAST) AS rank
          FROM {purchases}
          GROUP BY item_type, product_id
        )
        SELECT product_id, item_type, purchase_count, rank FROM ranked WHERE rank <= :n
        """,
        {"n": n},
    )


_ABOVE_AVERAGE = f"""
    WITH priced AS (
      SELECT product_id, item_type, {UNIT_PRICE_SQL} AS price FROM {{purchases}}
    ),
    stats AS (SELECT sum(price) AS total, count(price) AS n FROM priced)
    SELECT DISTINCT product_id, item_type, CAST(price AS DOUBLE) AS price,
           {ratio_sql("(SELECT total FROM stats)", "(SELECT n FROM stats)")} AS average_price
    FROM priced
    WHERE price * (SELECT n FROM stats) > (SELECT total FROM stats)
"""


def products_above_average_price_sql(p: DataFrame) -> DataFrame:
    return _sql(
        p,
        f"""
        SELECT * FROM ({_ABOVE_AVERAGE})
        ORDER BY price, product_id ASC NULLS LAST, item_type ASC NULLS LAST
        """,
    )


def count_products_above_average_price_sql(p: DataFrame) -> DataFrame:
    return _sql(p, f"SELECT count(*) AS row_count FROM ({_ABOVE_AVERAGE})")


def top_shop_by_units_sql(p: DataFrame, n: int = 1) -> DataFrame:
    return _sql(
        p,
        """
        SELECT shop_id, count(*) AS total_sales
        FROM {purchases}
        GROUP BY shop_id
        ORDER BY total_sales DESC, shop_id ASC NULLS LAST
        LIMIT :n
        """,
        {"n": n},
    )


def top_shop_by_revenue_sql(p: DataFrame, n: int = 1) -> DataFrame:
    return _sql(
        p,
        f"""
        SELECT shop_id, CAST(round(sum({UNIT_PRICE_SQL}), 2) AS DOUBLE) AS revenue
        FROM {{purchases}}
        GROUP BY shop_id
        ORDER BY revenue DESC NULLS LAST, shop_id ASC NULLS LAST
        LIMIT :n
        """,
        {"n": n},
    )


def with_area_sql(p: DataFrame) -> DataFrame:
    return _sql(p, f"SELECT *, {area_sql()} AS area FROM {{purchases}}")


def top_area_for_payment_sql(p: DataFrame, payment_type: str = "paypal", n: int = 1) -> DataFrame:
    name = f"{payment_type}_count"
    return _sql(
        p,
        f"""
        SELECT {area_sql()} AS area, count(*) AS `{name}`
        FROM {{purchases}}
        WHERE payment_type = :payment_type
        GROUP BY 1
        ORDER BY `{name}` DESC, area ASC
        LIMIT :n
        """,
        {"payment_type": payment_type, "n": n},
    )


def top_products_per_area_sql(p: DataFrame, n: int = 3) -> DataFrame:
    return _sql(
        p,
        f"""
        WITH labelled AS (SELECT product_id, {area_sql()} AS area FROM {{purchases}}),
        ranked AS (
          SELECT area, product_id, count(*) AS count,
                 row_number() OVER (PARTITION BY area
                                    ORDER BY count(*) DESC, product_id ASC NULLS LAST) AS rank
          FROM labelled
          GROUP BY area, product_id
        )
        SELECT area, product_id, count, rank FROM ranked WHERE rank <= :n
        ORDER BY area, rank
        """,
        {"n": n},
    )


def lowest_revenue_area_sql(p: DataFrame, n: int = 1) -> DataFrame:
    return _sql(
        p,
        f"""
        SELECT {area_sql()} AS area, CAST(round(sum({UNIT_PRICE_SQL}), 2) AS DOUBLE) AS revenue
        FROM {{purchases}}
        GROUP BY 1
        ORDER BY revenue ASC NULLS LAST, area ASC
        LIMIT :n
        """,
        {"n": n},
    )


def insufficient_stock_sql(p: DataFrame, s: DataFrame) -> DataFrame:
    return _sql(
        p,
        """
        WITH bought AS (
          SELECT product_id, count(*) AS purchases_made
          FROM {purchases}
          WHERE product_id IS NOT NULL
          GROUP BY product_id
        )
        SELECT CAST(s.product_id AS BIGINT) AS product_id,
               CAST(s.quantity AS INT) AS quantity_in_stock,
               b.purchases_made
        FROM {stock} s JOIN bought b ON CAST(s.product_id AS BIGINT) = b.product_id
        WHERE s.quantity < b.purchases_made
        """,
        stock=s,
    )
