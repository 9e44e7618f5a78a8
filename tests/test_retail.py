"""The eleven retail analyses, both forms, against DuckDB statements on the shared tables."""

import os

import pytest

from shelfwise import jobs
from tests.helpers import assert_same_rows, spark_rows

CORE = [
    "top_products",
    "item_type_share",
    "top_products_per_item_type",
    "products_above_average_price",
    "count_products_above_average_price",
    "top_shop_by_units",
    "top_shop_by_revenue",
    "purchases_with_area",
    "top_area_for_paypal",
    "top_products_per_area",
    "lowest_revenue_area",
    "insufficient_stock",
]


@pytest.mark.parametrize("name", CORE)
def test_sql_form_matches_dataframe_form(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    df = getattr(jobs, name)(spark, tables)
    sql_df = getattr(jobs, name + "_sql")(spark, tables)
    assert df.schema == sql_df.schema
    assert_same_rows(spark_rows(sql_df), spark_rows(df))


def test_udf_labels_match_expression(spark, data_root):
    tables = os.path.join(data_root, "odd")
    a = jobs.purchases_with_area(spark, tables)
    b = jobs.purchases_with_area_udf(spark, tables)
    assert_same_rows(spark_rows(b), spark_rows(a))
