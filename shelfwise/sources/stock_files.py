"""Raw daily stock CSV files: validation, current levels, history, reconciliation, schema.

Input is a line table (file_name, line_no, line). Line 1 of every file is the
header ``product_id,quantity``. After removing one trailing carriage return, a
data line is valid when it has exactly one comma and both parts, trimmed of
spaces and tabs, are unsigned base-10 digit strings, the product id fitting a
64-bit integer and the quantity a 32-bit integer. Empty lines are skipped;
every other line is rejected and changes nothing.

A later file date wins; within a date the greater file name, then the higher
line number (a correction listed later in the same file). That order is
total, so taking the maximum is the same whether files are applied one by one
or all at once, and re-applying a file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.lines import file_date_of, is_blank, without_trailing_cr

_DIGITS = r"^[0-9]+\z"


def _trim_spaces_tabs(c):
    return F.btrim(c, F.lit(" \t"))


def classify_lines(files: DataFrame) -> DataFrame:
    """Every data line (not line 1) with its validity and parsed values.

    Columns: file_name, line_no, line, file_date, blank, valid, product_id, quantity.
    """
    # copies of a line are identical, so a distinct over the three columns (a hash
    # aggregate) removes them
    lines = files.select("file_name", "line_no", "line").distinct().filter(F.col("line_no") != 1)
    text = without_trailing_cr("line")
    parts = F.split(text, ",", -1)
    pid_text = _trim_spaces_tabs(F.element_at(parts, 1))
    qty_text = _trim_spaces_tabs(F.element_at(parts, 2))
    two_parts = F.size(parts) == 2
    pid = F.when(two_parts & pid_text.rlike(_DIGITS), pid_text.try_cast("bigint"))
    qty = F.when(two_parts & qty_text.rlike(_DIGITS), qty_text.try_cast("int"))
    blank = is_blank(text)
    valid = ~blank & pid.isNotNull() & qty.isNotNull()
    return lines.select(
        "file_name",
        "line_no",
        "line",
        file_date_of("file_name").alias("file_date"),
        blank.alias("blank"),
        valid.alias("valid"),
        F.when(valid, pid).alias("product_id"),
        F.when(valid, qty).alias("quantity"),
    )


def valid_stock_lines(files: DataFrame) -> DataFrame:
    """Valid lines only: file_name, line_no, file_date, product_id, quantity."""
    return classify_lines(files).filter("valid").select(
        "file_name", "line_no", "file_date", "product_id", "quantity"
    )


def _latest(order_cols: list[str]):
    return F.max_by(F.col("quantity"), F.struct(*order_cols))


def current_stock(files: DataFrame) -> DataFrame:
    """One row per validly reported product: its latest quantity and that file's date (as_of)."""
    valid = valid_stock_lines(files)
    return valid.groupBy("product_id").agg(
        _latest(["file_date", "file_name", "line_no"]).alias("quantity"),
        F.max("file_date").alias("as_of"),
    )


def quarantined_stock_lines(files: DataFrame) -> DataFrame:
    """Rejected lines (not header, not blank, not valid) with their original text."""
    c = classify_lines(files)
    return c.filter(~F.col("blank") & ~F.col("valid")).select("file_name", "line_no", "line")


def stock_level_history(files: DataFrame) -> DataFrame:
    """Per product and file date: the reported level, the previous reported level and the change.

    The window runs per product over its report dates, a number bounded by
    the length of the period, not by the data size.
    """
    valid = valid_stock_lines(files)
    daily = valid.groupBy("product_id", "file_date").agg(
        _latest(["file_name", "line_no"]).alias("quantity")
    )
    prev = F.lag("quantity").over(Window.partitionBy("product_id").orderBy("file_date"))
    return daily.select(
        "product_id",
        "file_date",
        "quantity",
        prev.alias("previous_quantity"),
        (F.col("quantity").cast("long") - prev.cast("long")).alias("quantity_change"),
    )


def stock_file_reconciliation(files: DataFrame) -> DataFrame:
    """Per file: data lines, blank, valid and rejected lines, and distinct products reported."""
    c = classify_lines(files)
    per_file = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_lines"),
        F.count(F.when(~F.col("blank") & ~F.col("valid"), 1)).alias("rejected_lines"),
        F.count_distinct("product_id").alias("products"),
    )
    names = files.select("file_name").distinct()
    joined = names.join(per_file, "file_name", "left")
    return joined.select(
        "file_name",
        file_date_of("file_name").alias("file_date"),
        *[F.coalesce(c_, F.lit(0)).cast("long").alias(c_) for c_ in
          ["data_lines", "blank_lines", "valid_lines", "rejected_lines", "products"]],
    )


_INT32 = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def stock_schema_inference(files: DataFrame) -> DataFrame:
    """Column names from the header and the narrowest type holding every non-empty value.

    int if every value is a base-10 integer in 32-bit range, else bigint if in
    64-bit range, else double if every value is a decimal number, else string;
    string for a column without values. Values are tested untrimmed.
    """
    lines = files.select("file_name", "line_no", "line").distinct()
    text = without_trailing_cr("line")
    header = lines.filter(F.col("line_no") == 1).agg(F.min(text).alias("h"))
    columns = header.select(F.posexplode(F.split("h", ",", -1)).alias("pos", "column_name"))
    data = lines.filter((F.col("line_no") != 1) & (text != ""))
    values = data.select(F.posexplode(F.split(text, ",", -1)).alias("pos", "value")).filter(
        F.col("value") != ""
    )
    is_int = F.col("value").rlike(_INT32)
    stats = values.groupBy("pos").agg(
        F.bool_and(is_int & F.col("value").try_cast("int").isNotNull()).alias("int32"),
        F.bool_and(is_int & F.col("value").try_cast("bigint").isNotNull()).alias("int64"),
        F.bool_and(F.col("value").rlike(_DECIMAL)).alias("decimal"),
    )
    joined = columns.join(stats, "pos", "left")
    data_type = (
        F.when(F.col("int32"), "int")
        .when(F.col("int64"), "bigint")
        .when(F.col("decimal"), "double")
        .otherwise("string")
    )
    return joined.select("column_name", (F.col("pos") + 1).cast("int").alias("position"), data_type.alias("data_type"))


def write_stock_level_history(files: DataFrame, path: str) -> None:
    """Write the stock level history as Parquet partitioned by file_date, replacing ``path``."""
    stock_level_history(files).hint("rebalance", "file_date").write.mode("overwrite").partitionBy("file_date").parquet(path)
