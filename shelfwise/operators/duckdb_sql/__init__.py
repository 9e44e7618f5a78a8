"""DuckDB statements that state what each analysis returns.

One ``<analysis>.sql`` file per analysis, written for DuckDB over views named
after the tables. They are independent restatements used to test the Spark
jobs, not a second implementation. A few shared fragments are written once
here and filled in where the files say ``{price6}``, ``{area}`` or ``{day}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Shared fragments, in DuckDB SQL.
FRAGMENTS = {
    # price rounded half-up to 6 decimals, exact; NaN and NULL become NULL
    "price6": "(CASE WHEN isnan(price) THEN NULL "
    "ELSE CAST(price AS DECIMAL(38,6)) END)",
    # longitude band of location.lon
    "area": "(CASE WHEN location.lon IS NULL OR isnan(location.lon) THEN 'Area6' "
    "WHEN location.lon >= -180 AND location.lon < -108 THEN 'Area1' "
    "WHEN location.lon >= -108 AND location.lon < -36 THEN 'Area2' "
    "WHEN location.lon >= -36 AND location.lon < 36 THEN 'Area3' "
    "WHEN location.lon >= 36 AND location.lon < 108 THEN 'Area4' "
    "WHEN location.lon >= 108 AND location.lon <= 180 THEN 'Area5' "
    "ELSE 'Area6' END)",
    # UTC date of purchased_at
    "day": "(DATE '1970-01-01' + CAST(floor(epoch_us(purchased_at) / 86400000000) AS INTEGER))",
    # purchase file lines: one copy per (file_name, line_no), cleaned text t, blank flag
    "purchase_lines": "(SELECT file_name, line_no, any_value(line) AS line, count(*) AS copies, "
    "regexp_replace(regexp_replace(any_value(line), '\\r$', ''), '^\\x{FEFF}', '') AS t "
    "FROM purchase_files GROUP BY file_name, line_no)",
    # stock file data lines with validity and parsed values
    "stock_lines": "(SELECT file_name, line_no, line, "
    "CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date, "
    "regexp_matches(regexp_replace(line, '\\r$', ''), '^\\s*$') AS blank, "
    "(NOT regexp_matches(regexp_replace(line, '\\r$', ''), '^\\s*$') "
    "AND len(string_split(regexp_replace(line, '\\r$', ''), ',')) = 2 "
    "AND regexp_matches(trim(string_split(regexp_replace(line, '\\r$', ''), ',')[1], ' \t'), '^[0-9]+$') "
    "AND regexp_matches(trim(string_split(regexp_replace(line, '\\r$', ''), ',')[2], ' \t'), '^[0-9]+$') "
    "AND TRY_CAST(trim(string_split(regexp_replace(line, '\\r$', ''), ',')[1], ' \t') AS BIGINT) IS NOT NULL "
    "AND TRY_CAST(trim(string_split(regexp_replace(line, '\\r$', ''), ',')[2], ' \t') AS INTEGER) IS NOT NULL) AS valid, "
    "TRY_CAST(trim(string_split(regexp_replace(line, '\\r$', ''), ',')[1], ' \t') AS BIGINT) AS pid, "
    "TRY_CAST(trim(string_split(regexp_replace(line, '\\r$', ''), ',')[2], ' \t') AS INTEGER) AS qty "
    "FROM (SELECT DISTINCT file_name, line_no, line FROM stock_files) WHERE line_no <> 1)",
}


def statement(name: str) -> str:
    """The DuckDB statement for analysis ``name``, fragments filled in.

    ``{rows:other}`` stands for the rows of another analysis's statement.
    """
    text = (_HERE / f"{name}.sql").read_text()
    while "{rows:" in text:
        start = text.index("{rows:")
        end = text.index("}", start)
        text = text[:start] + "(" + statement(text[start + 6 : end]).strip() + ")" + text[end + 1 :]
    for key, value in FRAGMENTS.items():
        text = text.replace("{" + key + "}", value)
    return text


def names() -> list[str]:
    """Every analysis with a DuckDB statement (files starting with '_' are shared parts)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
