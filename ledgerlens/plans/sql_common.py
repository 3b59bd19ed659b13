"""SQL text fragments shared by the equivalent queries (DuckDB dialect)."""

from __future__ import annotations

from ledgerlens.functions.text import WHITE_SPACE_CODES

_WHITE_SPACE = " || ".join(f"chr({c})" for c in WHITE_SPACE_CODES)


def trim_ws(x: str) -> str:
    return f"trim({x}, {_WHITE_SPACE})"


def trim_or_null(x: str) -> str:
    return f"nullif({trim_ws(x)}, '')"


def clean_markdown(x: str) -> str:
    """Trim, then delete backticks, asterisks and underscores."""
    return f"translate({trim_ws(x)}, '`*_', '')"


def parse_order_date(x: str) -> str:
    t = trim_ws(x)
    return (f"CAST(coalesce("
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({t}, '%m/%d/%Y') END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d') END) AS DATE)")


def is_digits(x: str) -> str:
    return f"regexp_full_match({trim_ws(x)}, '[0-9]+')"


_TEXT = ("order_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city",
         "state", "postal_code", "region", "product_id", "category", "sub_category",
         "product_name")

# Clean order lines: data rows only, one per line number, typed and trimmed, valid order date.
_CLEAN_COLUMNS = ("order_id", "order_date", "order_month", "ship_date") + _TEXT[1:] + (
    "sales", "quantity", "discount", "profit")

CLEAN_LINES_CTE = f"""clean_lines AS (
  SELECT * EXCLUDE (copy_no) FROM (
   SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY
     {", ".join(c + " NULLS FIRST" for c in _CLEAN_COLUMNS)}) AS copy_no FROM (
    SELECT TRY_CAST({trim_ws('row_id')} AS BIGINT) AS row_id,
      {trim_or_null('order_id')} AS order_id,
      {parse_order_date('order_date')} AS order_date,
      CAST(date_trunc('month', {parse_order_date('order_date')}) AS DATE) AS order_month,
      {parse_order_date('ship_date')} AS ship_date,
      {", ".join(f"{trim_or_null(c)} AS {c}" for c in _TEXT[1:])},
      TRY_CAST(sales AS DECIMAL(18,4)) AS sales, quantity,
      TRY_CAST(discount AS DECIMAL(4,2)) AS discount,
      TRY_CAST(profit AS DECIMAL(18,4)) AS profit
    FROM order_lines
    WHERE {is_digits('row_id')}
  ) WHERE row_id IS NOT NULL AND order_date IS NOT NULL
  ) WHERE copy_no = 1
)"""


def with_clean_lines(*ctes: str) -> str:
    """A WITH clause holding the clean lines and then ``ctes``."""
    return "WITH " + ",\n".join((CLEAN_LINES_CTE,) + ctes) + "\n"


def money_sum(x: str) -> str:
    return f"CAST(coalesce(sum({x}), 0) AS DECIMAL(28,4))"


def margin(profit: str, revenue: str) -> str:
    return (f"coalesce(CAST({profit} AS DOUBLE) / nullif(CAST({revenue} AS DOUBLE), 0) * 100, 0.0)")
