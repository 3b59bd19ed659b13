"""The order-line export: junk removal, date parsing, typing, quarantine and CSV in/out.

The export is a spreadsheet saved as a table. Below the data it may carry other sheets (returns,
people, repeated headers) whose first column is not a line number; some lines are pasted twice;
a few dates are unreadable. ``clean_order_lines`` turns it into one typed row per line number.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config, schemas
from ledgerlens.functions.dates import parse_date
from ledgerlens.functions.text import is_digits, trim_or_null, trim_ws

# Text columns of a clean line; each is trimmed and an empty value becomes null.
TEXT_COLUMNS = (
    "order_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city",
    "state", "postal_code", "region", "product_id", "category", "sub_category", "product_name",
)


def line_number(raw: DataFrame) -> Column:
    """The row ID as a number when the row is a data row, else null."""
    return F.when(is_digits(raw["row_id"]), trim_ws(raw["row_id"]).try_cast("bigint"))


def drop_junk_rows(raw: DataFrame) -> DataFrame:
    """Keep raw rows whose trimmed row ID is a non-empty run of ASCII digits.

    Other sheets pasted below the data (returns, people, repeated headers) fail the test and
    are left out; nothing else is removed, so repeated rows stay repeated.
    """
    return raw.filter(F.coalesce(is_digits(raw["row_id"]), F.lit(False)))


def parse_order_dates(raw: DataFrame) -> DataFrame:
    """One row per data row: the raw date text, the parsed date, its month and validity."""
    rows = drop_junk_rows(raw)
    d = parse_date(F.col("order_date"))
    return rows.select(
        F.col("row_id"),
        F.col("order_date").alias("raw_order_date"),
        d.alias("order_date"),
        F.trunc(d, "month").alias("order_month"),
        d.isNotNull().alias("valid"),
    )


def _typed(rows: DataFrame) -> DataFrame:
    """Data rows with typed, trimmed columns, before de-duplication."""
    order_date = parse_date(F.col("order_date"))
    cols = {c: trim_or_null(F.col(c)) for c in TEXT_COLUMNS}
    return rows.select(
        line_number(rows).alias("row_id"),
        cols["order_id"].alias("order_id"),
        order_date.alias("order_date"),
        F.trunc(order_date, "month").alias("order_month"),
        parse_date(F.col("ship_date")).alias("ship_date"),
        *[cols[c].alias(c) for c in TEXT_COLUMNS[1:]],
        F.col("sales").try_cast(schemas.MONEY).alias("sales"),
        F.col("quantity"),
        F.col("discount").try_cast(schemas.DISCOUNT).alias("discount"),
        F.col("profit").try_cast(schemas.MONEY).alias("profit"),
    ).select(*schemas.CLEAN_ORDER_COLUMNS)


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Clean lines: one typed row per line number whose order date parses.

    A line pasted twice normally repeats identically. When copies of one line number differ,
    the copy that is smallest in column order (nulls first) is kept, so the result never
    depends on file order or partitioning. The choice is a ``min`` of the row as a struct: it
    is combined map-side before the shuffle on the line number, so even a line pasted millions
    of times reaches the shuffle as one row per input task instead of filling one reducer.
    """
    typed = _typed(drop_junk_rows(raw)) \
        .filter(F.col("row_id").isNotNull() & F.col("order_date").isNotNull())
    rest = list(schemas.CLEAN_ORDER_COLUMNS[1:])
    picked = typed.groupBy("row_id").agg(F.min(F.struct(*rest)).alias("line"))
    return picked.select("row_id", *[F.col(f"line.{c}").alias(c) for c in rest])


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Data rows whose order date parses in no known format, with the raw row and a reason."""
    rows = drop_junk_rows(raw)
    bad = rows.filter(parse_date(F.col("order_date")).isNull())
    return bad.dropDuplicates().withColumn("reason", F.lit("unparseable_order_date"))


def order_load_report(raw: DataFrame) -> DataFrame:
    """Account for every raw row: kept, junk, repeats collapsed, quarantined for a bad date.

    One scan and one shuffle: rows are grouped by line number (junk rows share the null key,
    which partial aggregation collapses before the shuffle), then folded into one row.
    """
    per_line = raw.select(
        line_number(raw).alias("line"),
        parse_date(F.col("order_date")).isNotNull().alias("valid"),
    ).groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("valid").alias("valid"))
    numeric = F.col("line").isNotNull()
    return per_line.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(~numeric, F.col("n"))), F.lit(0)).cast("bigint").alias("junk_rows"),
        F.coalesce(F.sum(F.when(numeric, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("repeat_rows"),
        F.count_if(numeric & ~F.col("valid")).cast("bigint").alias("bad_date_rows"),
        F.count_if(numeric & F.col("valid")).cast("bigint").alias("loaded_rows"),
    )


def write_clean_lines(lines: DataFrame, path: str, target_rows_per_file: int = 5_000_000) -> DataFrame:
    """Write clean lines partitioned by ``order_month`` and return the stored table.

    The rebalance hint shuffles by month but lets adaptive execution split a heavy month over
    several tasks and merge light ones, so no task holds a whole peak month, the number of
    files stays near one per task, and no extra sampling pass over the data is needed.
    """
    spark = lines.sparkSession
    laid_out = lines.hint("rebalance", "order_month")
    laid_out.write.mode("errorifexists").option("maxRecordsPerFile", target_rows_per_file) \
        .partitionBy("order_month").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(*schemas.CLEAN_ORDER_COLUMNS)


def read_orders_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a headed order export saved as CSV (UTF-8 or ISO-8859-1) into the raw layout.

    Columns are found by their headers ("Row ID" or "row_id"), in any order; others are ignored, and a missing
    one is an error. The files of a folder must have the same headers.

    Every field is read as text first, then the measures are cast, so a stray word in a number
    column does not fail the read. Doubled quotes inside quoted fields are unescaped. Fields may hold line
    breaks, so one task reads a whole file; large exports should come as several files.
    """
    text = spark.read.options(header=True, escape='"', multiLine=True, encoding=encoding,
                              inferSchema=False, enforceSchema=False).csv(path)
    headers = {re.sub(r"[^a-z0-9]+", "_", c.strip().lower()): c for c in text.columns}
    missing = [name for name in schemas.RAW_ORDER_LINES.names if name not in headers]
    if missing:
        raise ValueError(f"{path} has no columns for {', '.join(missing)}")
    out = []
    for f in schemas.RAW_ORDER_LINES.fields:
        c = F.col(f"`{headers[f.name]}`")
        out.append(c.try_cast(f.dataType).alias(f.name) if f.dataType.typeName() != "string"
                   else c.cast("string").alias(f.name))
    return text.select(*out)


def export_csv(lines: DataFrame, path: str) -> DataFrame:
    """Write lines to a headed UTF-8 CSV folder and return what reading it back gives.

    Dates are written as yyyy-MM-dd and decimals in plain notation; quotes inside fields are
    doubled so names with quotes, commas, tabs and line breaks survive the round trip. An empty
    field reads back as null, which is how clean lines hold empty text. The read-back is
    compared with the written rows (count and sum of row hashes) and a difference fails the job.
    The written rows are summed up while they are written, so ``lines`` is computed only once.
    """
    written = Observation()
    lines.observe(written, *_fingerprint(lines)).write.mode("errorifexists").options(
        header=True, escape='"', quoteAll=False, encoding="UTF-8", dateFormat="yyyy-MM-dd",
        emptyValue="", nullValue="",
    ).csv(path)
    back = lines.sparkSession.read.schema(lines.schema).options(
        header=True, escape='"', multiLine=True, encoding="UTF-8", dateFormat="yyyy-MM-dd",
        nullValue="",
    ).csv(path)
    expected, read = (int(written.get["rows"]), int(written.get["hashes"])), fingerprint(back)
    if expected != read:
        raise ValueError(f"CSV at {path} does not read back as written: {expected} != {read}")
    return back


def _fingerprint(df: DataFrame) -> tuple[Column, Column]:
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).alias("hashes")


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and the sum of row hashes: equal for equal multisets of rows, in any order.

    Two small aggregations instead of comparing the rows themselves through a shuffle.
    """
    row = df.agg(*_fingerprint(df)).first()
    return int(row[0]), int(row[1])


# Session setting naming a stored clean-line table (as written by ``write_clean_lines``). When it
# is set, jobs read that table, pruned by month and column, instead of re-deriving clean lines
# from the raw export on every run.
CLEAN_TABLE_SETTING = "ledgerlens.orders.clean_table"


def load_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines: the stored table named by ``ledgerlens.orders.clean_table`` when the session
    sets it, else derived lazily from the raw export in ``data_dir``."""
    stored = spark.conf.get(CLEAN_TABLE_SETTING, None)
    if stored:
        return spark.read.parquet(stored).select(*schemas.CLEAN_ORDER_COLUMNS)
    return clean_order_lines(config.read_table(spark, data_dir, "order_lines"))
