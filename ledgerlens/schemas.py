"""Declared schemas of the raw tables and of the clean tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_ORDER_LINES = _struct(
    ("row_id", _S), ("order_id", _S), ("order_date", _S), ("ship_date", _S), ("ship_mode", _S),
    ("customer_id", _S), ("customer_name", _S), ("segment", _S), ("country", _S), ("city", _S),
    ("state", _S), ("postal_code", _S), ("region", _S), ("product_id", _S), ("category", _S),
    ("sub_category", _S), ("product_name", _S), ("sales", _D), ("quantity", _L),
    ("discount", _D), ("profit", _D),
)

TICKERS = _struct(
    ("ticker", _S), ("company", _S), ("exchange", _S), ("exchange_tz", _S), ("currency", _S),
    ("sector", _S), ("listed_on", _DATE),
)

PRICE_BARS = _struct(
    ("ticker", _S), ("bar_time", _TS), ("open", _D), ("high", _D), ("low", _D), ("close", _D),
    ("volume", _L), ("dividends", _D), ("stock_splits", _D), ("fetched_at", _TS),
)

MEETING_NOTES = _struct(("meeting_id", _L), ("team", _S), ("held_at", _TS), ("notes", _S))

HEADLINES = _struct(
    ("headline_id", _L), ("batch_id", _L), ("pos", _I), ("company", _S), ("headline", _S),
    ("source", _S), ("published_at", _TS), ("ingested_at", _TS),
)

MODEL_RESPONSES = _struct(
    ("response_id", _S), ("request_key", _S), ("task", _S), ("provider", _S),
    ("model_name", _S), ("meeting_id", _L), ("batch_id", _L), ("received_at", _TS),
    ("latency_ms", _I), ("raw_json", _S),
)

INSIGHT_REQUESTS = _struct(
    ("request_key", _S), ("task", _S), ("requested_at", _TS), ("tickers", T.ArrayType(_S)),
    ("period_days", _I), ("regions", T.ArrayType(_S)), ("categories", T.ArrayType(_S)),
    ("start_date", _DATE), ("end_date", _DATE),
)

RAW_SCHEMAS = {
    "order_lines": RAW_ORDER_LINES,
    "tickers": TICKERS,
    "price_bars": PRICE_BARS,
    "meeting_notes": MEETING_NOTES,
    "headlines": HEADLINES,
    "model_responses": MODEL_RESPONSES,
    "insight_requests": INSIGHT_REQUESTS,
}

MONEY = T.DecimalType(18, 4)
DISCOUNT = T.DecimalType(4, 2)

# Columns of a clean order line, in order.
CLEAN_ORDER_COLUMNS = (
    "row_id", "order_id", "order_date", "order_month", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity", "discount",
    "profit",
)

# Columns of the stored price history, in order.
PRICE_COLUMNS = (
    "ticker", "trade_date", "open", "high", "low", "close", "volume", "dividends", "fetched_at",
)

PRICE_HISTORY = _struct(
    ("ticker", _S), ("trade_date", _DATE), ("open", _D), ("high", _D), ("low", _D), ("close", _D),
    ("volume", _L), ("dividends", _D), ("fetched_at", _TS),
)
