"""Declared schemas of the raw inputs and of the tables this library writes.

Raw files are always read with these schemas, never with inference, so a
column that changes type upstream fails loudly instead of silently.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One delivered end-of-day price line (also the layout of revision files).
PRICE_LINE = StructType(
    [
        StructField("timestamp", TimestampNTZType()),
        StructField("symbol", StringType()),
        StructField("close", DoubleType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("volume", LongType()),
        StructField("exchange", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("source_file", StringType()),
        StructField("remarks", StringType()),
    ]
)

MARKET_HOLIDAY = StructType(
    [
        StructField("holiday", DateType()),
        StructField("name", StringType()),
    ]
)

BACKTEST_REQUEST = StructType(
    [
        StructField("request_id", LongType()),
        StructField("account", StringType()),
        StructField("submitted_at", TimestampNTZType()),
        StructField("start_date", StringType()),
        StructField("end_date", StringType()),
        StructField("pool_size", IntegerType()),
        StructField("runs", IntegerType()),
        StructField("sample_size", IntegerType()),
        StructField("fund", DoubleType()),
        StructField("seed", LongType()),
        StructField("on_missing", StringType()),
        StructField("note", StringType()),
    ]
)

# One announced split or cash dividend.
CORPORATE_ACTION = StructType(
    [
        StructField("action_id", LongType()),
        StructField("symbol", StringType()),
        StructField("ex_date", DateType()),
        StructField("kind", StringType()),
        StructField("ratio", DoubleType()),
        StructField("amount", DoubleType()),
        StructField("announced_at", TimestampNTZType()),
    ]
)

# The clean price table: one close per symbol and trading date.
CLEAN_PRICE = StructType(
    [
        StructField("symbol", StringType(), False),
        StructField("trade_date", DateType(), False),
        StructField("close", DoubleType(), False),
    ]
)

# The stored form of the clean table keeps the arrival time of the winning
# line so that later deliveries can be merged by the same rule.
STORED_PRICE = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trade_date", DateType()),
        StructField("close", DoubleType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

HOLDING = StructType(
    [
        StructField("run_id", LongType()),
        StructField("trade_date", DateType()),
        StructField("symbol", StringType()),
        StructField("close", DoubleType()),
        StructField("shares", DoubleType()),
    ]
)

VALUATION = StructType(
    [
        StructField("run_id", LongType()),
        StructField("trade_date", DateType()),
        StructField("value", DoubleType()),
    ]
)

RULE_RESULT = StructType(
    [
        StructField("request_id", LongType()),
        StructField("rule", StringType()),
        StructField("passed", BooleanType()),
    ]
)
