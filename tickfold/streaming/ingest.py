"""Continuous ingest of price revision lines into the clean price table.

The revision folder is read as a file stream with the declared price-line
schema. Each micro-batch quarantines its invalid lines and upserts its valid
ones into the stored clean table (``tickfold.sources.store``), under a batch
id made of the stream's name and Spark's batch number.

Progress lives in the stream's checkpoint folder: after a stop, a restart
with the same checkpoint resumes at the first unfinished micro-batch, and a
batch Spark replays after a failure finds its marker (or its staged months)
and has no second effect. No watermark is used, since nothing is kept in
memory between batches: a line for a date long before others is merged like
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from tickfold import schemas
from tickfold.operators import calendar, cleaning
from tickfold.sources import fs, store


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Price lines arriving as Parquet files anywhere under the folder
    ``source`` (deliveries may come in dated sub-folders). A single file is
    streamed by watching its folder for that name only."""
    reader = spark.readStream.schema(schemas.PRICE_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not fs.is_dir(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.option("recursiveFileLookup", "true").parquet(source)


def _run(stream: DataFrame, handle, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def ingest_price_stream(
    spark: SparkSession,
    source: str,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    name: str = "updates",
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Upsert every line arriving under ``source`` into the store.

    ``until_done`` processes what has arrived and returns (a scheduled
    run); otherwise the stream keeps running and polls for new files. The
    returned handle tells its progress and error, and stops it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        try:
            store.load_lines(spark, lines, store_path, quarantine_path, f"{name}-{batch_id}")
        finally:
            lines.unpersist()

    return _run(read_line_stream(spark, source, max_files_per_trigger), handle, checkpoint, until_done)


SIGNAL_EXTRA = StructType([StructField("p75", DoubleType()), StructField("sell", BooleanType())])


def stream_sell_signals(
    spark: SparkSession,
    source: str,
    store_path: str,
    quarantine_path: str,
    signals_path: str,
    p75: DataFrame,
    holidays: DataFrame,
    checkpoint: str,
    name: str = "signals",
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Keep the store current and, for every trading-day key a batch
    touches, store its final close, p75 and sell flag.

    Signals are upserted by the same latest-arrival rule as prices, taking
    the winning line from the store, so a later revision of a key replaces
    its signal and a replayed batch changes nothing. ``p75`` is a fixed
    ``(symbol, p75)`` table; a symbol without one never signals a sale.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        tag = f"{name}-{batch_id}"
        try:
            store.load_lines(spark, lines, store_path, quarantine_path, tag)
            touched = calendar.trading_quotes(
                cleaning.valid_lines(lines).select(*store.KEY).distinct(), holidays
            )
            current = store.read_months(spark, store_path, touched).join(touched, store.KEY, "left_semi")
            rows = current.join(p75, "symbol", "left").select(
                *store.KEY, "close", "received_at", "p75",
                F.coalesce(F.col("close") > F.col("p75"), F.lit(False)).alias("sell"),
            )
            store.upsert_latest(spark, signals_path, rows, tag, SIGNAL_EXTRA)
        finally:
            lines.unpersist()

    return _run(read_line_stream(spark, source, max_files_per_trigger), handle, checkpoint, until_done)


def read_signals(spark: SparkSession, signals_path: str) -> DataFrame:
    return store.read_stored(spark, signals_path, SIGNAL_EXTRA).select(*store.KEY, "close", "p75", "sell")
