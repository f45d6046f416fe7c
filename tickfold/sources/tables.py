"""Read the raw input tables with declared schemas.

Columns are selected by name, so files with extra or reordered columns load
the same. Parquet is the native format; CSV price files (the legacy layout of
``timestamp,symbol,close,...`` with a header) are read with the same schema.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickfold import schemas


def _select(df: DataFrame, schema) -> DataFrame:
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read one Parquet table (a file or a folder) with a declared schema."""
    return _select(spark.read.schema(schema).parquet(path), schema)


def table_path(folder: str, name: str) -> str:
    """Path of the table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_price_bars(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PRICE_LINE)


def read_price_updates(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PRICE_LINE)


def read_market_holidays(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.MARKET_HOLIDAY)


def read_backtest_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.BACKTEST_REQUEST)


def read_corporate_actions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.CORPORATE_ACTION)


CSV = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
MAX_CSV_COLUMNS = 100
REQUIRED = ("timestamp", "symbol", "close")


def _column_namer(names: list[str], required: tuple[str, ...], most: int):
    # A function of its own values only, so executors need not have this package.
    def name_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of whole files in file order, the file's path last: take each
        file's first row as its header and put ``names`` in order."""
        current, places = None, {}
        for batch in batches:
            files = np.asarray(batch.column(batch.num_columns - 1).to_pandas())
            starts = np.flatnonzero(np.append(True, files[1:] != files[:-1])) if len(files) else []
            for start, end in zip(starts, [*starts[1:], len(files)]):
                if files[start] != current:
                    current = files[start]
                    header = [column[start].as_py() for column in batch.columns[:-1]]
                    missing = [name for name in required if name not in header]
                    if missing or header[-1] is not None:
                        fault = f"no column {', '.join(missing)}" if missing else f"more than {most} columns"
                        raise ValueError(f"{fault} in {current}")
                    places = {name: header.index(name) for name in names if name in header}
                    start += 1
                rows = batch.slice(start, end - start)
                columns = [rows.column(places[n]) if n in places else pa.nulls(len(rows), pa.string()) for n in names]
                yield pa.RecordBatch.from_arrays(columns, names)

    return name_columns


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of CSV price files, each with a header line.

    The header of each file names its columns, so files may differ in their
    order. Files are read once: a task takes whole files, since quoted fields
    may hold line breaks, and finds the header in the first row of each.
    Columns beyond the declared price-line columns are ignored, and optional
    ones that a file lacks are null; a file without ``timestamp``, ``symbol``
    or ``close``, or with more than ``MAX_CSV_COLUMNS`` columns, fails the job.
    Text that is not a valid value of its column's type becomes null, so the
    line is quarantined instead of failing the whole read. Quoted fields may
    hold commas, quotes (doubled) and line breaks.
    """
    places = StructType([StructField(f"c{n}", StringType()) for n in range(MAX_CSV_COLUMNS + 1)])
    # With a null value of its own, "" stays an empty text and only a field
    # with nothing in it is null.
    raw = spark.read.schema(places).options(**{**CSV, "header": False}, nullValue="\0").csv(path)
    text = StructType([StructField(name, StringType()) for name in schemas.PRICE_LINE.fieldNames()])
    lines = raw.select("*", F.col("_metadata.file_path")).mapInArrow(_column_namer(text.names, REQUIRED, MAX_CSV_COLUMNS), text)
    return lines.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.PRICE_LINE.fields])
