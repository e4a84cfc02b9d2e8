"""Typed storage of the loan book.

Tables are written with ``mode("overwrite")``: Spark's commit protocol stages files and
publishes them when the job commits, so a rerun (or a restart after a stop) replaces
the previous output instead of appending a second copy. Receipts are stored
partitioned by receipt month (``receipt_month=yyyy-MM``), which turns month and year
filters into partition pruning.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schemas
from loanlens.book import LoanBook
from loanlens.functions.expressions import blank_to_null

PARTITION_COLUMNS: dict[str, tuple[str, ...]] = {"receipts": ("receipt_month",)}


def clean_blanks(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text that is empty after trimming spaces becomes null; everything else is kept
    byte for byte."""
    cols = [blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields]
    return df.select(*cols)


def with_partition_columns(name: str, df: DataFrame) -> DataFrame:
    if name == "receipts":
        return df.withColumn("receipt_month", F.coalesce(F.date_format("effective_when", "yyyy-MM"), F.lit("none")))
    return df


def write_table(name: str, df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the typed table ``name``. Rows of a month are gathered before
    they are written, in several tasks if they are many, so no task writes a file for each
    month."""
    rows, keys = with_partition_columns(name, df), PARTITION_COLUMNS.get(name, ())
    if keys:
        rows = rows.hint("rebalance", *keys)
    rows.write.mode("overwrite").partitionBy(*keys).parquet(path)


def read_stored(spark: SparkSession, name: str, path: str, first_month: dt.date | None = None,
                last_month: dt.date | None = None) -> DataFrame:
    """Read a stored typed table back with its declared schema (partition columns
    dropped). Month bounds apply to tables that are partitioned by month."""
    schema = schemas.SCHEMAS[name]
    if name in PARTITION_COLUMNS:
        full = T.StructType(schema.fields + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS[name]])
        rows = spark.read.schema(full).parquet(path)
        if first_month:
            rows = rows.where((F.col("receipt_month") >= f"{first_month:%Y-%m}") & (F.col("receipt_month") != "none"))
        if last_month:
            rows = rows.where(F.col("receipt_month") <= f"{last_month:%Y-%m}")
        return rows.select(*schema.names)
    return spark.read.schema(schema).parquet(path)


def stored_book(spark: SparkSession, folder: str, first_month: dt.date | None = None,
                last_month: dt.date | None = None) -> LoanBook:
    """The loan book that ``write_table`` stored as ``<folder>/<table>``, for any analysis.

    With ``first_month`` or ``last_month`` the book holds only receipts of those months, and
    only their folders are read."""
    tables = {name: read_stored(spark, name, os.path.join(folder, name), first_month, last_month) for name in schemas.TABLES}
    return LoanBook.from_tables(tables)


def _one_row_counts(spark: SparkSession, rows: list[tuple[str, list[tuple[str, F.Column]]]]) -> DataFrame:
    frames = [spark.range(1).select(F.lit(name).alias("table_name"), *[c.alias(a) for a, c in cols])
              for name, cols in rows]
    return reduce(lambda a, b: a.unionByName(b), frames)


def ingest_loan_book(book: LoanBook, out: str) -> DataFrame:
    """Store the seven tables typed, with blank text as null, every row kept; return
    ``table_name, rows_read, rows_written``."""
    spark = book.accounts.sparkSession
    rows = []
    for name in schemas.TABLES:
        src = book.table(name)
        path = os.path.join(out, name)
        write_table(name, clean_blanks(src, schemas.SCHEMAS[name]), path)
        back = read_stored(spark, name, path)
        rows.append((name, [("rows_read", src.agg(F.count(F.lit(1))).scalar()),
                            ("rows_written", back.agg(F.count(F.lit(1))).scalar())]))
    return _one_row_counts(spark, rows)


def same_multiset(a: DataFrame, b: DataFrame) -> F.Column:
    """Scalar: true when ``a`` and ``b`` hold the same rows with the same
    multiplicities (nulls equal). Both sides are tagged +1/-1 and grouped on every
    column in one shuffle; any non-zero group is a difference."""
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_sign")).unionByName(b.select(*cols, F.lit(-1).alias("_sign")))
    diff = tagged.groupBy(*cols).agg(F.sum("_sign").alias("d")).where(F.col("d") != 0)
    return diff.agg(F.count(F.lit(1)) == 0).scalar()


def table_roundtrip(book: LoanBook, out: str) -> DataFrame:
    """Write each table with its declared schema, read it back, and return
    ``table_name, rows, same_rows`` (multiset equality of every column)."""
    spark = book.accounts.sparkSession
    rows = []
    for name in schemas.TABLES:
        src = book.table(name)
        path = os.path.join(out, name)
        write_table(name, src, path)
        back = read_stored(spark, name, path)
        rows.append((name, [("rows", back.agg(F.count(F.lit(1))).scalar()),
                            ("same_rows", same_multiset(src, back))]))
    return _one_row_counts(spark, rows)
