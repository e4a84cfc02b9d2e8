"""Loading the loan book from delimited text exports.

Files are read with a declared all-text schema (never ``inferSchema``), a header line
and RFC-4180 quoting (``"`` quotes and escapes, fields may span lines). Blank text
becomes null, every column is cast with ``try_cast`` to its declared type, and a row
with too few or too many fields, or whose non-null field fails a cast, goes to a
quarantine table instead of failing the load or silently becoming null.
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
from loanlens.operators.cashflow import cash_flow_between
from loanlens.sources.store import clean_blanks, read_stored, same_multiset, stored_book, write_table

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


# Column that takes the whole line when its number of fields differs from the header's.
DAMAGED = "damaged_line"

# Text fields may span lines, so one task reads a whole file; exports are cut to this size.
ROWS_PER_FILE = 1_000_000


def write_text_export(df: DataFrame, path: str) -> None:
    """Write a table as comma-separated text with a header; nulls as empty fields. Files are
    compressed, since text takes several times the room of the stored tables."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").option(
        "maxRecordsPerFile", ROWS_PER_FILE).csv(path, compression="gzip")


def read_text_export(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The table's columns as text, ``damaged_line`` and the name of the ``file``. A header
    that names other columns is an error."""
    columns = text_schema(schemas.SCHEMAS[name]).add(DAMAGED, "string")
    return spark.read.schema(columns).options(**CSV_OPTIONS).option("enforceSchema", "false").option(
        "columnNameOfCorruptRecord", DAMAGED).csv(path).select("*", F.col("_metadata.file_path").alias("file"))


def cast_with_quarantine(raw: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split text rows into typed rows and quarantined text rows.

    A row is quarantined when a field that is non-blank fails its type's cast, or when
    ``raw`` has a ``damaged_line`` for it."""
    others = [c for c in raw.columns if c not in schema.names]
    cleaned = raw.select(*[blank_to_null(f.name).alias(f.name) for f in schema.fields], *others)
    casts, bad = [], F.col(DAMAGED).isNotNull() if DAMAGED in others else F.lit(False)
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            casts.append(F.col(f.name))
            continue
        c = F.col(f.name).try_cast(f.dataType)
        casts.append(c.alias(f.name))
        bad = bad | (F.col(f.name).isNotNull() & c.isNull())
    flagged = cleaned.withColumn("_bad", bad)
    typed = flagged.where(~F.col("_bad")).select(*casts)
    quarantined = flagged.where(F.col("_bad")).drop("_bad")
    return typed, quarantined


def load_text_table(spark: SparkSession, name: str, path: str, out: str) -> None:
    """Store the text table at ``path`` as ``<out>/typed/<name>``, and the lines that can't be
    read, with their file, as ``<out>/quarantine/<name>``. Loading again replaces both."""
    typed, quarantined = cast_with_quarantine(read_text_export(spark, name, path), schemas.SCHEMAS[name])
    quarantined.write.mode("overwrite").parquet(os.path.join(out, "quarantine", name))
    write_table(name, typed, os.path.join(out, "typed", name))


def load_text_folder(spark: SparkSession, folder: str, out: str) -> str:
    """Load ``<folder>/<table>.csv`` of all seven tables (files, or folders of files) and return
    the folder of the stored book, which ``store.stored_book`` opens."""
    for name in schemas.TABLES:
        load_text_table(spark, name, os.path.join(folder, f"{name}.csv"), out)
    return os.path.join(out, "typed")


def text_folder_cash_flow(spark: SparkSession, folder: str, out: str, first_month: dt.date = dt.date(2022, 8, 1),
                          last_month: dt.date = dt.date(2023, 4, 1)) -> DataFrame:
    """Load a folder of text exports and report ``month, disbursed, collected`` for each month
    from first to last, from the stored tables."""
    book = stored_book(spark, load_text_folder(spark, folder, out), first_month, last_month)
    return cash_flow_between(book, first_month, last_month)


def csv_ingest(book: LoanBook, out: str) -> DataFrame:
    """Round the book through text exports: write each table as delimited text and load it.
    Returns ``table_name, rows_read, rows_loaded, rows_quarantined, same_rows``."""
    spark = book.accounts.sparkSession
    frames = []
    for name in schemas.TABLES:
        text_path = os.path.join(out, "text", name)
        write_text_export(book.table(name), text_path)
        load_text_table(spark, name, text_path, out)
        stored = read_stored(spark, name, os.path.join(out, "typed", name))
        quarantined = spark.read.parquet(os.path.join(out, "quarantine", name))
        raw = read_text_export(spark, name, text_path)
        frames.append(spark.range(1).select(
            F.lit(name).alias("table_name"),
            raw.agg(F.count(F.lit(1))).scalar().alias("rows_read"),
            stored.agg(F.count(F.lit(1))).scalar().alias("rows_loaded"),
            quarantined.agg(F.count(F.lit(1))).scalar().alias("rows_quarantined"),
            same_multiset(clean_blanks(book.table(name), schemas.SCHEMAS[name]), stored).alias("same_rows"),
        ))
    return reduce(lambda a, b: a.unionByName(b), frames)
