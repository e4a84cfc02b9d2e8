"""A loan book that satisfies the keys and links of its schema.

Tables are settled parents first, so a row that goes takes the rows that point at it along:
an account goes with its pricing group, and its payments go with the account.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.book import LoanBook
from loanlens.plans.dedup import split_repeats
from loanlens.session import cut_lineage
from loanlens.sources.store import read_stored, write_table

# Each table's links (column, table it points at), parents first.
LINKS: dict[str, tuple[tuple[str, str], ...]] = {
    "products": (),
    "organizations": (),
    "billings": (),
    "receipts": (),
    "pricing_groups": (("product_id", "products"),),
    "accounts": (("billing_id", "billings"), ("organization_id", "organizations"), ("group_id", "pricing_groups")),
    "payments": (("receipt_id", "receipts"), ("account_id", "accounts")),
}


def consistent_loan_book(book: LoanBook, out: str) -> DataFrame:
    """Store the consistent rows of each table in ``<out>/tables/<table>``, which
    ``store.stored_book`` opens, and all others with their reason in
    ``<out>/quarantine/<table>``. A second run replaces both.

    Returns ``table_name, rows_in, repeats, bad_key, bad_link, kept``: of identical rows all
    but one are repeats; ``bad_key`` rows have no id or share it with a differing row;
    ``bad_link`` rows point at nothing that was kept."""
    spark = book.accounts.sparkSession
    kept_ids: dict[str, DataFrame] = {}
    counts = []
    for name, links in LINKS.items():
        judged = cut_lineage(_judged(book.table(name), [(key, kept_ids[parent]) for key, parent in links]))
        path = os.path.join(out, "tables", name)
        write_table(name, judged.where("reason IS NULL").select(schemas.SCHEMAS[name].names), path)
        judged.where("reason IS NOT NULL").select(F.lit(name).alias("table_name"), "*").drop("copies").write.mode(
            "overwrite").parquet(os.path.join(out, "quarantine", name))
        kept_ids[name] = read_stored(spark, name, path).select(F.col("id").alias("parent_id"))
        rows = F.coalesce(F.sum("copies"), F.lit(0).cast("bigint"))
        counts.append(judged.agg(
            rows.alias("rows_in"), (rows - F.count("*")).alias("repeats"),
            F.count_if(F.col("reason") == "bad_key").alias("bad_key"),
            F.count_if(F.col("reason") == "bad_link").alias("bad_link"),
            F.count_if(F.col("reason").isNull()).alias("kept")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def _judged(table: DataFrame, links: list[tuple[str, DataFrame]]) -> DataFrame:
    """The distinct rows with their number of ``copies`` and the ``reason`` to leave them out.

    Most ids occur once, so their rows are taken as they are and only those of repeated ids are
    compared whole."""
    single, others, conflicting = split_repeats(table)
    rows = single.withColumn("copies", F.lit(1).cast("bigint")).unionByName(others)
    judged = rows.join(conflicting.withColumnRenamed("id", "shared_id"), F.col("id") == F.col("shared_id"), "left")
    linked = F.lit(True)
    for key, parents in links:
        found = f"{key}_found"
        judged = judged.join(parents.withColumnRenamed("parent_id", found), F.col(key) == F.col(found), "left")
        linked = linked & F.col(found).isNotNull()
    reason = F.when(F.col("id").isNull() | F.col("shared_id").isNotNull(), "bad_key").when(~linked, "bad_link")
    return judged.select(*table.columns, "copies", reason.alias("reason"))


def _consistent_sql() -> str:
    steps, rows = [], []
    for name, links in LINKS.items():
        linked = " AND ".join(f"coalesce({key} IN (SELECT id FROM {parent}_kept), false)" for key, parent in links) or "true"
        steps.append(f"""{name}_once AS (SELECT DISTINCT * FROM {name}),
{name}_judged AS (SELECT *, CASE WHEN id IS NULL OR count(*) OVER (PARTITION BY id) > 1 THEN 'bad_key'
  WHEN NOT ({linked}) THEN 'bad_link' ELSE 'kept' END AS class FROM {name}_once),
{name}_kept AS (SELECT * FROM {name}_judged WHERE class = 'kept')""")
        rows.append(f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in,
  (SELECT count(*) FROM {name}) - count(*) AS repeats, count(*) FILTER (WHERE class = 'bad_key') AS bad_key,
  count(*) FILTER (WHERE class = 'bad_link') AS bad_link, count(*) FILTER (WHERE class = 'kept') AS kept
FROM {name}_judged""")
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL ".join(rows)


CONSISTENT_LOAN_BOOK_SQL = _consistent_sql()
