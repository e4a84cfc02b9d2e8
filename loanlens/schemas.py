"""Declared schemas of the seven loan-book tables, in source column order.

Ids and money are 64-bit integers, times are timestamps without zone, duration texts
(``nominal_term``, ``down_payment_period``) stay text. Every column is nullable: the
source declares them required, but the exports hold missing values, which the audit
jobs report instead of rejecting.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ACCOUNTS = _schema(
    ("group_id", _L), ("id", _L), ("number", _L), ("payment_due_date", _TS),
    ("responsible_user_id", _L), ("created_when", _TS), ("registration_date", _TS),
    ("billing_id", _L), ("organization_id", _L), ("is_testing", _B),
    ("total_unconsumed_money", _L), ("nominal_term", _S),
)
BILLINGS = _schema(
    ("id", _L), ("created_when", _TS), ("is_postpaid", _B), ("price_upfront", _L),
    ("value_divisor", _L), ("price_unlock", _L), ("down_payment_period", _S),
)
PAYMENTS = _schema(
    ("id", _L), ("network_state", _S), ("receipt_id", _L), ("account_id", _L),
    ("category", _S), ("is_down_payment", _B), ("is_testing", _B),
)
RECEIPTS = _schema(
    ("id", _L), ("currency", _S), ("effective_when", _TS), ("type", _S), ("amount", _L),
)
ORGANIZATIONS = _schema(
    ("id", _L), ("name", _S), ("agent_app_requires_gps", _B), ("created_when", _TS),
    ("support_user_id", _L), ("default_currency", _S), ("registration_config_id", _L),
    ("tier", _S),
)
PRICING_GROUPS = _schema(
    ("id", _L), ("archive_id", _L), ("registration_requires_approval", _B),
    ("created_when", _TS), ("product_id", _L), ("currency", _S), ("is_testing", _B),
    ("upgrade_action", _S),
)
PRODUCTS = _schema(("id", _L), ("created_when", _TS), ("unit_type", _S), ("name", _S))

# Table name -> declared schema, in the order the book lists its tables.
SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "billings": BILLINGS,
    "payments": PAYMENTS,
    "receipts": RECEIPTS,
    "organizations": ORGANIZATIONS,
    "pricing_groups": PRICING_GROUPS,
    "products": PRODUCTS,
}

# Logs, in the order in which their rows were written.
RECEIPT_DELIVERIES = _schema(
    ("delivery_id", _L), ("received_when", _TS), ("receipt_id", _L), ("currency", _S), ("effective_when", _TS),
    ("type", _S), ("amount", _L),
)
ACCOUNT_CHANGES = T.StructType([T.StructField("change_id", _L), T.StructField("modified_when", _TS), *ACCOUNTS.fields])
LOGS: dict[str, T.StructType] = {"receipt_deliveries": RECEIPT_DELIVERIES, "account_changes": ACCOUNT_CHANGES}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables whose primary key may repeat in an export (the fact tables).
FACT_TABLES: tuple[str, ...] = ("accounts", "billings", "payments", "receipts")
