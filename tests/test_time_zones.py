"""Jobs compare stored times as they are, whatever the session's time zone."""

import datetime as dt

from pyspark.sql import functions as F

from golden import D, LOANS, book_from, tables
from loanlens.operators import risk


def test_late_evening_registration_stays_before_the_split(spark, tmp_path):
    # 40 loans before the split, the last hours of February included, and 5 after it.
    loans = {i: (1 + i % 2, 20, D(2023, 2, 28, 21), *LOANS[3][3:]) for i in range(1, 41)}
    loans |= {i: (1, 20, D(2023, 3, 1), *LOANS[3][3:]) for i in range(41, 46)}
    payments = {i: (i, "KES", D(2023, 3, 5), 5000, False) for i in range(1, 46, 3)}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = str(tmp_path / "risk")
        risk.first_payment_risk_model(book_from(spark, tables(loans, payments)), out, dt.date(2023, 8, 31)).count()
        found = spark.read.parquet(out + "/quality").select(F.col("train_loans"), "test_loans").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(found) == (40, 5)
