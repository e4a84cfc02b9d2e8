import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from folders import data_dir, sf_dir
from loanlens.book import LoanBook


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="loanlens-test-")
    s = (
        SparkSession.builder.master("local[8]").appName("loanlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def book_small(spark):
    return LoanBook.from_parquet(spark, sf_dir("sf0.01"))


@pytest.fixture(scope="session")
def book_odd(spark):
    return LoanBook.from_parquet(spark, os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
                                 if not os.path.isdir(sf_dir("odd")) else sf_dir("odd"))
