"""A score for the risk that a new loan misses its first payment on time.

Labels come from FPOT as defined (``first_payment_on_time`` at a date): a loan is
positive when its first payment was late, missing or too small. Features are only what
is known when the loan is registered: merchant, product, price, upfront price, term and
down-payment days, and registration month. Payments never enter the features.

The model is a Spark ML pipeline (string indexing, one-hot encoding, scaling and
logistic regression), trained on the executors; the fitted pipeline is stored beside
the scores, and the held-out quality (area under the ROC curve on loans registered on
or after the split date) is stored with it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.book import LoanBook, loan_terms_base
from loanlens.operators.kpis import first_candidates, fpot_expr
from loanlens.policy import DEFAULT_POLICY, Policy
from loanlens.session import cut_lineage

NUMERIC = ("price_unlock", "price_upfront", "term_days", "dp_days", "reg_month_of_year", "upfront_share")
CATEGORICAL = ("merchant", "product")


def risk_features(book: LoanBook, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per loan with registration-time features and the ``late`` label
    (null when FPOT is unknown)."""
    lo = loan_terms_base(book, "registration_date", "organization_id", "group_id")
    pg = book.pricing_groups.select(F.col("id").alias("pg_id"), "product_id")
    lo = lo.join(pg, lo["group_id"] == pg["pg_id"], "left")
    first = first_candidates(book, policy)
    lo = lo.join(first, lo["account_id"] == first["c_account_id"], "left").withColumn(
        "due_date", F.date_add(F.to_date("registration_date"), F.col("dp_days")))
    fpot = fpot_expr(as_of)
    return lo.select(
        "account_id", "registration_date",
        F.coalesce(F.col("organization_id").cast("string"), F.lit("none")).alias("merchant"),
        F.coalesce(F.col("product_id").cast("string"), F.lit("none")).alias("product"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
          ("price_unlock", "price_upfront", "term_days", "dp_days")],
        F.coalesce(F.month("registration_date").cast("double"), F.lit(0.0)).alias("reg_month_of_year"),
        F.coalesce(F.try_divide(F.col("price_upfront").cast("double"), F.col("price_unlock").cast("double")),
                   F.lit(0.0)).alias("upfront_share"),
        F.when(fpot.isNull(), F.lit(None).cast("double")).when(fpot, F.lit(0.0)).otherwise(F.lit(1.0)).alias("late"),
    )


def risk_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                        handleInvalid="keep")
    num = VectorAssembler(inputCols=list(NUMERIC), outputCol="num_raw")
    scale = StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True)
    feats = VectorAssembler(inputCols=["num"] + [f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="late", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*idx, ohe, num, scale, feats, lr])


def first_payment_risk_model(book: LoanBook, out: str, as_of: dt.date | None = None,
                             split: dt.date = dt.date(2023, 3, 1), policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Train on labelled loans registered before ``split``, store the fitted model
    (``out/model``) and the test-set quality (``out/quality``), and return
    ``account_id, risk`` for every loan."""
    as_of = as_of or policy.as_of
    feats = cut_lineage(risk_features(book, as_of, policy))
    split_ts = F.lit(split.isoformat()).cast("timestamp_ntz")
    labelled = feats.where(F.col("late").isNotNull())
    train = labelled.where(F.col("registration_date") < split_ts)
    test = labelled.where(F.col("registration_date").isNull() | (F.col("registration_date") >= split_ts))
    model = risk_pipeline().fit(train)
    model.write().overwrite().save(os.path.join(out, "model"))
    model = PipelineModel.load(os.path.join(out, "model"))
    scored_test = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored_test)
    spark = book.accounts.sparkSession
    spark.range(1).select(
        F.lit(auc).alias("test_auc"), train.agg(F.count(F.lit(1))).scalar().alias("train_loans"),
        test.agg(F.count(F.lit(1))).scalar().alias("test_loans"),
        test.agg(F.avg("late")).scalar().alias("test_late_rate"),
    ).write.mode("overwrite").parquet(os.path.join(out, "quality"))
    scored = model.transform(feats).select(
        "account_id", vector_to_array("probability")[1].alias("risk"))
    scored.write.mode("overwrite").parquet(os.path.join(out, "scores"))
    return spark.read.parquet(os.path.join(out, "scores"))
