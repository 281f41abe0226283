"""Order cancellation model: will an order end up cancelled?

Training rows are orders in a final state (completed, cancelled, returned or failed), one
per order id as its latest cleaned version, joined to the customer dimension. Features are
the payment method, the amount, the shipping city and the customer's gender, age and
country. A logistic regression from Spark MLlib is fitted over the training share; its
optimizer aggregates gradients across partitions, so training scales with the cluster.

Orders are assigned to the held-out share by a hash of the order id, so the split is
stable across runs and the same order never moves between shares.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit import settings as S

FINAL_STATUSES = (S.COMPLETED, S.CANCELLED, S.RETURNED, "FAILED")
CATEGORICAL = ("payment_method", "gender", "country")

#: City is free text with any number of values; it is hashed to a vector of this width.
CITY_WIDTH = 1 << 12
NUMERIC = ("log_amount", "age")


def training_rows(latest_orders: DataFrame, customers: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """One row per order in a final state: label, features and its share (train or holdout).

    ``latest_orders`` holds order_id, customer_id, order_amount, payment_method, city and
    status of each order's newest version.
    """
    orders = latest_orders.where(F.col("status").isin(*FINAL_STATUSES))
    # Orders without a customer match nothing, so they stay out of the join and its one large NULL key.
    named = orders.where(F.col("customer_id").isNotNull()).join(
        customers.select("customer_id", "gender", "age", "country"), "customer_id", "left")
    joined = named.unionByName(orders.where(F.col("customer_id").isNull()), allowMissingColumns=True)
    bucket = F.abs(F.xxhash64("order_id")) % 1000
    return joined.select(
        "order_id",
        (F.col("status") == F.lit(S.CANCELLED)).cast("double").alias("label"),
        F.coalesce("payment_method", F.lit(S.UNKNOWN)).alias("payment_method"),
        F.coalesce("city", F.lit(S.UNKNOWN)).alias("city"),
        F.coalesce("gender", F.lit(S.UNKNOWN)).alias("gender"),
        F.coalesce("country", F.lit(S.UNKNOWN)).alias("country"),
        F.log1p(F.greatest(F.col("order_amount"), F.lit(0.0))).alias("log_amount"),
        F.col("age").cast("double").alias("age"),
        (bucket < int(holdout_share * 1000)).alias("holdout"),
    )


def cancellation_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Indexing, one-hot encoding, hashing, imputation and a logistic regression."""
    hasher = FeatureHasher(inputCols=["city"], outputCol="city_vec", numFeatures=CITY_WIDTH)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_filled" for c in NUMERIC])
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in (*CATEGORICAL, "city")] + [f"{c}_filled" for c in NUMERIC],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=50)
    return Pipeline(stages=[*indexers, encoder, hasher, imputer, assembler, lr])


def fit(rows: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the pipeline on the training share."""
    return cancellation_pipeline(reg_param).fit(rows.where(~F.col("holdout")))


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per order: label, predicted probability of cancellation, predicted class, share."""
    scored = model.transform(rows)
    return scored.select(
        "order_id",
        F.col("label").cast("boolean").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
        (F.col("prediction") == 1.0).alias("predicted_cancelled"),
        "holdout",
    )


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy and cancellation base rate over the held-out share (one row)."""
    held = scored.where(F.col("holdout"))
    return held.agg(
        F.avg((F.col("cancelled") == F.col("predicted_cancelled")).cast("double")).alias("accuracy"),
        F.avg(F.col("cancelled").cast("double")).alias("cancel_rate"),
        F.count(F.lit(1)).alias("orders"),
    )
