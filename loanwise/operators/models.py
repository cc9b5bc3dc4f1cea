"""Models trained with Spark ML: default risk of finished loans, and weights of
the three score groups.

Training data is split by a hash of the loan or borrower key, so the split is
the same on every run and does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.functions import digits_to_int, restrict_category, term_to_years
from loanwise.operators.portfolio import bad_status, paid_status
from loanwise.schemas import ALLOWED_PURPOSES

# Share of finished loans held out to measure the model.
HOLDOUT_SHARE = 0.2

NUMERIC_FEATURES = (
    "loan_amnt",
    "int_rate",
    "installment",
    "annual_inc",
    "emp_years",
    "term_years",
    "delinq_2yrs",
    "pub_rec",
    "pub_rec_bankruptcies",
    "inq_last_6mths",
    "tot_hi_cred_lim",
    "loan_to_income",
)

CATEGORICAL_FEATURES = ("grade", "home", "purpose_group", "verification")


def holdout_flag(key: Column, share: float = HOLDOUT_SHARE) -> Column:
    """Deterministic train/test split by key."""
    return (F.abs(F.xxhash64(key)) % 1000) < int(share * 1000)


def loan_features(loans: DataFrame) -> DataFrame:
    """Model inputs of each loan from the borrower and loan attributes of the
    extract; the outcome is not among them."""
    return loans.select(
        "id",
        "loan_status",
        *[F.col(c).cast("double").alias(c) for c in (
            "loan_amnt", "int_rate", "installment", "annual_inc", "delinq_2yrs", "pub_rec",
            "pub_rec_bankruptcies", "inq_last_6mths", "tot_hi_cred_lim",
        )],
        digits_to_int("emp_length").cast("double").alias("emp_years"),
        term_to_years("term").cast("double").alias("term_years"),
        F.try_divide(F.col("loan_amnt"), F.col("annual_inc")).alias("loan_to_income"),
        F.coalesce(F.col("grade"), F.lit("unknown")).alias("grade"),
        F.coalesce(F.lower(F.trim("home_ownership")), F.lit("unknown")).alias("home"),
        restrict_category(F.lower(F.trim("purpose")), ALLOWED_PURPOSES).alias("purpose_group"),
        F.coalesce(F.lower(F.trim("verification_status")), F.lit("unknown")).alias("verification"),
    )


def default_risk_pipeline() -> Pipeline:
    imputed = [f"{c}_i" for c in NUMERIC_FEATURES]
    stages = [
        Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed, strategy="median"),
        *[StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES],
        OneHotEncoder(
            inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=imputed, outputCol="num_raw", handleInvalid="keep"),
        StandardScaler(inputCol="num_raw", outputCol="num_scaled"),
        VectorAssembler(
            inputCols=["num_scaled", *[f"{c}_vec" for c in CATEGORICAL_FEATURES]], outputCol="features"
        ),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages)


def _log_odds(model: LogisticRegressionModel) -> Column:
    """The model's log-odds of label 1 for column ``features``.

    Computed from the coefficients, because a fitted model carries its training summary, and with it the
    session, into the tasks; a session that has observed a query can't be sent there.
    """
    weights = F.array(*[F.lit(float(c)) for c in model.coefficients])
    terms = F.zip_with(vector_to_array("features"), weights, lambda value, weight: value * weight)
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term) + F.lit(float(model.intercept))


def default_risk(loans: DataFrame) -> tuple[DataFrame, float]:
    """Fit the chance that a finished loan ends charged off; score open loans.

    ``loans`` has one row per loan (the latest delivered version). Finished loans
    (paid, or charged off or in default) train the model, except a held-out
    share that measures it. Returns the open loans with ``p_charged_off`` and
    the held-out area under the ROC curve.
    """
    features = loan_features(loans)
    finished = features.where(bad_status() | paid_status()).withColumn(
        "label", bad_status().cast("double")
    )
    held = holdout_flag(F.col("id"))
    train, test = finished.where(~held), finished.where(held)
    *preparing, classifier = default_risk_pipeline().fit(train).stages
    prepare = PipelineModel(preparing)
    log_odds = _log_odds(classifier)
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="log_odds", metricName="areaUnderROC"
    ).evaluate(prepare.transform(test).select("label", log_odds.alias("log_odds")))
    open_loans = features.where(~(bad_status() | paid_status()))
    scored = prepare.transform(open_loans).select(
        F.col("id").alias("loan_id"),
        "loan_status",
        (1 / (1 + F.exp(-log_odds))).alias("p_charged_off"),
    )
    return scored, auc


GROUPS = ("payment_history", "default_history", "financial_health")
STANDARD_WEIGHTS = (0.20, 0.45, 0.35)


def group_sums(points: DataFrame) -> DataFrame:
    """Unweighted sums of the three point groups. The loan-status points are
    left out of the financial group: the outcome being predicted is the status."""
    return points.select(
        "member_id",
        "loan_status",
        (F.col("last_payment_pts") + F.col("total_payment_pts")).cast("double").alias("payment_history"),
        (F.col("delinq_pts") + F.col("public_records_pts") + F.col("public_bankruptcies_pts")
         + F.col("enq_pts")).cast("double").alias("default_history"),
        (F.col("home_pts") + F.col("credit_limit_pts") + F.col("grade_pts")).cast("double")
        .alias("financial_health"),
    )


def fit_group_weights(points: DataFrame) -> DataFrame:
    """Non-negative group weights, summing to one, that best separate charged-off
    from paid loans, with the held-out ROC area of the fitted and standard weights.

    A logistic regression on the three unweighted group sums, with coefficients
    bounded below by zero; a good score should predict repayment, so the label is
    "paid".
    """
    sums = group_sums(points).where(bad_status() | paid_status()).dropna(subset=list(GROUPS))
    data = VectorAssembler(inputCols=list(GROUPS), outputCol="features").transform(
        sums.withColumn("label", paid_status().cast("double"))
    )
    held = holdout_flag(F.col("member_id"))
    train, test = data.where(~held), data.where(held)
    lr = LogisticRegression(
        lowerBoundsOnCoefficients=Matrices.dense(1, len(GROUPS), [0.0] * len(GROUPS)),
        regParam=0.0,
        maxIter=100,
        standardization=True,
    )
    model = lr.fit(train)
    coef = [max(float(c), 0.0) for c in model.coefficients]
    total = sum(coef)
    fitted = [c / total for c in coef] if total > 0 else list(STANDARD_WEIGHTS)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw", metricName="areaUnderROC")

    def auc(weights) -> float:
        raw = sum(F.col(g) * float(w) for g, w in zip(GROUPS, weights))
        scored = test.select("label", F.array(-raw, raw).alias("r"))
        scored = scored.select("label", array_to_vector(F.col("r")).alias("raw"))
        return evaluator.evaluate(scored)

    fitted_auc, standard_auc = auc(fitted), auc(STANDARD_WEIGHTS)
    spark: SparkSession = points.sparkSession
    rows = [(g, float(f), float(s), float(fitted_auc), float(standard_auc))
            for g, f, s in zip(GROUPS, fitted, STANDARD_WEIGHTS)]
    return spark.createDataFrame(
        rows, "score_group string, fitted_weight double, standard_weight double, fitted_auc double, standard_auc double"
    )

