"""Estimating salary midpoints of postings that disclose none.

A regression is learned on the final postings that disclose a salary, from
the posting's title words, required experience, the vocabulary skills and
specializations it lists, and its region and province. It then estimates
the midpoint of every final posting without one.

Everything runs in Spark ML: features are assembled by JVM-side
transformers, and the linear model is fitted by distributed aggregation
(L-BFGS over partial gradients), so neither the postings nor the groups of
postings pass through the driver. The Huber loss keeps a few annual
figures or swapped ranges among the monthly salaries from dominating the
fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    CountVectorizer,
    Imputer,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.vocabulary import Vocabulary, matched_terms
from tablewright.plans.jobs import SKILL, SPECIALIZATION, _postings, _terms, final_rows

TARGET = "mean_salary"
PREDICTION = "estimated_mean_salary"
# L2 penalty. With the Huber loss Spark weighs it against residuals in
# salary units (tens of thousands), so it must be small: 0.01 already
# flattens a model that 1e-5 fits well.
REG_PARAM = 1e-5
# Most distinct title words that get a feature of their own.
TITLE_WORDS = 1 << 18


def model_features(final: DataFrame, terms: Vocabulary) -> DataFrame:
    """The final postings with the raw inputs of the model: matched skill
    and specialization terms as arrays of text, experience with missing
    values kept as NULL, and a missing-experience flag."""
    skills = matched_terms(F.col("skills_required"), terms.terms(SKILL))
    specs = matched_terms(F.col("job_specializations"), terms.terms(SPECIALIZATION))

    return final.select(
        "*",
        F.coalesce(F.lower(F.col("job_title")), F.lit("")).alias("title_text"),
        skills.alias("skill_terms"),
        specs.alias("specialization_terms"),
        F.col("experience_required").isNull().cast("double").alias("experience_missing"),
        F.coalesce(F.col("region"), F.lit("(none)")).alias("region_key"),
        F.coalesce(F.col("province"), F.lit("(none)")).alias("province_key"),
    )


def salary_pipeline(reg_param: float = REG_PARAM, title_words: int = TITLE_WORDS) -> Pipeline:
    """Feature assembly and a Huber-loss linear regression of the midpoint.

    The ``title_words`` most frequent words of the titles are features; rarer
    ones have no influence on the estimate.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="title_text", outputCol="title_words", pattern=r"[^\p{L}\p{N}]+"),
            CountVectorizer(
                inputCol="title_words", outputCol="title_vec", binary=True, minDF=1.0, vocabSize=title_words
            ),
            CountVectorizer(inputCol="skill_terms", outputCol="skill_vec", binary=True, minDF=1.0),
            CountVectorizer(inputCol="specialization_terms", outputCol="spec_vec", binary=True, minDF=1.0),
            Imputer(inputCols=["experience_required"], outputCols=["experience_filled"], strategy="median"),
            StringIndexer(
                inputCols=["region_key", "province_key"],
                outputCols=["region_idx", "province_idx"],
                handleInvalid="keep",
            ),
            OneHotEncoder(
                inputCols=["region_idx", "province_idx"],
                outputCols=["region_vec", "province_vec"],
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=[
                    "title_vec", "skill_vec", "spec_vec", "experience_filled",
                    "experience_missing", "region_vec", "province_vec",
                ],
                outputCol="features",
            ),
            LinearRegression(
                featuresCol="features",
                labelCol=TARGET,
                predictionCol=PREDICTION,
                loss="huber",
                regParam=reg_param,
                maxIter=100,
            ),
        ]
    )


def fit_salary_model(
    featured: DataFrame, reg_param: float = REG_PARAM, title_words: int = TITLE_WORDS
) -> PipelineModel:
    """Fit the pipeline on postings that disclose a midpoint."""
    return salary_pipeline(reg_param, title_words).fit(featured.filter(F.col(TARGET).isNotNull()))


def estimate_salaries(final: DataFrame, terms: Vocabulary) -> DataFrame:
    """One row per final posting without a salary midpoint, with its
    estimate (never below 0)."""
    featured = model_features(final, terms)
    model = fit_salary_model(featured)
    missing = featured.filter(F.col(TARGET).isNull())
    return model.transform(missing).select(
        "row_id",
        "job_id",
        "job_title",
        "experience_required",
        "region",
        "province",
        F.greatest(F.col(PREDICTION), F.lit(0.0)).alias(PREDICTION),
    )


def salary_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return estimate_salaries(final_rows(_postings(spark, tables_dir), terms), terms)


def model_accuracy(final: DataFrame, terms: Vocabulary, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Held-out accuracy of the salary model per region.

    Postings that disclose a midpoint are split at random (seeded) into a
    training and a test part; the model is fitted on the training part and
    scored on the test part next to a baseline that predicts the training
    mean. Columns: region, test_count, model_mae, baseline_mae, model_rmse,
    baseline_rmse; NULL region is one group.
    """
    featured = model_features(final, terms).filter(F.col(TARGET).isNotNull())
    train, test = featured.randomSplit([1.0 - test_share, test_share], seed=seed)
    model = fit_salary_model(train)
    # One number: the training mean, the baseline's prediction.
    baseline = train.agg(F.avg(TARGET)).first()[0]
    scored = model.transform(test)
    model_err = F.col(PREDICTION) - F.col(TARGET)
    base_err = F.lit(baseline) - F.col(TARGET)
    return scored.groupBy("region").agg(
        F.count(F.lit(1)).alias("test_count"),
        F.avg(F.abs(model_err)).alias("model_mae"),
        F.avg(F.abs(base_err)).alias("baseline_mae"),
        F.sqrt(F.avg(model_err * model_err)).alias("model_rmse"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse"),
    )


def model_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return model_accuracy(final_rows(_postings(spark, tables_dir), terms), terms)
