"""Classifiers for new articles."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.dates import timestamp_ntz_lit
from starhouse.functions.text import word_count
from starhouse.operators.joins import lookup_join
from starhouse.plans.actions import DECISION_ACTIONS, get_logged_actions
from starhouse.session import materialized
from starhouse.sources.exports import Source
from starhouse.sources.tables import ARTICLES, CATEGORIES

SCORING_START_DATE = date(2025, 7, 1)

# Feature hashing keeps the model size fixed regardless of the number of authors or words.
NUM_DECISION_FEATURES = 2**15
NUM_WORD_FEATURES = 2**16

WEIGHT_PRIOR_PRECISION = (
    4.0  # shrinks the coefficients of rare authors and categories toward zero
)
WORD_SMOOTHING = 0.3


def predict_first_decision(
    spark: SparkSession, source_dir: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the probability that each article created on or after ``scored_from`` is approved at its first decision.

    Trains a logistic regression on length, security level, category, department and author, using the
    articles that were created and first decided before that date. ``was_approved`` is the actual outcome.
    """
    source = Source(spark, source_dir)
    cutoff = timestamp_ntz_lit(scored_from)
    first_decisions_df = (
        get_logged_actions(source, *DECISION_ACTIONS)
        .groupBy("article_id")
        .agg(
            F.min("acted_at").alias("decided_at"),
            F.expr(
                "min_by(action_key = 'approve', struct(acted_at, log_id)) AS was_approved"
            ),
        )
    )
    categorical_cols = ["category_id", "department_id", "user_id"]
    numeric_features = {
        "log_words": F.log(word_count("content_text")),
        "log_level": F.log1p(F.greatest("security_level", F.lit(0))),
    }
    features_df = (
        source[ARTICLES]
        .withColumns(numeric_features)
        .select("article_id", "created_at", *categorical_cols, *numeric_features)
    )
    articles_df = materialized(
        features_df.join(first_decisions_df, "article_id", "left")
    )
    training_df = articles_df.where(
        (F.col("created_at") < cutoff) & (F.col("decided_at") < cutoff)
    )
    scoring_df = articles_df.where(F.col("created_at") >= cutoff)

    num_examples, num_approved = training_df.agg(
        F.count("*"), F.count_if("was_approved")
    ).first()
    if num_approved in (0, num_examples):
        return scoring_df.select(
            "article_id", "was_approved", F.lit(0.5).alias("approval_probability")
        )
    hasher = FeatureHasher(
        numFeatures=NUM_DECISION_FEATURES,
        inputCols=[*categorical_cols, *numeric_features],
        categoricalCols=categorical_cols,
        outputCol="features",
    )
    estimator = LogisticRegression(
        regParam=WEIGHT_PRIOR_PRECISION / num_examples, standardization=False, tol=1e-4
    )
    model = estimator.fit(
        hasher.transform(training_df).withColumn(
            "label", F.col("was_approved").cast("double")
        )
    )
    return model.transform(hasher.transform(scoring_df)).select(
        "article_id",
        "was_approved",
        vector_to_array(F.col("probability"))[1].alias("approval_probability"),
    )


def suggest_article_category(
    spark: SparkSession, source_dir: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Suggest a category for each article created on or after ``scored_from``, based on its title and full text.

    Trains complement naive Bayes, which is robust to class imbalance, on the earlier articles in one
    pass. A suggestion that differs from ``category_id`` indicates that the article may be miscategorised.
    """
    source = Source(spark, source_dir)
    articles_df = source[ARTICLES].withColumn(
        "text", F.concat_ws(" ", "title", "content_text")
    )
    in_scoring_period = F.col("created_at") >= timestamp_ntz_lit(scored_from)
    training_df = lookup_join(
        articles_df.where(~in_scoring_period), source[CATEGORIES], "category_id"
    )
    scoring_df = articles_df.where(in_scoring_period)

    # Safe to collect: the result is bounded by the row count of the category table.
    category_ids = sorted(
        category_id
        for (category_id,) in training_df.select("category_id").distinct().collect()
    )
    if len(category_ids) < 2:
        fallback_category = F.lit(category_ids[0] if category_ids else None).cast(
            "bigint"
        )
        return scoring_df.select(
            "article_id",
            "category_id",
            fallback_category.alias("suggested_category_id"),
        )
    category_array = F.lit(category_ids).cast("array<bigint>")
    featurizer = PipelineModel(
        [
            RegexTokenizer(
                inputCol="text",
                outputCol="words",
                pattern=r"[\p{L}\p{M}\p{N}]+",
                gaps=False,
            ),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=NUM_WORD_FEATURES
            ),
        ]
    )
    label = F.array_position(category_array, F.col("category_id")) - 1
    estimator = NaiveBayes(modelType="complement", smoothing=WORD_SMOOTHING)
    model = estimator.fit(featurizer.transform(training_df).withColumn("label", label))
    suggested_category = category_array[F.col("prediction").cast("int")].alias(
        "suggested_category_id"
    )
    return model.transform(featurizer.transform(scoring_df)).select(
        "article_id", "category_id", suggested_category
    )
