"""Shared training, persistence, scoring and evaluation for the risk models."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from wayledger.scratch import materialize
from wayledger.sources.tables import publish_table

_LOG = logging.getLogger(__name__)
_NUM_HASHED_FEATURES = 4096
# Gradients are summed in task completion order; rounding masks the resulting floating-point nondeterminism.
_SCORE_DECIMALS = 6


def train_and_score(
    examples_df: DataFrame, test_start: datetime, output_dir: str, score_col: str
) -> DataFrame:
    """Train on the examples known before `test_start`, then score all examples with the saved model.

    Each example has a binary `label`, a `features` struct and a `known_at` timestamp for those features.
    The model and a table of its holdout metrics are saved under `output_dir`.
    """
    split = when(col("known_at") < test_start, "train").otherwise("test")
    examples_df = materialize(examples_df.withColumn("data_split", split), "examples")
    fit(examples_df.filter(col("data_split") == "train")).write().overwrite().save(
        f"{output_dir}/model"
    )

    scored_df = score(PipelineModel.load(f"{output_dir}/model"), examples_df)
    metrics_df = publish_table(
        evaluate_holdout(scored_df.filter(col("data_split") == "test")),
        f"{output_dir}/quality",
    )
    _LOG.info("Held-out quality of %s: %s", score_col, metrics_df.first().asDict())
    return scored_df.withColumnRenamed("score", score_col)


def fit(examples_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression, using feature hashing so that null and unseen values need no special handling."""
    train_df = examples_df.select("label", "features.*")
    # Add one featureless example per class so that fitting works with single-class or empty input.
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("label")
    )
    stages = [
        FeatureHasher(
            inputCols=train_df.columns[1:],
            outputCol="vector",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            featuresCol="vector",
            family="binomial",
            regParam=0.002,
            maxIter=50,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.unionByName(prior_df, allowMissingColumns=True)
    )


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Replace the `features` column with `score`, the predicted probability of the positive class."""
    other_cols = [name for name in examples_df.columns if name != "features"]
    predictions_df = model.transform(examples_df.select(*other_cols, "features.*"))
    return predictions_df.select(
        *other_cols,
        F.round(vector_to_array("probability")[1], _SCORE_DECIMALS).alias("score"),
    )


def evaluate_holdout(scored_df: DataFrame) -> DataFrame:
    """Return a single row of ranking (ROC AUC) and calibration metrics."""
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scored_df
    )
    has_both_labels = F.min("label") < F.max("label")
    return scored_df.agg(
        count("*").alias("test_rows"),
        when(has_both_labels, roc_auc).alias("area_under_roc"),
        avg("label").alias("positive_share"),
        avg("score").alias("mean_score"),
        avg((col("score") - col("label")) ** 2).alias("brier_score"),
    )
