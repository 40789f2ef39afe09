"""Classifier that predicts proficiency from projects, for creators with no mastery score."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from blockgauge.catalog import Catalog
from blockgauge.corpus import HAS_BLOCKS, extract_creator_scores
from blockgauge.functions.levels import PROFICIENT, mastery_level
from blockgauge.functions.names import quote_name
from blockgauge.operators.ranks import cliffs_delta
from blockgauge.sources.tables import publish, read_collections
from blockgauge.storage import materialize, resolve_output_folder

log = logging.getLogger(__name__)

# Scored creators whose first project id is divisible by this value form the test set.
HOLDOUT_MODULUS = 5

# Project metrics used as features alongside the smell counts. All are transformed with log1p.
SIZE_METRICS = (
    "PS.bloc",
    "PS.script",
    "PS.sprite",
    "PE.varCount",
    "PE.customBlockCount",
)


def build_creator_features(
    metadata: DataFrame, reports: DataFrame, metrics: DataFrame, creators: DataFrame
) -> DataFrame:
    """Build features, ``role`` and the ``proficient`` label per creator of non-trivial originals.

    ``role`` is ``train`` or ``test``, or ``unscored`` if the creator has no mastery score. The
    feature columns, named ``x_*``, are derived only from the projects' reports and metrics.
    """
    count_cols = [
        quote_name(smell.field, "count")
        for smell in Catalog.from_schema(reports.schema)
    ]
    feature_exprs = [
        f"avg(log1p(greatest({column}, 0)))" for column in (*SIZE_METRICS, *count_cols)
    ]
    feature_exprs += ["ln(count(*))", "max(log1p(PS.bloc))"]
    for nullable_expr in ("MS.total", "if(SO.avg BETWEEN 0 AND 1, SO.avg, null)"):
        feature_exprs += [
            f"zeroifnull(avg({nullable_expr}))",
            f"double(count({nullable_expr}) = 0)",
        ]
    role = (
        when(col("mastery_total").isNull(), "unscored")
        .when(col("first_project") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return (
        metadata.filter("original = _id AND creator IS NOT NULL")
        .join(metrics.filter(f"PS.script > 0 AND {HAS_BLOCKS}"), "_id")
        .join(reports, "_id")
        .groupBy("creator")
        .agg(
            F.min("_id").alias("first_project"),
            *(F.expr(f"{expr} AS x_{i}") for i, expr in enumerate(feature_exprs)),
        )
        .join(extract_creator_scores(creators), "creator", "left")
        .withColumn("role", role)
        .withColumn("proficient", mastery_level(col("mastery_total")) == PROFICIENT)
    )


def fit_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``proficient`` on the features with light L2 regularization."""
    feature_cols = [name for name in train_df.columns if name.startswith("x_")]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.expr("double(proficient)"))
    )


def score_creators(model: PipelineModel | None, features_df: DataFrame) -> DataFrame:
    """Predict each creator's ``probability`` of being proficient, or 0.5 if there is no model."""
    probability = lit(0.5)
    if model is not None:
        features_df = model.transform(features_df)
        probability = vector_to_array("probability")[1]
    return features_df.select(
        "creator", "role", "proficient", probability.alias("probability")
    )


def evaluate_holdout(scores_df: DataFrame) -> DataFrame:
    """Return one row with the test set's class counts and exact area under the ROC curve."""
    test_df = scores_df.filter("role = 'test'")
    return cliffs_delta(test_df, ["role"], "probability", col("proficient")).selectExpr(
        "max(treated) AS proficient",
        "max(controls) AS others",
        "(max(cliffs_delta) + 1) / 2 AS area_under_roc",
    )


def mastery_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the classifier, publish its holdout metrics and score all creators."""
    output_dir = resolve_output_folder(spark, output_dir)
    features_df = materialize(
        build_creator_features(**read_collections(spark, data_dir))
    )
    train_df = features_df.filter("role = 'train'")
    model = None
    if not train_df.isEmpty():
        model = fit_classifier(train_df)
        model.write().overwrite().save(f"{output_dir}/model")
    scores_df = score_creators(model, features_df)
    holdout_metrics = publish(
        evaluate_holdout(scores_df), output_dir, "model_quality"
    ).first()
    log.info(
        "area under the ROC curve on the test creators: %s",
        holdout_metrics.area_under_roc,
    )
    return scores_df
