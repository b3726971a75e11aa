"""Logistic regression risk models over categorical features, and their evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tenure.model.tables import Table
from tenure.sources.scratch import materialize

MODEL_QUALITY = Table(
    "model_quality",
    "model string, measure string, value double",
    key=("model", "measure"),
)

_NUM_HASHED_FEATURES = 2**18


def with_risk_score(
    df: DataFrame, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add a `risk` column to `df`: the probability of `label_col` from a model fitted on `train_df`.

    Training rows are aggregated into counts per feature combination in one pass, so the solver
    iterates over those counts only. Feature hashing lets every value get a weight regardless of
    cardinality, and regularization shrinks the weights of rare values towards 0. One featureless
    example per class keeps the model defined when the training data is empty or has a single class.
    """
    tokens = expr(
        "array("
        + ", ".join(
            f"concat_ws('=', '{name}', string({name}))" for name in feature_cols
        )
        + ")"
    )
    prior_df = df.sparkSession.sql(
        "SELECT array('') AS traits, explode(array(0D, 1D)) AS label"
    )
    counts_df = materialize(
        train_df.select(
            tokens.alias("traits"), col(label_col).cast("double").alias("label")
        )
        .unionByName(prior_df)
        .groupBy("traits", "label")
        .agg(count("*").alias("examples"))
        .sortWithinPartitions("traits", "label")
    )
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    reg_param = 1 / counts_df.agg(F.sum("examples")).first()[0]
    estimator = LogisticRegression(
        weightCol="examples", regParam=reg_param, standardization=False, tol=1e-5
    )
    scored_df = estimator.fit(hasher.transform(counts_df)).transform(
        hasher.transform(df.withColumn("traits", tokens))
    )
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("risk")
    )


def evaluate_risk_scores(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the number of `cases`, ROC AUC, mean risk and observed positive rate.

    AUC is computed on risks rounded to three decimals, so the curve has at most 1,001 points.
    """
    score_bins = scored_df.groupBy(F.round("risk", 3).alias("score")).agg(
        expr(f"double(count_if({label_col})) AS positives"),
        expr(f"double(count_if(NOT {label_col})) AS negatives"),
        F.sum("risk").alias("risk"),
    )
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(score, positives, negatives))),
        struct(0D AS pairs, 0D AS negatives),
        (below, point) -> struct(
            below.pairs + point.positives * (below.negatives + point.negatives / 2) AS pairs,
            below.negatives + point.negatives AS negatives)).pairs"""
    return score_bins.selectExpr(
        "coalesce(sum(positives + negatives), 0) AS cases",
        f"try_divide({concordant_pairs}, sum(positives) * sum(negatives)) AS auc",
        "sum(risk) / sum(positives + negatives) AS mean_risk",
        "sum(positives) / sum(positives + negatives) AS observed_share",
    )


def unpivot_metrics(metrics_df: DataFrame, model_name: str) -> DataFrame:
    """Unpivot a single row of metrics into MODEL_QUALITY rows."""
    return metrics_df.withColumn("model", lit(model_name)).unpivot(
        "model", metrics_df.columns, "measure", "value"
    )
