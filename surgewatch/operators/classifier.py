"""A relevance classifier learned from the model's recorded replies.

Each reply about a (trend, article) pair becomes a labelled example (yes = relevant).  Features
are the pair's keyword overlap and timing -- Jaccard score, shared tokens, both set sizes, the
share of the query's tokens found in the article, the signed and absolute publishing gap -- plus
the article's section.  A logistic regression is fitted with Spark ML (distributed gradient
aggregation), so the model can rank candidate pairs without calling the relevance model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.numeric import gap_hours

PAIR_KEY = ["query", "trend_onset_date", "article_id"]
NUMERIC_FEATURES = ["score", "shared_tokens", "n_query_tokens", "n_article_tokens",
                    "query_coverage", "gap", "abs_gap"]


def pair_features(pairs: DataFrame, query_tokens: DataFrame, articles: DataFrame) -> DataFrame:
    """Features of (trend key, article_id) pairs.

    ``query_tokens`` has (query, tokens); ``articles`` has article_id, display_date,
    primary_section and tokens.
    """
    q = query_tokens.select("query", F.col("tokens").alias("q_tokens"))
    a = articles.select("article_id", "display_date", "primary_section",
                        F.col("tokens").alias("a_tokens"))
    return features_of(pairs.join(q, "query").join(a, "article_id"), pairs.columns)


def features_of(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` and features of pairs that carry both token sets, the publish time and the section."""
    shared = F.size(F.array_intersect("q_tokens", "a_tokens"))
    union = F.size(F.array_union("q_tokens", "a_tokens"))
    g = gap_hours(F.col("display_date"), F.col("trend_onset_date"))
    return joined.select(
        *columns,
        F.when(union > 0, shared / union).otherwise(0.0).alias("score"),
        shared.cast("double").alias("shared_tokens"),
        F.size("q_tokens").cast("double").alias("n_query_tokens"),
        F.size("a_tokens").cast("double").alias("n_article_tokens"),
        F.when(F.size("q_tokens") > 0, shared / F.size("q_tokens")).otherwise(0.0)
        .alias("query_coverage"),
        F.coalesce(g, F.lit(0.0)).alias("gap"),
        F.abs(F.coalesce(g, F.lit(0.0))).alias("abs_gap"),
        F.when(F.coalesce(F.trim("primary_section"), F.lit("")) == "", F.lit("(none)"))
        .otherwise(F.col("primary_section")).alias("section"))


def relevance_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="section", outputCol="section_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["section_idx"], outputCols=["section_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["section_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit_relevance(examples: DataFrame) -> PipelineModel:
    """Fit on labelled pair features (column ``label`` 1.0 for yes)."""
    return relevance_pipeline().fit(examples)


def held_out_auc(model: PipelineModel, examples: DataFrame) -> float:
    """Area under the ROC curve of ``model`` on held-out ``examples``; NaN when the held-out
    examples do not hold both classes."""
    classes = examples.select("label").distinct().limit(2).count()
    if classes < 2:
        return float("nan")
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(examples))


def score_pairs(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Candidate pairs with the probability of a yes and the 0.5-threshold prediction."""
    scored = model.transform(features)
    return scored.select(*PAIR_KEY, "score",
                         vector_to_array("probability")[1].alias("p_relevant"),
                         (F.col("prediction") == 1.0).alias("predicted_relevant"))
