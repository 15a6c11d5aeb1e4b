"""Confirming candidate pairs with a relevance model, with per-trend fallback.

Every candidate at or above the candidate threshold is put to the model, which may reject even
a score of 1.0.  A trend whose model call failed falls back, for all of its candidates, to the
stricter Jaccard threshold; a trend whose answers are all "no" is uncovered, not a fallback.

Two model forms share one verdict schema
``(query, trend_onset_date, article_id, score, trend_failed, verdict)``:

* ``recorded_verdicts`` reads a table of replies already given (one row per question, with a
  per-trend failure flag).  It is two joins and needs no Python.
* ``callable_verdicts`` calls an injected ``complete(prompts) -> answers`` once per trend.
  Candidates are hash-partitioned and sorted by trend, so each Arrow batch holds whole trends
  or the tail of one; a trend cut by a batch boundary is carried into the next batch, so it is
  asked in one call.  Any exception fails the trend and is logged with it.
  The verdicts are written once to the shared folder (a single evaluation), so later branches
  read them and never call the model again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgewatch.config import DEFAULT_SETTINGS, Settings
from surgewatch.functions.model import parse_verdict, relevance_prompt
from surgewatch.session import materialize

LOG = logging.getLogger("surgewatch.model")

TREND_KEY = ["query", "trend_onset_date"]
PAIR_KEY = ["query", "trend_onset_date", "article_id"]
VERDICT_COLUMNS = PAIR_KEY + ["score", "trend_failed", "verdict"]


def latest_replies(answers: DataFrame) -> DataFrame:
    """One reply per (trend, article): the latest answered_at, then the largest answer_id."""
    w = Window.partitionBy(*PAIR_KEY).orderBy(F.col("answered_at").desc_nulls_last(),
                                               F.col("answer_id").desc_nulls_last())
    return (answers.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(*PAIR_KEY, "answer"))


def failed_trends(answers: DataFrame) -> DataFrame:
    """Trends whose model call failed (any reply row flagged ``failed``)."""
    return answers.where(F.col("failed")).select(*TREND_KEY).distinct() \
        .withColumn("trend_failed", F.lit(True))


#: What ``mark_asked`` notes about both sides of the candidates.
ASKED = ["trend_asked", "trend_failed", "article_asked"]


def mark_asked(trends: DataFrame, articles: DataFrame, answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Note with trends and articles whether ``answers`` holds any reply about them.

    Candidates that carry these notes (``ASKED``) are joined to the replies only if there may be one:
    their number grows with trends times articles, that of the replies need not.
    """
    asked = answers.groupBy(*TREND_KEY).agg(F.bool_or("failed").alias("trend_failed"), F.lit(True).alias("trend_asked"))
    named = answers.select("article_id").distinct().withColumn("article_asked", F.lit(True))
    return (trends.join(asked, TREND_KEY, "left").fillna(False, ["trend_failed", "trend_asked"]),
            articles.join(named, "article_id", "left").fillna(False, ["article_asked"]))


def recorded_verdicts(candidates: DataFrame, answers: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Verdicts of a model whose replies are recorded in ``answers``, with the columns in ``carry``.

    No reply means "no"; the verdict is NULL for the candidates of a failed trend.
    """
    failed = F.coalesce(F.col("trend_failed"), F.lit(False))
    columns = [*PAIR_KEY, "score", failed.alias("trend_failed"),
               F.when(~failed, parse_verdict(F.col("answer"))).alias("verdict"), *carry]
    if not set(ASKED) <= set(candidates.columns):
        return (candidates.select(*PAIR_KEY, "score", *carry)
                .join(latest_replies(answers), PAIR_KEY, "left")
                .join(failed_trends(answers), TREND_KEY, "left")
                .select(*columns))
    open_question = F.col("trend_asked") & F.col("article_asked") & ~F.col("trend_failed")
    return (candidates.where(open_question).join(latest_replies(answers), PAIR_KEY, "left").select(*columns)
            .union(candidates.where(~open_question).withColumn("answer", F.lit(None).cast("string")).select(*columns)))


def candidate_prompts(candidates: DataFrame, articles: DataFrame,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Candidates with the question put to the model about them.

    Candidates that carry the headline and section of their article are not joined to it again.
    """
    fields = ["headline", "primary_section"]
    if not set(fields) <= set(candidates.columns):
        candidates = candidates.join(articles.select("article_id", *fields), "article_id")
    return (candidates
            .withColumn("prompt", relevance_prompt(F.col("query"), F.col("headline"),
                                                   F.col("primary_section"),
                                                   settings.publication, settings.location))
            .select(*PAIR_KEY, "score", "prompt"))


def _ask_in_groups(complete: Callable[[Sequence[str]], Sequence]):
    from surgewatch.functions.verdicts import is_yes

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        prompts = group["prompt"].tolist()
        failed = False
        replies: list = []
        try:
            replies = list(complete(prompts))[:len(prompts)]
            replies += [None] * (len(prompts) - len(replies))
        except Exception:
            failed = True
            LOG.exception("relevance model failed for %r, onset %s", *group.iloc[0][TREND_KEY])
        out = group[PAIR_KEY + ["score"]].copy()
        out["trend_failed"] = failed
        out["verdict"] = None if failed else [is_yes(r) for r in replies]
        return out

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
                carry = None
            if pdf.empty:
                continue
            last = tuple(pdf.iloc[-1][TREND_KEY])
            tail = (pdf["query"] == last[0]) & (pdf["trend_onset_date"] == last[1])
            carry, pdf = pdf[tail], pdf[~tail]
            for _, group in pdf.groupby(TREND_KEY, sort=False):
                yield answer(group)
        if carry is not None and not carry.empty:
            yield answer(carry)

    return run


VERDICT_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("trend_onset_date", T.DateType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("trend_failed", T.BooleanType()),
    T.StructField("verdict", T.BooleanType()),
])


def callable_verdicts(prompts: DataFrame, complete: Callable[[Sequence[str]], Sequence],
                      materialise: bool = True) -> DataFrame:
    """Verdicts from calling ``complete`` with each trend's prompts.

    ``prompts`` carries the pair key, score and prompt (see ``candidate_prompts``).
    """
    clustered = (prompts.repartition(*TREND_KEY)
                 .sortWithinPartitions(*TREND_KEY, "article_id"))
    verdicts = clustered.mapInPandas(_ask_in_groups(complete),
                                     VERDICT_SCHEMA)
    return materialize(verdicts, "model-verdicts") if materialise else verdicts


def confirm_with_fallback(verdicts: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                          carry: Sequence[str] = ()) -> DataFrame:
    """Confirmed pairs: the verdict where the trend's call worked, else score >= fallback."""
    keep = ((~F.col("trend_failed") & F.coalesce(F.col("verdict"), F.lit(False)))
            | (F.col("trend_failed") & (F.col("score") >= settings.fallback_threshold)))
    return (verdicts.where(keep)
            .select(*PAIR_KEY, "score", F.col("trend_failed").alias("via_fallback"), *carry))


def threshold_agreement(candidates: DataFrame, answers: DataFrame,
                        thresholds: Sequence[int] = range(5, 51, 5)) -> DataFrame:
    """How well the keyword score alone repeats the model's replies at each threshold (percent).

    Pairs without a reply text and trends whose call failed are left out.  One aggregate counts
    all thresholds, so each has its row even if no pair was judged.
    """
    judged = (candidates.select(*PAIR_KEY, "score")
              .join(latest_replies(answers).where("answer IS NOT NULL"), PAIR_KEY)
              .join(failed_trends(answers), TREND_KEY, "left_anti")
              .select("score", parse_verdict(F.col("answer")).alias("relevant")))
    counts = judged.agg(F.count_if("relevant").alias("all_relevant"), F.array(*[
        F.struct(F.lit(p).cast("int").alias("threshold_pct"),
                 F.count_if(F.col("score") >= p / 100).alias("n_accepted"),
                 F.count_if((F.col("score") >= p / 100) & F.col("relevant")).alias("n_relevant"))
        for p in thresholds]).alias("rows"))
    return (counts.select("all_relevant", F.inline("rows"))
            .select("threshold_pct", "n_accepted", "n_relevant",
                    F.try_divide("n_relevant", "n_accepted").alias("precision"),
                    F.try_divide("n_relevant", "all_relevant").alias("recall")))


def confirmed_by_model(verdicts: DataFrame) -> DataFrame:
    """Candidates of trends whose call worked and whose verdict is yes."""
    return (verdicts.where(~F.col("trend_failed") & F.col("verdict"))
            .select(*PAIR_KEY, "score"))
