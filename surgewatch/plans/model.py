"""Entry points of model confirmation, using the recorded replies as the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import Settings
from surgewatch.functions.model import parse_verdict as parse_verdict_expr
from surgewatch.operators import confirm, matching
from surgewatch.plans.common import open_tables, settings_or_default
from surgewatch.plans.coverage import candidates_of, eligible_of, trends_of
from surgewatch.plans.sql_fragments import ARTICLES, MATCHING, MODEL_VERDICTS, SERIES, with_ctes


def parse_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recorded reply read as a yes-or-no verdict."""
    return open_tables(spark, tables_dir).model_answers().select(
        "answer_id", parse_verdict_expr(F.col("answer")).alias("verdict"))


def relevance_prompt(spark: SparkSession, tables_dir: str,
                     settings: Settings | None = None) -> DataFrame:
    """The question put to the model for each candidate pair."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    candidates = candidates_of(t, s, carry=["headline", "primary_section"])
    return (confirm.candidate_prompts(candidates, eligible_of(t, s), s)
            .select("query", "trend_onset_date", "article_id", "prompt"))


def verdicts_of(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    answers = t.model_answers()
    trends, articles = confirm.mark_asked(trends_of(t, s), eligible_of(t, s), answers)
    candidates = matching.similarity_candidates(matching.matchable_trends(trends, s), articles, s, carry=confirm.ASKED)
    return confirm.recorded_verdicts(candidates, answers)


def model_confirm(spark: SparkSession, tables_dir: str,
                  settings: Settings | None = None) -> DataFrame:
    """Every candidate with its trend's failure flag and the model's verdict."""
    return verdicts_of(spark, tables_dir, settings)


def confirmed_candidates(spark: SparkSession, tables_dir: str,
                         settings: Settings | None = None) -> DataFrame:
    """Candidates the model answered yes to, in trends whose call worked."""
    return confirm.confirmed_by_model(verdicts_of(spark, tables_dir, settings))


def confirm_with_fallback(spark: SparkSession, tables_dir: str,
                          settings: Settings | None = None) -> DataFrame:
    """Matches decided by the model, or by the 0.15 threshold for trends whose call failed."""
    s = settings_or_default(settings)
    return confirm.confirm_with_fallback(verdicts_of(spark, tables_dir, s), s)


# Plain-SQL statements, with model_answers standing in for the model.
_BASE = with_ctes(SERIES, ARTICLES, MATCHING, MODEL_VERDICTS)

PARSE_VERDICT_SQL = """SELECT answer_id,
  coalesce(starts_with(lower(trim(answer, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'yes'), false) AS verdict
FROM model_answers"""
RELEVANCE_PROMPT_SQL = with_ctes(SERIES, ARTICLES, MATCHING) + """SELECT query, trend_onset_date, article_id,
  'our publication is a news publication. A reader searched for "' || query
  || '". Did our publication publish an article specifically about this topic?' || chr(10)
  || 'Headline: "' || coalesce(headline, '') || '"' || chr(10)
  || 'Section: ' || coalesce(primary_section, '') || chr(10) || 'Answer yes or no.' AS prompt
FROM candidates"""
MODEL_CONFIRM_SQL = _BASE + "SELECT * FROM verdicts"
CONFIRMED_CANDIDATES_SQL = _BASE + """SELECT query, trend_onset_date, article_id, score
FROM verdicts WHERE NOT trend_failed AND verdict"""
CONFIRM_WITH_FALLBACK_SQL = _BASE + """SELECT query, trend_onset_date, article_id, score,
       trend_failed AS via_fallback
FROM verdicts WHERE (NOT trend_failed AND verdict) OR (trend_failed AND score >= 0.15)"""
