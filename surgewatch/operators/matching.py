"""Matching trends to articles: publish window, keyword similarity and gap rows.

The similarity join is an inverted-index join (one row per token on each side, equi-joined on
the token) instead of a theta join that scores every trend against every article: a pair with
a positive score must share a token.  The token key is extended by a 7-day bucket of the
article's publish day; a trend's window of 7 days before to 14 days after onset touches at most
four buckets, so a trend row is copied at most four times while a frequent token is split by
week.  The exact window bounds are a residual filter, together with a size filter: a score of
at least t needs t * |b| <= |a| and t * |a| <= |b|.  Both sides bring their whole token set, so a
pair is scored where it meets and kept under its first shared token only.  Pairs are never shuffled
to be scored: their number grows with trends times articles, that of the terms only with the input.
Where only the coverage of a trend matters, ``with_coverage`` finds it without making pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgewatch.config import DEFAULT_SETTINGS, NO_COVERAGE, Settings
from surgewatch.functions.numeric import (MICROS_PER_DAY, gap_hours, gap_status, onset_micros,
                                          round_half_even_exact)
from surgewatch.functions.text import jaccard, jaccard_from_counts, keyword_tokens
from surgewatch.operators.articles import with_article_tokens
from surgewatch.sources.tables import GAP_COLUMNS

TREND_KEY = ["query", "trend_onset_date"]
PAIR_KEY = ["query", "trend_onset_date", "article_id"]
BUCKET_DAYS = 7


def query_tokens(queries: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """(query, tokens, n_tokens) for each row of ``queries``."""
    return (queries
            .withColumn("tokens", keyword_tokens(F.col("query"), settings.stop_words))
            .withColumn("n_tokens", F.size("tokens")))


def matchable_trends(trends: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Trends whose query has at least one keyword token, with the tokens and their count."""
    return query_tokens(trends, settings).where(F.col("n_tokens") > 0)


def _window_bounds(settings: Settings) -> tuple[Column, Column]:
    start = onset_micros(F.col("trend_onset_date")) - F.lit(settings.days_before_onset * MICROS_PER_DAY)
    end = onset_micros(F.col("trend_onset_date")) + F.lit(settings.days_after_onset * MICROS_PER_DAY)
    return start, end


def _in_window(settings: Settings) -> Column:
    start, end = _window_bounds(settings)
    published = F.unix_micros(F.col("display_date"))
    return (published >= start) & (published <= end)


def publish_window_join(trends: DataFrame, articles: DataFrame,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every (trend, article) with onset 00:00 - 7 days <= published <= onset 00:00 + 14 days.

    The range condition becomes an equi-join on the publish day: each trend lists the days its
    window touches (22), each article has one day, and the exact bounds are a residual filter.
    Output: the trend key, article_id, display_date and the unrounded gap in hours.
    """
    trend_days = trends.select(
        *TREND_KEY,
        F.explode(F.sequence(F.date_sub("trend_onset_date", settings.days_before_onset),
                             F.date_add("trend_onset_date", settings.days_after_onset)))
        .alias("day"))
    article_days = articles.select("article_id", "display_date",
                                   F.to_date("display_date").alias("day"))
    return (trend_days.join(article_days, "day")
            .where(_in_window(settings))
            .select(*TREND_KEY, "article_id", "display_date",
                    gap_hours(F.col("display_date"), F.col("trend_onset_date"))
                    .alias("gap_hours_raw")))


def window_pair_scores(matchable: DataFrame, articles: DataFrame,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Jaccard score of every pair in the publish window, zero scores included."""
    pairs = publish_window_join(matchable, articles, settings)
    a_tok = with_article_tokens(articles, settings).select("article_id",
                                                          F.col("tokens").alias("a_tokens"))
    t_tok = matchable.select(*TREND_KEY, F.col("tokens").alias("q_tokens"))
    return (pairs.join(t_tok, TREND_KEY).join(a_tok, "article_id")
            .select(*PAIR_KEY, "gap_hours_raw",
                    jaccard(F.col("q_tokens"), F.col("a_tokens")).alias("score")))


def _bucket(day: Column) -> Column:
    return F.floor(F.unix_date(day) / BUCKET_DAYS)


def _window_buckets(settings: Settings) -> Column:
    """One row per bucket that a trend's publish window touches."""
    return F.explode(F.sequence(_bucket(F.date_sub("trend_onset_date", settings.days_before_onset)),
                                _bucket(F.date_add("trend_onset_date", settings.days_after_onset))))


def _article_terms(articles: DataFrame, settings: Settings, *carry: str) -> DataFrame:
    """One row per article and keyword token, with all tokens of the article."""
    return (with_article_tokens(articles, settings)
            .select(*carry, "display_date", F.col("tokens").alias("article_tokens"),
                    F.explode("tokens").alias("token"), _bucket(F.to_date("display_date")).alias("bucket")))


def _best_score(shared: Column, size_a: Column, size_b: Column) -> Column:
    """Upper bound of the score of two sets that share at most ``shared`` tokens.

    It is divided like the score itself, so a score equal to a threshold passes with its bound.
    """
    most = F.least(shared, size_a, size_b)
    return most / (size_a + size_b - most)


def pairs_sharing_words(trends: DataFrame, articles: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                        carry: Sequence[str] = (), fits: Column | None = None) -> DataFrame:
    """Pairs in the publish window with a keyword token in common, each once, with ``shared`` tokens.

    ``trends`` have ``query_tokens`` and keep all their columns; articles bring ``article_tokens`` and those
    named in ``carry``.  ``fits`` drops pairs before their tokens are compared; it may use ``place``, the
    position of the first shared token among ``query_tokens``.
    """
    trend_terms = (trends.select("*", F.posexplode("query_tokens").alias("place", "token"))
                   .withColumn("bucket", _window_buckets(settings)))
    article_terms = _article_terms(articles, settings, "article_id", *carry)
    near = _in_window(settings) if fits is None else _in_window(settings) & fits
    shared = F.array_intersect("query_tokens", "article_tokens")
    return (trend_terms.join(article_terms, ["token", "bucket"])
            .where(near & (F.when(near, shared[0]) == F.col("token")))
            .drop("place").withColumn("shared", shared))


def similarity_candidates(matchable: DataFrame, articles: DataFrame,
                          settings: Settings = DEFAULT_SETTINGS,
                          threshold: float | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Pairs in the publish window with Jaccard score >= threshold (default 0.05).

    Output: trend key, article_id, display_date, shared_tokens, score (unrounded), and the columns named
    in ``carry``: columns of the trends or the articles, or ``query_tokens`` and ``article_tokens``.
    """
    threshold = settings.candidate_threshold if threshold is None else threshold
    if threshold <= 0:
        raise ValueError("the token join needs a positive score threshold")
    of_trends = [c for c in carry if c in matchable.columns]
    of_articles = [c for c in carry if c not in (*of_trends, "query_tokens", "article_tokens")]
    # Tokens before the first shared one are not shared: pairs that can't reach the threshold any more
    # are dropped before their tokens are compared (exact).
    a, b = F.size("query_tokens"), F.size("article_tokens")
    return (pairs_sharing_words(matchable.select(*TREND_KEY, *of_trends, F.col("tokens").alias("query_tokens")),
                                articles, settings, of_articles, _best_score(a - F.col("place"), a, b) >= threshold)
            .withColumn("shared_tokens", F.size("shared"))
            .withColumn("score", jaccard_from_counts(F.col("shared_tokens"), a, b))
            .where(F.col("score") >= threshold)
            .select(*PAIR_KEY, "display_date", "shared_tokens", "score", *carry))


def with_coverage(matchable: DataFrame, articles: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Matchable trends with ``covered``: whether any article matches them without a model.

    Each word of a trend looks for one such article and stops there, so no pairs are made.  Trends of the same
    words and onset are looked up once, by the words that the fewest articles use: a word is skipped
    where it and the more frequent ones left could not reach the threshold together.
    """
    threshold = max(settings.candidate_threshold, settings.fallback_threshold)
    if threshold <= 0:
        raise ValueError("the token join needs a positive score threshold")
    article_terms = _article_terms(articles, settings).withColumnsRenamed({"token": "article_token", "bucket": "article_bucket"})
    used = article_terms.groupBy(F.col("article_token").alias("token")).agg(F.count(F.lit(1)).alias("n_articles"))
    sought = ["trend_onset_date", "tokens"]
    trend_terms = (matchable.select(*sought).distinct()
                   .select("*", F.explode("tokens").alias("token")).join(used, "token")
                   .groupBy(*sought).agg(F.array_sort(F.collect_list(F.struct("n_articles", "token"))).alias("words"))
                   .select(*sought, F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word"))
                   .select(*sought, (F.col("n_words") - F.col("place")).alias("words_left"), F.col("word.token").alias("token"),
                           _window_buckets(settings).alias("bucket")))
    a, b = F.size("tokens"), F.size("article_tokens")
    shared = F.size(F.array_intersect("tokens", "article_tokens"))
    found = trend_terms.join(
        article_terms,
        (F.col("token") == F.col("article_token")) & (F.col("bucket") == F.col("article_bucket")) & _in_window(settings)
        & (_best_score(F.col("words_left"), a, b) >= threshold) & (jaccard_from_counts(shared, a, b) >= threshold),
        "left_semi").select(*sought).distinct().withColumn("covered", F.lit(True))
    return matchable.join(found, sought, "left").fillna(False, ["covered"])


def jaccard_only_matches(candidates: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Without a model, candidates whose unrounded score reaches the fallback threshold."""
    return candidates.where(F.col("score") >= settings.fallback_threshold)


def _article_fields(articles: DataFrame) -> DataFrame:
    return articles.select("article_id", "headline", "primary_section", "author_bylines",
                           "canonical_url", F.col("display_date").alias("publish_date"))


def _gap_columns(covered: Column) -> list[Column]:
    gap_raw = gap_hours(F.col("publish_date"), F.col("trend_onset_date"))
    return [
        "query", "trend_onset_date", "spike_ratio", "peak_impressions",
        F.col("article_id").cast("string").alias("article_id"),
        "headline", "primary_section", "author_bylines", "canonical_url", "publish_date",
        round_half_even_exact(gap_raw, 1).alias("gap_hours"),
        F.when(covered, round_half_even_exact(F.col("score"), 3)).otherwise(F.lit(0.0))
        .alias("match_score"),
        F.when(covered, gap_status(gap_raw)).otherwise(F.lit(NO_COVERAGE)).alias("gap_status"),
    ]


def matched_gap_rows(confirmed: DataFrame, trends: DataFrame, articles: DataFrame) -> DataFrame:
    """Shape confirmed pairs (trend key, article_id, score) into the 13 gap columns.

    gap_hours is rounded to 1 place and match_score to 3, both as Python rounds; the status
    comes from the unrounded gap.  The pairs meet the wide article columns last, so that these are
    not shuffled once per pair.
    """
    trend_cols = trends.select(*TREND_KEY, "spike_ratio", "peak_impressions")
    rows = (confirmed.select(*PAIR_KEY, "score")
            .join(trend_cols, TREND_KEY)
            .join(_article_fields(articles), "article_id"))
    return rows.select(*_gap_columns(F.lit(True)))


def gap_rows(matchable: DataFrame, confirmed: DataFrame, articles: DataFrame) -> DataFrame:
    """Matched and no-coverage rows in one pass: a left join from the matchable trends to their
    confirmed pairs, and from there to the wide article fields, which so are not shuffled once per
    pair.  A trend without a pair keeps one row with NULL article fields, score 0.0 and status
    no_coverage."""
    rows = (matchable.select(*TREND_KEY, "spike_ratio", "peak_impressions")
            .join(confirmed.select(*PAIR_KEY, "score"), TREND_KEY, "left")
            .join(_article_fields(articles), "article_id", "left"))
    return rows.select(*_gap_columns(F.col("article_id").isNotNull()))


def uncovered_trends(matchable: DataFrame, confirmed: DataFrame) -> DataFrame:
    """One no_coverage row per matchable trend without a confirmed pair."""
    missing = matchable.join(confirmed.select(*TREND_KEY).distinct(), TREND_KEY, "left_anti")
    return missing.select(
        "query", "trend_onset_date", "spike_ratio", "peak_impressions",
        *[F.lit(None).cast("string").alias(c) for c in
          ("article_id", "headline", "primary_section", "author_bylines", "canonical_url")],
        F.lit(None).cast("timestamp").alias("publish_date"),
        F.lit(None).cast("double").alias("gap_hours"),
        F.lit(0.0).alias("match_score"),
        F.lit(NO_COVERAGE).alias("gap_status"))


def gap_table_union(matched: DataFrame, uncovered: DataFrame) -> DataFrame:
    """Matched rows then no-coverage rows, by column name, duplicates kept."""
    return matched.select(*GAP_COLUMNS).unionByName(uncovered.select(*GAP_COLUMNS))


def match_coverage(trends: DataFrame, articles: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                   confirm=None, carry: Sequence[str] = ()) -> DataFrame:
    """Trends x eligible articles -> the gap rows of one run (``gap_rows``).

    ``confirm`` maps the candidate pairs, with the columns in ``carry``, to the confirmed ones; by
    default the stricter Jaccard threshold decides (no model).
    """
    matchable = matchable_trends(trends, settings)
    threshold = settings.candidate_threshold
    if confirm is None:
        threshold = max(threshold, settings.fallback_threshold)
    candidates = similarity_candidates(matchable, articles, settings, threshold, carry)
    confirmed = (jaccard_only_matches(candidates, settings) if confirm is None
                 else confirm(candidates))
    return gap_rows(matchable, confirmed, articles)
