"""CMS articles: publish-time parsing, the lookback scan, eligibility and keyword tokens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.config import DEFAULT_SETTINGS, Settings
from surgewatch.functions.text import article_text, keyword_tokens
from surgewatch.functions.times import day_text, parse_instant, utc_day

ARTICLE_COLUMNS = ["article_id", "headline", "dek", "url_slug", "display_date",
                   "primary_section", "author_bylines", "canonical_url"]


def normalize_times(articles: DataFrame) -> DataFrame:
    """ISO 8601 publish text -> UTC instant, its UTC date and that date as yyyy-MM-dd."""
    return (articles
            .select("article_id", parse_instant(F.col("display_date")).alias("display_instant"))
            .withColumn("display_day", utc_day(F.col("display_instant")))
            .withColumn("display_day_text", day_text(F.col("display_day"))))


def article_scan(articles: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Articles whose parsed publish instant is on or after today - 120 days, 00:00 UTC.

    ``display_date`` becomes the parsed instant; NULL or unparseable times drop out.
    """
    cutoff = settings.midnight(settings.today - dt.timedelta(days=settings.article_lookback_days))
    parsed = articles.withColumn("display_date", parse_instant(F.col("display_date")))
    return parsed.where(F.col("display_date") >= F.lit(cutoff)).select(*ARTICLE_COLUMNS,
                                                                        "published_status")


def eligible_articles(scanned: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Published, headlined, non-evergreen articles.

    Status and section compare exactly (case and padding matter); a NULL section is dropped,
    an empty headline passes.
    """
    return (scanned
            .where((F.col("published_status") == "PUBLISHED")
                   & F.col("headline").isNotNull()
                   & F.col("primary_section").isNotNull()
                   & ~F.col("primary_section").isin(*settings.evergreen_sections))
            .select(*ARTICLE_COLUMNS))


def with_article_tokens(articles: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``tokens`` (from the headline plus the slug; ``dek`` is not used) and ``n_tokens``."""
    return (articles
            .withColumn("tokens", keyword_tokens(article_text(F.col("headline"), F.col("url_slug")),
                                                 settings.stop_words))
            .withColumn("n_tokens", F.size("tokens")))


def article_tokens(articles: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """(article_id, tokens, n_tokens) for each article."""
    return with_article_tokens(articles, settings).select("article_id", "tokens", "n_tokens")
