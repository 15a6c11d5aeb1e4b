"""Relevance-model prompt and verdict parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relevance_prompt(query: Column, headline: Column, section: Column,
                     publication: str = "our publication", location: str = "") -> Column:
    """The yes-or-no question about one trend and one article.

    Prompts are data, so quotes and apostrophes are passed through unescaped.
    """
    based = f" based in {location}" if location else ""
    return F.concat(
        F.lit(f"{publication} is a news publication{based}. A reader searched for \""),
        F.coalesce(query, F.lit("")),
        F.lit(f"\". Did {publication} publish an article specifically about this topic?\nHeadline: \""),
        F.coalesce(headline, F.lit("")),
        F.lit("\"\nSection: "),
        F.coalesce(section, F.lit("")),
        F.lit("\nAnswer yes or no."),
    )


def parse_verdict(answer: Column) -> Column:
    """True when the reply, stripped and lower-cased, starts with "yes"; NULL gives false."""
    from surgewatch.functions.text import strip_unicode
    return F.coalesce(F.lower(strip_unicode(answer)).startswith("yes"), F.lit(False))
