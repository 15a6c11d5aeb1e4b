"""Keyword tokens and the Jaccard score.

A word is a maximal run of Unicode letters, digits or underscores.  A keyword token is a whole
word made only of a-z, at least two long, that is not a stop word.  So ``covid19``,
``top_story`` and ``café`` give nothing while ``tuesday's`` gives ``tuesday``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgewatch.config import STOP_WORDS

# A lower-case ASCII word of two or more letters with no letter, digit or underscore on
# either side, i.e. a whole word in the Unicode sense.
TOKEN_PATTERN = r"(?<![\p{L}\p{N}_])[a-z]{2,}(?![\p{L}\p{N}_])"


def keyword_tokens(text: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Distinct keyword tokens of ``text``, sorted; the empty array for NULL or empty text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    stops = F.array(*[F.lit(w) for w in stop_words]).cast("array<string>")
    return F.array_sort(F.array_except(words, stops))


def article_text(headline: Column, url_slug: Column) -> Column:
    """Headline, a space, then the slug with hyphens as spaces; NULL parts count as empty."""
    return F.concat(F.coalesce(headline, F.lit("")), F.lit(" "),
                    F.translate(F.coalesce(url_slug, F.lit("")), "-", " "))


def jaccard(tokens_a: Column, tokens_b: Column) -> Column:
    """|shared| / |union| of two token sets; 0.0 when either set is empty."""
    shared = F.size(F.array_intersect(tokens_a, tokens_b))
    union = F.size(F.array_union(tokens_a, tokens_b))
    return F.when((F.size(tokens_a) == 0) | (F.size(tokens_b) == 0), F.lit(0.0)) \
        .otherwise(shared / union)


def jaccard_from_counts(shared: Column, size_a: Column, size_b: Column) -> Column:
    """The same score from the count of shared tokens and both set sizes."""
    return F.when((size_a == 0) | (size_b == 0), F.lit(0.0)) \
        .otherwise(shared / (size_a + size_b - shared))


# Unicode white space as Python's str.strip() sees it: Java's \s, the Z separators, the
# information separators 0x1C-0x1F and NEL.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break space...)."""
    return F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")
