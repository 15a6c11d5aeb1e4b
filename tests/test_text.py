import pytest
from pyspark.sql import functions as F

from surgewatch.functions.text import article_text, jaccard, keyword_tokens, strip_unicode


def tokens(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", keyword_tokens(F.col("t")).alias("k")).orderBy("i").collect()
    return [r.k for r in rows]


def test_stop_words_go_and_case_folds(spark):
    [got] = tokens(spark, ["the Timberwolves beat the Nuggets"])
    assert "timberwolves" in got and "nuggets" in got and "the" not in got


@pytest.mark.parametrize("text,expected", [
    ("Tuesday's late-night U.S. vote", ["late", "night", "tuesday", "vote"]),
    ("Café olé wins", ["wins"]),
    ("covid19 49ers g7 top_story", []),
    ("", []),
    (None, []),
    ("the who", []),
    ("Vote vote VOTE", ["vote"]),
])
def test_token_edge_cases(spark, text, expected):
    assert tokens(spark, [text]) == [expected]


def test_jaccard_identical_disjoint_and_empty(spark):
    df = spark.createDataFrame([
        (["a", "b"], ["a", "b"]), (["a"], ["b"]), ([], ["a"]), (["a", "b", "c"], ["c", "d"]),
    ], "x array<string>, y array<string>")
    got = [r.s for r in df.select(jaccard(F.col("x"), F.col("y")).alias("s")).collect()]
    assert got == [1.0, 0.0, 0.0, 0.25]


def test_article_text_uses_slug_with_hyphens(spark):
    df = spark.createDataFrame([("Big win", "big-win-tonight"), (None, None), ("H", None)],
                               "h string, s string")
    got = [r.t for r in df.select(article_text(F.col("h"), F.col("s")).alias("t")).collect()]
    assert got == ["Big win big win tonight", " ", "H "]


def test_strip_unicode_white_space(spark):
    # Made-up texts with tabs, newlines and no-break spaces around them.
    df = spark.createDataFrame([("\t harbor \n",), (" a b　",), ("x",)], "t string")
    got = [r.s for r in df.select(strip_unicode(F.col("t")).alias("s")).collect()]
    assert got == ["harbor", "a b", "x"]
