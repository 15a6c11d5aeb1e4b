"""Clicks of articles against what is normal at the same place in the search results."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.operators.audience import page_article


def falling_rates(impressions: list[int], clicks: list[int]) -> list[float]:
    """The never rising click rates closest to the observed ones, weighted by impressions.

    Neighbouring places whose rates would rise are pooled until none does.
    """
    pools: list[list[int]] = []
    for seen, clicked in zip(impressions, clicks):
        pools.append([seen, clicked, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] < pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    return [clicked / seen for seen, clicked, n in pools for _ in range(n)]


def click_appeal(facts: DataFrame, articles: DataFrame) -> DataFrame:
    """Impressions, clicks and expected clicks of each article that searchers saw.

    There is one total per place in the results, so all places fit in one small group.
    """
    seen = (facts.where(F.col("clicks").isNotNull() & (F.col("impressions") > 0) & (F.col("position") >= 1))
            .groupBy(page_article(F.col("page")).alias("article"), F.floor("position").alias("place"))
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")).where("article <> ''"))
    known = articles.select("article_id", "headline", F.lower("article_id").alias("article"))
    used = seen.join(known.select("article").distinct(), "article", "left_semi")

    def fitted(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        rates = falling_rates(table["impressions"].to_pylist(), table["clicks"].to_pylist())
        return pa.table({"place": table["place"], "rate": pa.array(rates, pa.float64())})

    rates = (used.groupBy("place").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
             .withColumn("all", F.lit(1)).groupBy("all").applyInArrow(fitted, "place long, rate double"))
    expected = F.sum(F.col("impressions") * F.col("rate"))
    return (used.join(rates, "place").groupBy("article")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), expected.alias("expected_clicks"))
            .join(known, "article")
            .select("article_id", "headline", "impressions", "clicks", "expected_clicks",
                    F.when(F.col("expected_clicks") > 0, F.col("clicks") / F.col("expected_clicks")).alias("click_index")))
