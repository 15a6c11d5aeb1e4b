"""Each stage of the corpus pipeline on small tables with odd rows; all texts are made up here."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from surgewatch.llm import main_text, secrets, toxicity

#: Names that the operators use inside, as further columns of the documents.
CLASHING = ["doc", "digest", "print", "line", "at", "rank", "words", "score", "items", "n_hit", "count",
            "blob", "node", "component_id", "removed_runs", "lines", "chosen"]


def prose(seed, sentences=12):
    rng = random.Random(seed)

    def word():
        return "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9)))

    return " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(sentences))


def junk(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(["BUY!!!", "$$$", "||", "#1", "WIN!!!", "%%"]) for _ in range(100))


PASSAGE = prose("passage", 2)
NEAR = prose("near", 60)
#: id: text.  Even ids under 200 are junk, odd ones are prose.
TEXTS = {**{i: prose(i) if i % 2 else junk(i) for i in range(1, 200)},
         301: prose(301) + "\n" + prose("shared"), 302: prose("shared") + "\n" + prose(302),
         303: NEAR, 304: NEAR + " Extra.", 305: prose(305) + " " + PASSAGE, 306: prose(306, 3_000)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of documents, labels and benchmark items."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [*TEXTS.items(), (303, NEAR), (401, None), (402, ""), (None, prose("no id"))]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows],
                                 "doc_id long, text string, n_chars long")
    docs = docs.select("*", *[F.lit("kept").alias(c) for c in CLASHING])
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2) for i in range(1, 150)] + [(None, 1), (7, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [("a", PASSAGE), ("b", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def documents(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def ids(df):
    return sorted(r.doc_id for r in df.where("doc_id IS NOT NULL").select("doc_id").collect())


def test_junk_is_dropped_and_prose_is_kept(spark, documents, tables):
    kept = set(ids(pipeline.drop_low_quality(spark, documents, tables)))
    assert not {i for i in range(2, 200, 2)} & kept
    assert {i for i in TEXTS if i % 2 or i > 300} <= kept


def test_later_copy_of_a_paragraph_is_deleted(spark, documents, tables):
    got = pipeline.drop_copied_lines(spark, documents, tables)
    texts = {r.doc_id: r.text for r in got.where("doc_id > 300").collect()}
    assert texts[301] == TEXTS[301] and texts[302] == prose(302)
    assert texts[306] == TEXTS[306] and texts[401] is None and texts[402] == ""
    assert got.where("n_chars != length(text)").count() == 0


def test_one_document_of_a_near_duplicate_group_stays(spark, documents, tables):
    wanted = documents.where("doc_id > 300 OR doc_id IS NULL")
    assert ids(pipeline.drop_near_duplicates(spark, wanted, tables)) == [
        301, 302, 303, 305, 306, 401]


def test_only_the_document_with_a_benchmark_passage_goes(spark, documents, tables):
    kept = pipeline.drop_contaminated(spark, documents, tables)
    assert ids(documents.exceptAll(kept)) == [305]
    assert kept.count() == documents.count() - 1


def test_every_stage_keeps_the_columns_and_takes_an_empty_table(spark, documents, tables):
    for _, stage in pipeline.STAGES:
        out = stage(spark, documents.limit(0), tables)
        assert out.columns[:len(documents.columns)] == documents.columns and out.count() == 0


def test_whole_run_applies_every_decision(spark, tables):
    rows = {r.doc_id: r for r in pipeline.run(spark, tables).collect()}
    assert rows.keys() & {2, 4, 304, 305} == set() and {1, 3, 301, 302, 303, 306} <= rows.keys()
    assert rows[302].text == prose(302) and len(rows[302].token_ids) > 50
    assert all(rows[1][c] == "kept" for c in CLASHING)


def test_other_operators_take_clashing_names_and_empty_tables(spark, documents, scratch):
    index = toxicity.build_index([], [], toxicity.np.zeros(0), toxicity.np.zeros(0))
    pages = documents.withColumnsRenamed({"text": "html"}).withColumn("url", F.lit(None).cast("string"))
    pages = pages.withColumn("path", F.lit("kept")).withColumn("voted_path", F.lit("kept"))
    for rows in (documents, documents.limit(0)):
        n = rows.count()
        assert secrets.scan(rows, f"{scratch}/ledger-{n}").where("print = 'kept'").count() == n
        assert toxicity.score(rows, index).where("print = 'kept'").count() == n
    for rows in (pages, pages.limit(0)):
        assert main_text.extract(rows).where("voted_path = 'kept'").count() == rows.count()
