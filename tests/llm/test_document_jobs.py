"""The document jobs against brute force, exact round trips and held-out labels.

All texts, secrets and pages here are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
import tiktoken

from surgewatch.llm import (decontamination, line_duplicates, main_text, near_duplicates,
                            nearest_codes, quality, secrets, substring_duplicates, tokenizer, toxicity)
from surgewatch.llm.queries import quality_scores, toxicity_scores, vocabulary

DOCS = "doc_id long, text string, print string"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abdeiklmnorstuv") for _ in range(rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, missing values, and a column that clashes with outputs."""
    passage, other = " ".join(words(1, 60)), " ".join(words(2, 300))
    rows = [(1, passage), (2, "intro\n" + passage + "\nend"), (3, other), (4, other), (4, other),
            (5, other + " more"), (6, None), (7, ""), (8, "é" * 400), (None, passage), (9, "a b"),
            (10, "x\n" * 3000 + passage)]
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], DOCS)


def test_tokens_match_the_public_library_and_decode_back(spark):
    ranks = vocabulary()
    public = tiktoken.Encoding("own", pat_str=tokenizer.SPLIT_PATTERN, mergeable_ranks=ranks,
                               special_tokens={})
    rng = random.Random(3)
    texts = ["", "a" * 3000, " " * 999, "don't we'll", "日本語😀" * 50] + [
        "".join(rng.choice("ab c1.é\n-='ſ") for _ in range(rng.randint(1, 300))) for _ in range(200)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, text string")
    for r in tokenizer.decode(tokenizer.encode(df, ranks), ranks).collect():
        assert r.token_ids == public.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "")


def test_secrets_are_found_once_per_blob_and_joined_to_all_rows(spark, docs, scratch):
    key = "AKIA" + "Z" * 16
    rows = spark.createDataFrame([(1, f'Token: "abc123def" {key}'), (2, f'Token: "abc123def" {key}'),
                                  (3, "password=short"), (4, None)], "doc_id long, text string")
    ledger = os.path.join(scratch, "ledger")
    got = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings]
           for r in secrets.scan(rows, ledger).collect()}
    assert got[1] == got[2] == [("assign", 0, 17), ("access", 19, 39)]
    assert got[3] == got[4] == []
    before = spark.read.parquet(ledger).count()
    assert secrets.scan(rows, ledger).count() == 4
    assert spark.read.parquet(ledger).count() == before == 9
    assert secrets.scan(docs, ledger).count() == docs.count()


def test_strings_of_earlier_documents_are_removed(docs):
    got = substring_duplicates.remove_copies(docs)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    want = []
    for doc, text in rows:
        earlier = {t[i:i + 50] for d, t in rows for i in range(len(t) - 49)
                   if doc is not None and (d is None or d < doc)}
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if text[i:i + 50] in earlier:
                gone[i:i + 50] = True
        want.append((doc, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    assert sorted(((r.doc_id, bytes(r.kept)) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_later_copies_of_line_runs_are_deleted(docs):
    rows = line_duplicates.remove_copied_lines(docs).collect()
    got = {(r.doc_id, r.text) for r in rows}
    assert len(rows) == docs.count() and {r["print"] for r in rows} == {"kept"}
    assert {(1, ""), (2, "intro\nend"), (4, ""), (6, None), (7, "")} <= got
    assert next(t for d, t in got if d is None) != "" and next(t for d, t in got if d == 3) != ""


def test_words_of_lines_are_counted_without_indentation_and_in_scripts_without_spaces(spark):
    chinese = "\n".join("这是一个没有空格的很长的句子" + c for c in "甲乙丙丁戊")
    thai = "ประโยคนี้ไม่มีช่องว่างระหว่างคำ" * 5
    code = " " * 24 + "}\n" + "        return None\n\t\t}\n" + "\r\n" * 30
    texts = [chinese, thai, code, chinese, thai, code]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_duplicates.remove_copied_lines(df).collect()}
    assert [got[i] for i in range(6)] == [chinese, thai, code, "", "", code]


def test_near_duplicates_are_grouped_within_two_bits(spark, docs):
    base = near_duplicates.fingerprint(" ".join(words(5, 200)))
    prints = [base, base ^ 3, base ^ (1 << 40), base ^ (7 << 20), ~base]
    links = near_duplicates.linked_prints(spark.createDataFrame([(p,) for p in prints], "print long"))
    linked = {x for r in links.collect() for x in r}
    assert linked == {base, base ^ 3, base ^ (1 << 40)}
    rng = random.Random(8)
    pairs = np.array([[x, x ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63))]
                      for x in (rng.getrandbits(63) for _ in range(500))], np.int64)
    keys = near_duplicates.fuzzy_keys(np.ascontiguousarray(pairs.reshape(-1)))
    assert all(len(np.intersect1d(a, b)) for a, b in zip(keys[::2], keys[1::2]))
    groups = {r.doc_id: r.component_id for r in near_duplicates.membership(docs).collect()}
    assert groups[3] == groups[4] == 3 and groups[6] == groups[7] == 6


def test_one_row_of_each_near_duplicate_group_is_kept(spark):
    a, b, c, d = (" ".join(words(seed, 80)) for seed in (21, 22, 23, 24))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (4, d), (3, d)]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (0, b), (3, c), (3, d)])


def test_benchmark_windows_are_found(spark, docs):
    text = words(1, 60)
    items = spark.createDataFrame([(1, " ".join(text[5:25]).upper()), (2, "a b"), (3, None), (4, "zz")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]))
           for r in decontamination.contamination(docs, items).collect()}
    assert {(1, 60, 20, ("1",)), (9, 2, 2, ("2",)), (6, 0, 0, ()), (None, 60, 20, ("1",))} <= got
    empty = decontamination.contamination(docs, items.limit(0))
    assert empty.count() == docs.count() and empty.where("n_hit > 0").count() == 0


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 1 << 62, 400).astype("<u8")
    codes[50:90] = codes[7]
    df = spark.createDataFrame([(i, c.tobytes()) for i, c in enumerate(codes)] + [(None, b"12345678")],
                               "vec_id long, code binary")
    got = nearest_codes.search(df, df.where("vec_id % 50 = 0"), k=5).collect()
    for q in range(0, 400, 50):
        far = np.bitwise_count(codes ^ codes[q]).astype(int)
        want = [i for i in np.lexsort((np.arange(400), far)) if i != q][:5]
        assert [r.neighbour_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == want


def test_main_text_leaves_out_the_surroundings(spark):
    page = ('<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav>'
            '<div class="cookie-notice">We use cookies</div><article class="story-{0}"><h1>Head {0}</h1>'
            "<p>Long  text &amp; more of it<br>here.<p>Second <b>part</b></p>"
            '<section class="comments"><p>First!</p></section></article><script>x="</p>"</script>'
            "<footer>&copy; site</footer>")
    rows = [(i, "https://h.example/a", page.format(i)) for i in range(3)] + [(8, None, None), (9, "", "")]
    got = {r.page_id: r.text for r in main_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Head 1\n\nLong text & more of it here.\n\nSecond part"
    assert got[8] == got[9] == ""


LONG = "<p>" + "Running text of the article. " * 9 + "</p>"


def page_text(body):
    page = f"<html><body>{body}<footer>About us</footer></body></html>"
    return main_text.main_text(page, main_text.best_container(main_text.blocks(page)))


@pytest.mark.parametrize("body", [
    '<div class="content has-sidebar">{}</div>', '<form id="aspnetForm"><div>{}</div></form>',
    '<div class="page sidebar"><article>{}</article></div>', '<div class="comments-open">{}</div>',
    '<article><p>Short start.</p><section id="discussion">{}</section></article>'])
def test_wrappers_of_the_article_are_not_surroundings(body):
    text = page_text(body.format(LONG))
    assert "Running text of the article." in text and "About us" not in text


def test_comments_longer_than_the_article_are_left_out():
    assert page_text(f'<article><p>A short article.</p><div class="comments">{LONG}</div>'
                     "</article>") == "A short article."


def test_all_parts_of_an_article_are_kept(spark):
    headline = f'<article><h1>Headline</h1><div class="body">{LONG}</div></article>'
    assert page_text(headline).startswith("Headline\n\nRunning")
    parts = f'<article><section id="one">{LONG}</section><section id="two"><p>The end.</p></section></article>'
    assert page_text(parts).endswith("\n\nThe end.")
    flat = f'<article><section id="one">{LONG}</section></article>'
    rows = [(i, "https://h.example/a", p) for i, p in enumerate([flat, flat, flat, parts])]
    got = {r.page_id: r.text for r in main_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].endswith("\n\nThe end.")


@pytest.mark.parametrize("job,label,least", [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.95)])
def test_held_out_labels_are_predicted(spark, data_root, job, label, least):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    right = job(spark, tables).where("held_out").join(labels, "doc_id").selectExpr(
        f"avg(cast(predicted = {label} as int))").first()[0]
    assert right >= least


def test_models_without_examples_still_score():
    model = quality.fit_discriminant(np.zeros((0, 16)), np.zeros(0), np.zeros(0))
    index = toxicity.build_index([], [], np.zeros(0), np.zeros(0))
    assert 0 <= model.score(np.array([quality.statistics("")]))[0] <= 1
    assert index.score("any text") == (0.5, [])
