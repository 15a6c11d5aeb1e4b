"""Near copies and proximity matches against brute force; all texts are made up for the tests."""

import itertools
import random

import pytest

from surgewatch.llm import decontamination, line_duplicates, near_duplicates
from surgewatch.llm.common import labelled_sample


@pytest.mark.parametrize("paired", [2, near_duplicates.PAIRED])
def test_links_connect_exactly_the_fingerprints_within_two_bits(spark, paired):
    """Chains and crowded families of near copies, among unrelated fingerprints."""
    rng = random.Random(6)
    prints = {rng.getrandbits(63) for _ in range(150)}
    for size in (2, 5, 60):
        at = rng.getrandbits(63)
        for _ in range(size):
            prints.add(at)
            at ^= 1 << rng.randrange(63) ^ 1 << rng.randrange(63) if size == 5 else 1 << rng.randrange(20)
    prints = sorted(prints)

    def groups(links):
        root = {p: p for p in prints}
        for a, b in links:
            a, b = root[a], root[b]
            root = {p: min(a, b) if r in (a, b) else r for p, r in root.items()}
        return root

    table = spark.createDataFrame([(p,) for p in prints], "print long")
    links = [tuple(r) for r in near_duplicates.linked_prints(table, paired).collect()]
    close = [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 2]
    assert len(close) > 60 and groups(links) == groups(close)


def near_match(words, item, slack):
    """Whether some shift puts each word of ``item`` within ``slack`` words of its place."""
    def fits(column, shift, used):
        return column == len(item) or any(
            0 <= at < len(words) and at not in used and words[at] == item[column]
            and fits(column + 1, shift, used | {at})
            for at in range(shift + column - slack, shift + column + slack + 1))
    return any(fits(0, shift, frozenset()) for shift in range(-slack - 1, len(words) + slack + 1))


@pytest.mark.parametrize("slack", [0, 1, 2])
def test_proximity_matches_equal_brute_force(spark, slack):
    rng = random.Random(slack)
    texts = {i: rng.choices("abcdefg", k=rng.randint(0, 14)) for i in range(120)}
    items = {i: rng.choices("abcdefgh", k=rng.randint(3, 5)) for i in range(25)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = decontamination.contamination(docs.coalesce(2), bench, slack=slack, block_words=40).collect()
    want = {i: sorted(str(k) for k, item in items.items() if near_match(t, item, slack))
            for i, t in texts.items()}
    assert {r.doc_id: r["items"] for r in found} == want and any(want.values())


def test_only_the_words_of_a_proximity_match_are_hit(spark):
    texts = ["beta alpha gamma", "alpha q beta gamma", "alpha", "beta gamma", "alpha q q q beta gamma"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    item = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    found = decontamination.contamination(docs, item, slack=1).collect()
    assert {r.doc_id: r.n_hit for r in found} == {0: 3, 1: 3, 2: 0, 3: 0, 4: 0}


def test_a_labelled_id_that_repeats_gives_one_example(spark):
    docs = spark.createDataFrame([(i % 4, f"text {i}") for i in range(40)] + [(2, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, toxic int")
    sample, counts = labelled_sample(docs, labels, "toxic", 10)
    ids = [r.doc_id for r in sample.collect()]
    assert len(ids) == len(set(ids)) == sum(counts.values())


def test_common_passages_are_joined_like_rare_ones(spark, monkeypatch):
    rng = random.Random(9)
    passages = ["\n".join(" ".join(rng.choices("abcdefghij", k=9)) for _ in range(4)) for _ in range(5)]
    texts = ["\n".join(rng.choices(passages, [9, 3, 1, 1, 1], k=3)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    results = []
    for common in (1, 30, 1_000_000):
        monkeypatch.setattr(line_duplicates, "COMMON", common)
        results.append(sorted(map(tuple, line_duplicates.remove_copied_lines(docs).collect())))
    assert results[0] == results[1] == results[2]
    assert sum(text == "" for _, text, _ in results[0]) > 20
