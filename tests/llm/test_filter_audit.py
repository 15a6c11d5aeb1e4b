"""The filter audit against running every order over the documents; texts are made up here."""

from collections import Counter
from itertools import permutations

from surgewatch.llm import filter_audit

PROSE = " ".join(f"word{i}" for i in range(250))
ROWS = [(1, "en", PROSE), (2, "en", PROSE), (2, "en", PROSE), (3, "de", PROSE), (4, "en", "short"), (5, "en", "same " * 300),
        (6, "en", PROSE.upper()), (7, None, PROSE + " $"), (8, "en", None), (9, "en", ""), (None, "en", PROSE),
        (10, "de", "A|A " * 40), (11, "en", " ".join(["a"] * 400)), (12, "en", "É" * 50)]
LABELS = [(1, 1, 0), (2, 1, 0), (4, 0, 1), (6, 1, 1), (6, 0, 0), (10, None, 1), (None, 1, 1)]


def failures(doc_id, text):
    text = text or ""
    words = [w for w in text.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    return (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), any(c in "#$%&*|" for c in text),
            doc_id is not None and any((t or "") == text and d is not None and d < doc_id for d, _, t in ROWS))


def test_every_order_counts_as_if_it_had_run(spark):
    docs = spark.createDataFrame([(*r, "kept") for r in ROWS], "doc_id long, lang string, text string, fails string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:]
           for r in filter_audit.audit_orders(filter_audit.failure_cells(docs, labels)).collect()}
    assert len(got) == 3 * 600
    shapley = Counter()
    want = {key: [0] * 6 for key in got}
    for doc_id, lang, text in ROWS:
        fails = failures(doc_id, text)
        good, toxic = (any(d == doc_id is not None and r[n] == 1 for d, *r in LABELS) for n in (0, 1))
        for order in permutations(range(5)):
            alive = True
            for step, f in enumerate(order, 1):
                counts = want[lang or "", "".join("ABCDE"[i] for i in order), step]
                removed = alive and fails[f]
                for i, hit in enumerate([alive and not fails[f], removed, fails[f] and not alive,
                                         fails[f] and sum(fails) == 1, removed and good, removed and toxic]):
                    counts[i] += hit
                shapley[lang or "", "ABCDE"[f]] += removed
                alive = alive and not fails[f]
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_no_documents_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_cells(docs, labels)).count() == 0
