"""Personal data against the plain rules, on made-up addresses and numbers."""

import random
import re

from surgewatch.llm import personal_data
from surgewatch.llm.personal_data import KINDS, certain_spans, luhn, n_digits


def plain(text):
    """The rules as they read, without any care for speed."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 14 <= n_digits(m[0]) <= 19 and luhn(m[0]):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= n_digits(m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_certain_spans_follow_the_rules():
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab1.2@+-_ %()0.5é") for _ in range(rng.randint(1, 80))) for _ in range(20_000)]
    texts += ["a.b@c.d_e@f.g", "1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111", "+1 (555) 010-9999", "x" * 300_000 + "@a.b"]
    assert all(certain_spans(t) == plain(t) for t in texts[:-1])
    assert certain_spans(texts[-1]) == [(0, 0, 300_004)]


def test_likely_spans_are_added_and_lookalikes_left_alone(spark):
    passages = spark.createDataFrame([(f"A passage of plain words, number {i}, about nothing.",) for i in range(50)], "text string")
    likely = ["mail ana (at) posthaus [dot] org today", "call me: 555-010-9876 now", "card: 4111.1111.1111.1111"]
    rows = [*likely, "order 12345678", "on 2024-12-01 10:15", "total 123 456 789", "", None, "ip 10.0.0.1 and ana@posthaus.org"]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(rows)], "id int, text string, kind string")
    detector = personal_data.fit(passages)
    got = {r.id: r for r in personal_data.find(df, detector).collect()}
    assert [[s.kind for s in got[i].spans] for i in range(8)] == [["email"], ["phone"], ["card"], [], [], [], [], []]
    assert rows[0][got[0].spans[0].start:got[0].spans[0].end] == "ana (at) posthaus [dot] org"
    assert [(s.kind, s.certain) for s in got[8].spans] == [("ip", True), ("email", True)] and got[8].kind == "kept"
    assert personal_data.find(df.limit(0), personal_data.fit(df.limit(0))).count() == 0
    assert all(t >= 0.5 for t in detector.thresholds) and len(detector.thresholds) == len(KINDS)
