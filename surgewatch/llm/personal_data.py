"""Personal data in texts: certain spans by rule, likely ones by boosted trees.

Fixed rules find plainly written e-mail and IP addresses, card and phone numbers.  People also write
"ana (at) mail (dot) com" or leave out the country code; for these, generous generators propose every
span that might be meant, and gradient-boosted trees judge each proposal by its format and its
surroundings.  A proposal is accepted if its score passes the threshold of its kind, calibrated on
examples that the trees haven't seen so that ``precision`` of the accepted ones are right.

No corpus comes with labelled personal data.  The trees learn from made-up numbers and addresses, and
from lookalikes such as dates, amounts and order numbers, both set into passages of the corpus.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.common import short_batches

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts at the beginning of a run of its characters or where the last match ended, so
# that a run of a million letters or digits is read once.
_EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = regex.compile(r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Proposals: an at sign in any dress, digit groups with any usual separators, colon-separated groups.
_AT = re.compile(r"@|[(\[{]\s?(?:at|@)\s?[)\]}]", re.IGNORECASE)
_NAME = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+\s?\Z")
_HOST = re.compile(r"\s?[A-Za-z0-9-]+(?:\s?(?:\.|[(\[{]\s?(?:dot|\.)\s?[)\]}])\s?[A-Za-z0-9-]+)+", re.IGNORECASE)
_DIGITS = re.compile(r"\(?[0-9](?:[\x20()./-]{0,3}[0-9])++")
_COLONS = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![0-9A-Za-z:])")

#: Words before a span that speak for or against personal data.
CUES = {"email": "mail|contact|write|reach", "ip": "ip|address|host|server|login",
        "card": "card|visa|master|credit|karte|tarjeta|carte", "phone": "phone|tel|call|fax|mobil|cell|dial",
        "other": "order|invoice|isbn|version|total|ref|date|no|number|id|page|at|on|since"}
_CUES = [re.compile(rf"\b(?:{words})\w*\W*\Z", re.IGNORECASE) for words in CUES.values()]


def luhn(number: str) -> bool:
    """Whether the digits of ``number`` pass the check sum of card numbers."""
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def n_digits(span: str) -> int:
    return sum(map(span.count, "0123456789"))


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the spans that the fixed rules accept, in order; kinds are places in KINDS."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= n_digits(m[0]) <= 19 and luhn(m[0]):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= n_digits(m[0]) <= 15]
    return sorted(found)


def proposals(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every span that might be personal data; they may overlap."""
    found = []
    for m in _AT.finditer(text):
        name = _NAME.search(text, max(0, m.start() - 65), m.start())
        host = _HOST.match(text, m.end(), m.end() + 255)
        if name and host:
            found.append((name.start(), 0, host.end()))
    if ":" in text:
        found += [(m.start(), 1, m.end()) for m in _COLONS.finditer(text)]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 8 and 8 <= n_digits(m[0]) <= 19:
            found.append((m.start(), 2 if n_digits(m[0]) >= 14 else 3, m.end()))
    return found


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and surroundings of a span."""
    span, before, after = text[start:end], text[max(0, start - 30):start], text[end:end + 10]
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    letters = sum(map(str.isalpha, span))
    return [kind, len(span), sum(groups), len(groups), max(groups, default=0), min(groups, default=0),
            groups[0] if groups else 0, groups[-1] if groups else 0, letters, span.count("("), span.count("."),
            span.count("-"), span.count(" "), span.count("/"), span.count(":"), span.count("@"),
            span.startswith("0"), span[:2] in ("19", "20"), len(set(re.findall(r"[^0-9A-Za-z]+", span))),
            luhn(span) if kind == 2 else 0, before[-1:].isalnum(), after[:1].isalnum(), after[:1] in set("-/.:%"),
            sum(map(str.isdigit, before + after)), *[bool(cue.search(before)) for cue in _CUES]]


@dataclass(frozen=True)
class BoostedTrees:
    """Regression trees on the log-odds; each is (feature, limit, left, right) or a leaf's value."""

    start: float
    trees: tuple

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each row of features."""
        total = np.full(len(rows), self.start)
        for tree in self.trees:
            _add(tree, rows, np.arange(len(rows)), total)
        return 1 / (1 + np.exp(-total))


def _add(tree, rows: np.ndarray, at: np.ndarray, total: np.ndarray) -> None:
    if isinstance(tree, float):
        total[at] += tree
    elif len(at):
        feature, limit, left, right = tree
        low = rows[at, feature] <= limit
        _add(left, rows, at[low], total)
        _add(right, rows, at[~low], total)


def _grow(rows, slope, curve, at, depth: int, rate: float):
    """The tree of ``depth`` levels that lowers the loss most, split by split."""
    total, weight = slope[at].sum(), curve[at].sum()
    best, split = total ** 2 / (weight + 1) + 1e-6, None
    if depth:
        for feature in range(rows.shape[1]):
            order = at[np.argsort(rows[at, feature], kind="stable")]
            values = rows[order, feature]
            s, c = np.cumsum(slope[order])[:-1], np.cumsum(curve[order])[:-1]
            gain = np.where(values[1:] > values[:-1],
                            s ** 2 / (c + 1) + (total - s) ** 2 / (weight - c + 1), -np.inf)
            if len(gain) and gain.max() > best:
                best, place = gain.max(), int(gain.argmax())
                split = feature, float(values[place] + values[place + 1]) / 2
    if split is None:
        return float(rate * total / (weight + 1))
    low = rows[at, split[0]] <= split[1]
    return (*split, *(_grow(rows, slope, curve, side, depth - 1, rate) for side in (at[low], at[~low])))


def boost(rows: np.ndarray, truth: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fit trees one after another, each to what the ones before it get wrong (logistic loss)."""
    share = float(np.clip(truth.mean(), 0.01, 0.99))
    model = BoostedTrees(float(np.log(share / (1 - share))), ())
    for _ in range(rounds):
        p = model.score(rows)
        tree = _grow(rows, truth - p, p * (1 - p), np.arange(len(rows)), depth, rate)
        model = BoostedTrees(model.start, (*model.trees, tree))
    return model


#: Made-up examples; # is a digit, h a hexadecimal one, and NAME and HOST are words.
PERSONAL = {"email": ["NAME (at) HOST.com", "NAME [at] HOST [dot] org", "NAME @ HOST.net", "NAME(at)HOST.de"],
            "ip": ["hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh", "fe80::hhhh:hhhh:hhhh:hhhh"],
            "card": ["####.####.####.####", "####/####/####/####", "####  ####  ####  ####"],
            "phone": ["(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##", "0### ######", "0##/#######"]}
LOOKALIKES = ["20##-0#-1# 1#:##", "1#.0#.20##", "##########", "### ### ###", "978-#-##-######-#", "#.##.###.####",
              "1#:##:##", "hh:hh:hh:hh:hh:hh", "####.####.####.####", "################", "20##-20##", "#### #### ####",
              "##.###.###", "NAME @ HOST", "NAME (at) HOST. Then", "## ## ## ##", "#-#-#-#-#-#-#-#-#", "########-##"]


def _example(rng: random.Random, passage: str, kind: str | None) -> tuple[list[float], float] | None:
    """Features of one made-up span within a passage; None if no generator proposes it."""
    def word() -> str:
        return "".join(rng.choice("abcdefghilmnoprstuvz") for _ in range(rng.randint(3, 9)))

    span = re.sub("NAME|HOST", lambda _: word(), rng.choice(PERSONAL[kind] if kind else LOOKALIKES))
    span = re.sub("#|h(?=[h:]|$)", lambda m: rng.choice("0123456789" if m[0] == "#" else "0123456789abcdef"), span)
    if len(span) > 14 and n_digits(span) >= 14 and luhn(span) != (kind == "card"):
        last = max(map(span.rfind, "0123456789"))
        span = next(s for d in "0123456789" if luhn(s := span[:last] + d + span[last + 1:]) == (kind == "card"))
    cue = rng.choice(CUES[kind or "other"].split("|")) + rng.choice([" ", ": "]) if rng.random() < 0.5 else ""
    cut = rng.randint(0, len(passage))
    text = f"{passage[:cut]} {cue}{span} {passage[cut:]}"
    begin = cut + 1 + len(cue)
    for start, k, end in proposals(text):
        if start < begin + len(span) and end > begin and (kind is None or KINDS[k] == kind):
            return features(text, start, k, end), float(kind is not None)
    return None


@dataclass(frozen=True)
class Detector:
    """Boosted trees with the least score that is accepted for each kind."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    def likely_spans(self, text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Accepted proposals that overlap neither a certain span nor a better proposal."""
        taken = list(certain)
        proposed = [p for p in proposals(text) if not any(p[0] < end and start < p[2] for start, _, end in taken)]
        if proposed:
            scores = self.trees.score(np.array([features(text, *p) for p in proposed], float))
            for score, span in sorted(zip(-scores, proposed)):
                if (-score >= self.thresholds[span[1]]
                        and not any(span[0] < end and start < span[2] for start, _, end in taken)):
                    taken.append(span)
        return taken[len(certain):]


def fit(documents: DataFrame, text: str = "text", passages: int = 500, examples: int = 6_000,
        precision: float = 0.98) -> Detector:
    """Train on ``examples`` made-up spans set into the first 200 characters of ``passages`` texts.

    The passages, those with the smallest hash, only lend the examples their surroundings; both numbers
    bound what reaches the driver.  An empty table gives examples without surroundings.
    """
    rows = (documents.select(F.substring(text, 1, 200).alias("passage"), F.xxhash64(text).alias("order"))
            .where("passage != ''").orderBy("order", "passage").limit(passages).collect())
    around, rng = [r.passage for r in rows] or [""], random.Random(7)
    made = [_example(rng, rng.choice(around), None if i % 2 else KINDS[i // 2 % len(KINDS)]) for i in range(examples)]
    x = np.array([m[0] for m in made if m], float)
    y = np.array([m[1] for m in made if m])
    unseen = np.arange(len(x)) % 4 == 0
    trees = boost(x[~unseen], y[~unseen])
    scores, thresholds = trees.score(x[unseen]), []
    for kind in range(len(KINDS)):
        of_kind = x[unseen, 0] == kind
        order = np.argsort(-scores[of_kind], kind="stable")
        right = np.cumsum(y[unseen][of_kind][order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(right >= precision)
        # Beyond all scores if no threshold is precise enough: then only certain spans count.
        thresholds.append(float(scores[of_kind][order][enough[-1]]) if len(enough) else 2.0)
    return Detector(trees, tuple(max(t, 0.5) for t in thresholds))


def find(df: DataFrame, detector: Detector, text: str = "text", out: str = "spans") -> DataFrame:
    """``df`` with the personal data of each text: array of (kind, start, end, certain) structs.

    Positions count characters, the end excluded; spans are in order of their start, then of KINDS.
    Certain spans of different kinds may overlap.  Null and empty texts have none, very long texts are
    read whole, and repeated rows each get their spans.  A column named ``out`` is replaced.
    """
    short_batches(df.sparkSession)
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                ("certain", pa.bool_())]))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, certain: boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            certain = certain_spans(t or "")
            likely = detector.likely_spans(t or "", certain)
            both = sorted([(*s, True) for s in certain] + [(*s, False) for s in likely])
            rows.append([{"kind": KINDS[k], "start": start, "end": end, "certain": sure}
                         for start, k, end, sure in both])
        return pa.array(rows, shape)

    return df.withColumn(out, spans.asNondeterministic()(F.col(text)))
