"""Token alignment against a walk over both token lists, with runs small enough to be merged twice."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from surgewatch.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(rows, byte_level_json, pieces_model):
    """(id, n_a, n_b, n_groups, groups, n_links, n_best, count_sum), worked out pair by pair."""
    a, b = Tokenizer.from_str(byte_level_json.decode()), sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
    a.encode_special_tokens = True
    letters, documents, linked = alignment.byte_level_alphabet(), Counter(), []
    for _, text in rows:
        whole = b" " + (text or "").encode()
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(whole.decode(), add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text or "")]
        if not text or b"".join(t for _, t in right) != whole:
            left = right = []
        groups, open_a, open_b, length = [], [], [], 0
        while left or right:
            side, held, sign = (left, open_a, 1) if length <= 0 and left else (right, open_b, -1)
            token, spelt = side.pop(0)
            held.append(token)
            length += sign * len(spelt)
            if length == 0:
                groups.append((open_a, open_b))
                open_a, open_b = [], []
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        documents.update(links.keys())
        linked.append((groups, links))
    most = Counter()
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    return [(i, sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups),
             ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups), sum(links.values()),
             sum(n for (x, y), n in links.items() if documents[x, y] == most[x]),
             sum(n * documents[pair] for pair, n in links.items())) for (i, _), (groups, links) in zip(rows, linked)]


def test_alignment_equals_a_plain_walk(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    rng = random.Random(4)
    words = ["the", "Newsroom", "covers", "élan", "日本語", "x1y2", "unbelievably", "<s>", "<|endoftext|>", "😀", "don't", "zzzzqq"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["", None, " two  spaces ", "tab\tand\nline", "▁", "a" * 5000, texts[0], texts[0]]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "kept") for i, t in rows], "id long, text string, run string").repartition(8)
    got = alignment.align(df, *files).collect()
    assert {r.run for r in got} == {"kept"} and len(got) == len(rows)
    assert sorted((r.id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in got) == plain(rows, *files)
    assert alignment.align(df.limit(0), *files).count() == 0


def test_every_token_of_the_vocabulary_is_encoded_alike(files):
    public, own = Tokenizer.from_str(files[0].decode()), alignment.TokenPair(*files).a
    texts = [t for i in range(50_256) if "�" not in (t := public.decode([i]))]
    assert own.encode_ordinary_batch(texts) == [e.ids for e in public.encode_batch(texts, add_special_tokens=False)]
