"""The neighbours of the toxicity index against plain cosines over all words; texts are made up here."""

import random
from collections import Counter

import numpy as np

from surgewatch.llm import toxicity


def test_neighbours_equal_brute_force_cosine():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("aeiklnorst") for _ in range(5)) for _ in range(400)]
    insults = ["grobble", "snarfwit"]
    texts, labels = [], []
    for i in range(300):
        toxic = i % 5 == 0
        texts.append(" ".join(rng.choices(vocabulary[:60] + vocabulary, k=40) + [rng.choice(insults)] * toxic))
        labels.append(float(toxic))
    labels = np.array(labels)
    index = toxicity.build_index(list(range(300)), texts, labels, np.ones(300), k=7, block=64)
    assert len(index.vocabulary) == len({w for t in texts for w in toxicity.words(t)})
    vectors = np.zeros((300, len(index.vocabulary)))
    for row, text in zip(vectors, texts):
        for word, n in Counter(toxicity.words(text)).items():
            row[index.vocabulary[word]] = (1 + np.log(n)) * index.factor[index.vocabulary[word]]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in range(0, 300, 7):
        best, cosines = index.nearest(*index.vector(texts[i]), without=i)
        plain = vectors @ vectors[i]
        plain[i] = -1
        assert np.allclose(cosines, np.sort(plain)[::-1][:7], atol=1e-5) and np.allclose(plain[best], cosines, atol=1e-5)
    assert index.score("you grobble, go away")[0] > 0.5 > index.score(" ".join(vocabulary[:30]))[0]
