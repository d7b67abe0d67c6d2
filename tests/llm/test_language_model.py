"""The language model against a plain dictionary version."""

import math
import random
from collections import Counter, defaultdict

import pytest

from meshspark.llm import language_model

SCHEMA = "doc_id BIGINT, text STRING, fluency STRING"


def tokens(text, order):
    return ["<s>"] * (order - 1) + (text or "").lower().split() + ["</s>"]


class Plain:
    def __init__(self, texts, order):
        self.order, self.counts, self.discounts, self.after = order, {}, {}, {}
        self.seen = Counter(t for text in texts for t in tokens(text, order)[order - 1:])
        grams = Counter(tuple(t[i - order + 1:i + 1]) for text in texts
                        for t in [tokens(text, order)] for i in range(order - 1, len(t)))
        for size in range(order, 0, -1):
            self.counts[size] = grams
            n = [sum(c == i for c in grams.values()) for i in range(1, 5)]
            if all(n):
                y = n[0] / (n[0] + 2 * n[1])
                self.discounts[size] = [0] + [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0), i) for i in (1, 2, 3)]
            else:
                self.discounts[size] = [0, .5, 1, 1.5]
            self.after[size] = defaultdict(list)
            for gram, c in grams.items():
                self.after[size][gram[:-1]].append(c)
            grams = Counter(g[1:] for g in grams)

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.seen) + 1)
        size, lower = len(gram), self.probability(gram[1:])
        after, lost = self.after[size].get(gram[:-1]), self.discounts[size]
        if not after:
            return lower
        c = self.counts[size][gram]
        return (c - lost[min(c, 3)] + sum(lost[min(x, 3)] for x in after) * lower) / sum(after)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [chr(97 + i) * (1 + i % 3) for i in range(26)] + ["été", "THE", "the"]
    made_up = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(40)))
               for _ in range(120)]
    return [None, "", " \t ", "the", "the", "x " * 5000] + made_up


@pytest.mark.parametrize("order,shard_bytes", [(1, 1 << 20), (2, 300), (3, 1000)])
def test_scores(spark, texts, order, shard_bytes):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], SCHEMA)
    model = language_model.fit(docs.filter("doc_id % 3 > 0"), order=order, shard_bytes=shard_bytes)
    plain = Plain([t for i, t in enumerate(texts) if i % 3], order)
    total, distinct = sum(plain.seen.values()), len(plain.seen)
    assert (model.trained, model.vocabulary) == (total, distinct)
    rows = language_model.score_texts(docs, model).collect()
    assert len(rows) == len(texts) and {r["fluency"] for r in rows} == {"kept"}
    for r in rows:
        t = tokens(r["text"], order)
        own, found = t[order - 1:], r["fluency_"]
        score = sum(math.log10(plain.probability(tuple(t[i - order + 1:i + 1]))) for i in range(order - 1, len(t)))
        base = sum(math.log10((plain.seen[w] + 1) / (total + distinct + 1)) for w in own)
        assert (found["n_tokens"], found["n_known"]) == (len(own), sum(w in plain.seen for w in own))
        assert found["score"] == pytest.approx(score, rel=1e-6)
        assert found["base_score"] == pytest.approx(base, rel=1e-9)
        assert found["perplexity"] == pytest.approx(10 ** (-score / len(own)), rel=1e-5)


def test_nothing_to_learn_from(spark, texts):
    docs = spark.createDataFrame([(1, "a b")], "doc_id BIGINT, text STRING")
    none = docs.filter("doc_id > 1")
    model = language_model.fit(none)
    assert language_model.score_texts(none, model).count() == 0
    assert tuple(language_model.score_texts(docs, model).first()["fluency"]) == (3, 0, 0, 0, 1)
