"""Language identification with a linear-chain conditional random field.

Each word of a text gets a language.  A word speaks for a language through its
byte trigrams, its first and last letters (affixes) and itself (a hashed
lexicon); learned transitions say how readily a text switches language.
Forward-backward gives the probability of every language at every word, so a
text that changes language half-way is labelled piece by piece.  A document's
language is the one with the largest share of its words.

Where a script puts no spaces between words (Chinese, Japanese, Thai, Lao,
Tibetan, Burmese, Khmer), every character counts as a word.

Long texts are read in chains of ``CHAIN`` words; every word belongs to one.
Texts that are null or have no letter get the language ``und`` and score 0, as
do all texts when no labelled text was given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshspark.llm.words import find_words, release_memory, text_blocks, unused_name

UNKNOWN = "und"
CHAIN = 128
#: Hashed weights of trigrams and affixes, and of whole words.
_PARTS, _LEXICON = 1 << 15, 1 << 16

#: ASCII letters and all non-ASCII bytes belong to words.
_LETTERS = np.array([i > 127 or chr(i).isalpha() for i in range(256)])

#: Whether a character of three bytes belongs to a script without spaces, by its first two.
_SPACELESS = np.zeros(1 << 16, bool)
for _low, _high in ((0x0E00, 0x10A0), (0x1780, 0x1800), (0x3040, 0xA000)):
    _SPACELESS[[int.from_bytes(chr(i).encode()[:2], "big") for i in range(_low, _high, 64)]] = True


def _part_id(a: np.ndarray, b: np.ndarray, c: np.ndarray, kind: int) -> np.ndarray:
    """Slot of three bytes among the hashed weights; each kind hashes differently."""
    value = a.astype(np.uint32) << 16 | b.astype(np.uint32) << 8 | c
    return ((value + np.uint32(kind << 24)) * np.uint32(2654435761)) >> np.uint32(17)


@dataclass
class Features:
    """Words of a block of texts as slots of the weight tables."""

    grams: np.ndarray
    first_gram: np.ndarray
    affixes: np.ndarray
    lexicon: np.ndarray
    bounds: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray) -> Features:
    long = np.flatnonzero(data >= 0xE0)  # first bytes of characters of three bytes or more
    alone = long[_SPACELESS[data[long].astype(np.uint16) << 8 | data[long + 1]]]
    words = find_words(data, offsets, _LETTERS, np.concatenate([alone, alone + 3]))
    start, end = words.start, words.end
    before, after = np.zeros_like(data), np.zeros_like(data)
    before[1:], after[:-1] = data[:-1], data[1:]
    before[start], after[end - 1] = 0, 0
    inside = _LETTERS[data]
    grams = _part_id(before, data, after, 0)[inside]
    first = np.concatenate([[0], np.cumsum(end - start)])[:-1]
    second, third = np.minimum(start + 1, end - 1), np.minimum(start + 2, end - 1)
    last2, last3 = np.maximum(end - 2, start), np.maximum(end - 3, start)
    affixes = np.stack([_part_id(data[start], data[second], data[third], 1),
                        _part_id(data[last3], data[last2], data[end - 1], 2)])
    return Features(grams, first, affixes, (words.hash & np.uint64(_LEXICON - 1)).astype(np.int64),
                    words.bounds)


@dataclass
class Model:
    """Weights: a row per slot and a column per language, and transition scores."""

    languages: list[str]
    parts: np.ndarray
    lexicon: np.ndarray
    moves: np.ndarray

    def emissions(self, f: Features) -> np.ndarray:
        """Score of each word for each language."""
        out = self.lexicon[f.lexicon] + self.parts[f.affixes[0]] + self.parts[f.affixes[1]]
        if len(out):
            out += np.add.reduceat(self.parts[f.grams], f.first_gram, axis=0)
        return out


def forward_backward(scores: np.ndarray, valid: np.ndarray, moves: np.ndarray):
    """Posteriors of chains ``[step, chain, language]`` and expected moves.

    ``valid`` marks the steps that hold a word; they come first in each chain.
    """
    steps, _, k = scores.shape
    push = np.exp(moves - moves.max())
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = (ahead[t - 1] @ push) * emit[t]
        ahead[t] = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        now = (emit[t + 1] * back[t + 1]) @ push.T
        back[t] = np.where(valid[t + 1][:, None], now / now.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    both /= both.sum(axis=2, keepdims=True)

    def expected_moves() -> np.ndarray:
        right = emit[1:] * back[1:]
        total = np.einsum("tni,ij,tnj->tn", ahead[:-1], push, right, optimize=True)
        weight = np.where(valid[1:], 1 / total, 0)
        return np.einsum("tni,tnj->ij", ahead[:-1] * weight[..., None], right, optimize=True) * push

    return both, expected_moves


def train(texts: list[str], labels: list[str], epochs: int = 15, seed: int = 7) -> Model:
    """Fit by gradient steps on the likelihood of word labels.

    The words of a text carry its label, and all of them teach, however short the
    text.  A third of the chains are spliced from two texts, so that the
    transitions see switches.
    """
    languages = sorted(set(labels))
    k = len(languages)
    model = Model(languages, np.zeros((_PARTS, k), np.float32), np.zeros((_LEXICON, k), np.float32),
                  np.zeros((k, k), np.float32))
    if k < 2:
        return model
    column = pc.utf8_lower(pa.array(texts, pa.large_string()))
    (_, data, offsets), = text_blocks(column, limit=1 << 60)
    f = features(data, offsets)
    truth = np.repeat([languages.index(x) for x in labels], np.diff(f.bounds))
    n = len(truth)
    rng = np.random.default_rng(seed)
    half = CHAIN // 2
    pieces = np.concatenate([np.arange(a, b, half) for a, b in zip(f.bounds[:-1], f.bounds[1:])])
    ends = np.repeat(f.bounds[1:], -(-np.diff(f.bounds) // half))
    length = np.minimum(ends - pieces, half)
    left = rng.permutation(len(pieces))
    right = np.where(rng.random(len(left)) < 2 / 3, left, rng.permutation(left))
    step = np.arange(CHAIN)[:, None]
    beyond = step - length[left]  # place in the right piece, which follows the left one at once
    valid = beyond < length[right]
    word = np.where(valid, np.where(beyond < 0, pieces[left] + step, pieces[right] + beyond), 0)
    total = max(np.count_nonzero(valid), 1)
    onehot = np.eye(k, dtype=np.float32)[truth]
    blocks = np.array_split(np.arange(len(left)), max(1, len(left) // 2048))
    sizes = np.diff(np.append(f.first_gram, len(f.grams)))
    squares = [np.full_like(w, 1e-6) for w in (model.parts, model.lexicon, model.moves)]
    for _ in range(epochs):
        scores, grad, moves = model.emissions(f), np.zeros((n, k)), np.zeros((k, k))
        for some in blocks:
            at, real = word[:, some], valid[:, some]
            posterior, expected_moves = forward_backward(scores[at], real, model.moves)
            seen = onehot[at] * real[..., None]
            off = seen - posterior * real[..., None]
            grad += np.stack([np.bincount(at.ravel(), off[..., j].ravel(), n) for j in range(k)], 1) / total
            moves += (np.einsum("tni,tnj->ij", seen[:-1], seen[1:]) - expected_moves()) / total
        per_gram = np.repeat(grad, sizes, axis=0)
        parts = np.stack([sum(np.bincount(ids, g[:, j], _PARTS) for ids, g in (
            (f.grams, per_gram), (f.affixes[0], grad), (f.affixes[1], grad))) for j in range(k)], 1)
        lexicon = np.stack([np.bincount(f.lexicon, grad[:, j], _LEXICON) for j in range(k)], 1)
        steps = (parts, lexicon, moves)
        for weights, square, step in zip((model.parts, model.lexicon, model.moves), squares, steps):
            square += step * step
            weights += (0.1 * step / np.sqrt(square) - 1e-3 * weights).astype(np.float32)
    return model


def label_words(model: Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language at each word, and each text's range of words."""
    f = features(data, offsets)
    scores = model.emissions(f)
    counts = np.diff(f.bounds)
    chains = -(-counts // CHAIN)
    first = np.repeat(f.bounds[:-1], chains) + CHAIN * (
        np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains))
    size = np.minimum(np.repeat(f.bounds[1:], chains) - first, CHAIN)
    out = np.empty_like(scores)
    order = np.argsort(-size, kind="stable")
    for part in np.array_split(order, max(1, len(order) // 512)):
        if not len(part):
            continue
        step = np.arange(size[part[0]])[:, None]
        valid = step < size[part]
        word = np.where(valid, first[part] + step, 0)
        posterior, _ = forward_backward(scores[word], valid, model.moves)
        out[word[valid]] = posterior[valid]
    return out, f.bounds


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        texts_per_language: int = 150, excerpt: int = 20_000) -> Model:
    """Train on about ``texts_per_language`` different labelled texts of every language.

    Texts are chosen by their hash, so the choice is the same every time, and a
    text with many copies counts once.  A text of over ``excerpt`` characters
    teaches by one stretch of that length, at a place that its hash names.
    """
    text = F.col("text")
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    found = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64(text)).alias("texts")).collect()
    share = F.lit(0.0)
    for lang, texts in found:
        share = F.when(F.col("lang") == lang, min(1.0, texts_per_language / texts)).otherwise(share)
    spread = F.pmod(F.xxhash64(text), F.lit(1 << 20)) / float(1 << 20)
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - excerpt, F.lit(0)) + 1) + 1
    chosen = (rows.filter(spread < share)
              .select(F.substring(text, start.cast("int"), F.lit(excerpt)).alias("text"), "lang").distinct()
              .limit(2 * texts_per_language * max(len(found), 1)).collect())
    chosen.sort(key=lambda r: (r["lang"], r["text"]))
    return train([r["text"] for r in chosen], [r["lang"] for r in chosen])


def identify(docs: DataFrame, model: Model, text_col: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang, score, shares``.

    ``shares`` lists each language's share of the words, ``score`` is the
    largest one.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(model)  # a few megabytes, whatever the corpus
    names = model.languages
    share = pa.struct([("lang", pa.string()), ("share", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double, shares: array<struct<lang: string, share: double>>>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            mean = np.zeros((len(texts), len(names)))
            for row, data, offsets in text_blocks(pc.utf8_lower(texts)):
                found, bounds = label_words(sent.value, data, offsets)
                sizes = np.diff(bounds)
                some = np.flatnonzero(sizes)
                if len(some):
                    sums = np.add.reduceat(found, bounds[:-1][some], axis=0)
                    mean[row + some] = sums / sizes[some, None]
            best = mean.argmax(axis=1)
            every = pa.StructArray.from_arrays(
                [pa.array(names * len(texts), pa.string()), pa.array(mean.ravel())], fields=list(share))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(best)),
                 pa.array(np.minimum(mean.max(axis=1), 1)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(names), pa.int32()), every)],
                ["lang", "score", "shares"])
        release_memory()

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().cast(
        "array<struct<lang: string, share: double>>").alias("shares"))
    if not names:
        return docs.withColumn(into, unknown)
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn(into, label.asNondeterministic()(F.col(text_col)))
            .withColumn(into, F.when(has_letter, F.col(into)).otherwise(unknown)))


def keep_identified(docs: DataFrame, model: Model, languages: list[str] | None = None,
                    least_score: float = 0.5) -> DataFrame:
    """Documents with a clear language (one of ``languages``, if given)."""
    into = unused_name(docs, "_language")
    found = identify(docs, model, into=into).filter(
        (F.col(f"{into}.lang") != UNKNOWN) & (F.col(f"{into}.score") >= least_score))
    if languages is not None:
        found = found.filter(F.col(f"{into}.lang").isin(languages))
    return found.drop(into)
