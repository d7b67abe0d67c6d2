"""Groups spelling variants: words that differ by one letter, under the form most people write.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  An error leaves one half of a word as it is, so near words share their
first or their last letters.  Words are dealt into groups by those letters; a group
with too many words is cut into blocks, and each of its words asks every block.

A task keeps its words, closed by delimiters, in an FM-index for each direction.  A
search matches one half of a word exactly, from its outer end inwards, and then goes
on through the other half with one error allowed.  All words of a length are
searched at once, as arrays of suffix-rank intervals.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z is lower-cased.
Null texts have no words.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshspark.llm.words import ranges
from meshspark.session import run_dir

LETTERS = r"A-Za-zÀ-ÿ"


def count_words(docs: DataFrame, text_col: str = "text", letters: int = 7, least: int = 2) -> DataFrame:
    """``word, n``: lower-cased words of ``letters`` letters or more that occur ``least`` times."""
    text = F.translate(F.col(text_col), string.ascii_uppercase, string.ascii_lowercase)
    # A shorter run can't match, and a match always takes the whole run.
    found = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{letters},}}"), F.lit(0))
    return (docs.select(F.explode(found).alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least))


class Index:
    """An FM-index of different words, given as one array of letters with a 0 after each word.

    An interval holds the ranks of all suffixes that begin with some letters.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        delimiter = text == 0
        self.words = int(delimiter.sum())
        # Each delimiter has a rank of its own, so suffixes differ by the end of their word.
        rank = np.where(delimiter, np.cumsum(delimiter) - 1, self.words - 1 + text.astype(np.int64))
        step = 0
        while step < n:
            ahead = np.zeros(n, np.int64)
            if step:
                ahead[:-step] = rank[step:] + 1
            values, rank = np.unique(rank * (n + 1) + ahead, return_inverse=True)
            if len(values) == n:
                break
            step = max(1, 2 * step)
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        self.before = text[suffixes - 1].astype(np.int64)
        self.word_at = (np.cumsum(delimiter) - delimiter)[suffixes]
        self.size, self.kinds = n, np.unique(text[~delimiter]).astype(np.int64)
        self.places = np.sort(self.before * n + np.arange(n))

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after one more letter in front."""
        return (np.searchsorted(self.places, letter * self.size + low),
                np.searchsorted(self.places, letter * self.size + high))

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter that stands before an interval: row, letter and the new interval."""
        wide = high - low > len(self.kinds)
        narrow, wide = np.flatnonzero(~wide), np.flatnonzero(wide)
        size = (high - low)[narrow]
        seen = np.repeat(narrow, size) * (1 << 32) + self.before[ranges(low[narrow], size)]
        row, letter = np.divmod(np.unique(seen), 1 << 32)
        row = np.concatenate([row, np.repeat(wide, len(self.kinds))])
        letter = np.concatenate([letter, np.tile(self.kinds, len(wide))])
        row, letter = row[letter > 0], letter[letter > 0]
        low, high = self.extend(letter, low[row], high[row])
        some = low < high
        return row[some], letter[some], low[some], high[some]

    def near(self, asked: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``asked`` and the words one error away that end in the row's last ``exact`` letters.

        Rows are words of one length.
        """
        rows = np.arange(len(asked))
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), self.words)
        none = rows[:0]
        wrong = none, none, none

        def step(state: tuple, at: int) -> tuple:
            row, low, high = state
            low, high = self.extend(asked[row, at], low, high)
            some = low < high
            return row[some], low[some], high[some]

        def joined(*states: tuple) -> tuple:
            return tuple(np.concatenate(part) for part in zip(*states))

        right = rows, low, high
        for left in range(asked.shape[1], -1, -1):
            if left > asked.shape[1] - exact:
                right = step(right, left - 1)
                continue
            row, letter, low, high = self.branches(right[1], right[2])
            row = right[0][row]
            wrong = joined(wrong, (row, low, high))  # a letter too many in the word found
            if left:
                other = letter != asked[row, left - 1]
                wrong = joined(step(wrong, left - 1), right, (row[other], low[other], high[other]))
                right = step(right, left - 1)
        row, low, high = wrong
        low, high = self.extend(np.zeros(len(row), np.int64), low, high)  # whole words only
        row, low = row[low < high], low[low < high]
        return row, self.word_at[self.places[low]]


def near_words(words: list[str], stored: np.ndarray, exact: int, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words, the second one stored, that share at least their last ``exact`` letters.

    ``exact`` is also the least number of letters of the half that must match;
    ``backwards`` reads words from their end, so that the first half must.
    """
    size = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters = np.unique(letters, return_inverse=True)[1] + 1
    start = np.cumsum(size) - size
    held = np.flatnonzero(stored)
    text = np.zeros(size[held].sum() + len(held), np.int64)
    ends = np.cumsum(size[held] + 1) - 1
    place = np.ones(len(text), bool)
    place[ends] = False
    text[place] = letters[ranges(start[held], size[held])]
    if backwards:
        turned = np.repeat(ends - size[held] + ends - 1, size[held]) - np.flatnonzero(place)
        text[place] = text[turned]
    index = Index(text)
    found = []
    for length in np.unique(size):
        own = np.flatnonzero(size == length)
        asked = letters[start[own][:, None] + np.arange(length)]
        half = length // 2 if backwards else length - length // 2
        row, word = index.near(asked[:, ::-1] if backwards else asked, max(half, exact))
        found.append(np.unique(own[row] * len(words) + held[word]))
    return np.divmod(np.concatenate(found), len(words)) if found else (held[:0], held[:0])


def find_near(words: DataFrame, letters: int = 7, block_words: int = 50_000) -> DataFrame:
    """``word, n, near, near_n``: every ordered pair of near words.

    ``words`` holds each ``word`` once, with its count ``n`` and at least
    ``letters`` letters.
    """
    first, last = letters // 2, letters - letters // 2
    sides = F.array(F.struct(F.lit(True).alias("backwards"), F.substring("word", 1, first).alias("part")),
                    F.struct(F.lit(False).alias("backwards"), F.substring("word", -last, last).alias("part")))
    keyed = words.select("word", "n", F.inline(sides))
    group = ["backwards", "part"]
    large = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > block_words)
    blocks = F.coalesce(F.ceil(F.col("size") / block_words), F.lit(1)).cast("int")
    rows = keyed.join(large, group, "left").select(
        "word", "n", *group, F.pmod(F.xxhash64("word"), blocks).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    tasks = max(1, math.ceil(2 * words.count() / block_words))
    rows = rows.withColumn("task", F.pmod(F.xxhash64(*group, "block"), F.lit(tasks)))

    def search(table: pa.Table) -> pa.Table:
        found = []
        for backwards in (True, False):
            own = table.filter(pa.compute.equal(table["backwards"], backwards))
            stored = own["stored"].to_numpy()
            if stored.any():
                a, b = near_words(own["word"].to_pylist(), stored, first if backwards else last, backwards)
                word, near = own.select(["word", "n"]).take(a), own.select(["word", "n"]).take(b)
                found.append(pa.table([*word.columns, *near.columns], ["word", "n", "near", "near_n"]))
        empty = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64()),
                          "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
        return pa.concat_tables([t.cast(empty.schema) for t in found] or [empty])

    return (rows.select("task", "word", "n", "backwards", (F.col("own") == F.col("block")).alias("stored"))
            .groupBy("task").applyInArrow(search, "word string, n bigint, near string, near_n bigint").distinct())


def group_variants(docs: DataFrame, text_col: str = "text", letters: int = 7, least: int = 2,
                   times: int = 10, block_words: int = 50_000) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``form`` is the near word that occurs most (of equal ones the first in
    code-point order), if it occurs at least ``times`` as often as the word; else
    it is null.  ``root`` follows forms to the last one.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "spelling")

    def written(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = written("words", count_words(docs, text_col, letters, least))
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("form")))
    near = (find_near(words, letters, block_words).groupBy("word", "n")
            .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
            .withColumn("often", -F.col("best.minus") >= F.col("n") * times))

    def kept(value: Column) -> Column:
        return F.when(F.col("often"), value)

    near = written("near", near.select("word", "n_near", kept(F.col("best.form")).alias("form"),
                                       kept(-F.col("best.minus")).alias("form_n")))
    # Each step doubles the number of forms followed; counts grow, so chains are short.
    roots, step = near.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        step += 1
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(f"roots-{step}", roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (words.join(near, "word", "left").join(roots.drop("moved"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
