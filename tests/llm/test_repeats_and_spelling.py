"""Repeated words and spelling variants, on small rows with odd ones among them."""

import random

from meshspark.llm import periodic_runs, spelling


def collapsed(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    return [r["repeats"] for r in periodic_runs.collapse_runs(docs).orderBy("doc_id").collect()]


def test_runs_of_words(spark):
    loop = " ".join(["one two  three"] * 5)
    texts = [None, "", "\n", loop, f"start {loop}\tend", "a " * 12, "a " * 11, "a b c d e f " * 2, "a b c d e " * 2]
    found = collapsed(spark, texts)
    assert [[tuple(run) for run in r["runs"]] for r in found] == [
        [], [], [], [(0, 15, 3)], [(1, 15, 3)], [(0, 12, 1)], [], [(0, 12, 6)], []]
    assert [r["text"] for r in found] == ["", "", "", "one two three", "start one two three end", "a",
                                          " ".join("a" * 11), "a b c d e f", "a b c d e a b c d e"]
    assert [r["n_words"] for r in found] == [0, 0, 0, 15, 17, 12, 11, 12, 10]


def test_runs_do_not_reach_into_other_texts(spark):
    assert not any(r["runs"] for r in collapsed(spark, ["a a a a a a"] * 10))


def test_a_very_long_text(spark):
    rng = random.Random(5)
    period = [str(rng.randrange(300)) for _ in range(100_000)]
    [found] = collapsed(spark, [" ".join(["x"] + period * 3 + ["y"])])
    assert (1, 300_000, 100_000) in [tuple(run) for run in found["runs"]]


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING, repeats INT")
    assert periodic_runs.collapse_runs(docs).columns == ["doc_id", "text", "repeats", "repeats_"]
    assert periodic_runs.collapse_runs(docs).count() == 0
    assert spelling.group_variants(docs).count() == 0


def variants(spark, counts, **options):
    docs = spark.createDataFrame([(None,), ("",), ("short 123",)] + [(" ".join([w] * n),) for w, n in counts.items()],
                                 "text STRING")
    return {r["word"]: tuple(r)[1:] for r in spelling.group_variants(docs, **options).collect()}


def test_forms(spark):
    # Misspellings made up for this test.
    counts = {"Weather": 2000, "weahter": 3, "wather": 5, "weatherr": 20, "weatherrr": 2, "élégance": 30,
              "elégance": 3, "élégances": 30, "unrelated": 9, "x" * 20_000: 2, "once-only": 1}
    found = variants(spark, counts)
    assert found == {
        "weather": (None, "weather", 2000, 1, None), "weahter": (None, "weahter", 3, 0, None),
        "weatherr": ("weather", "weather", 20, 2, 2000), "weatherrr": ("weatherr", "weather", 2, 1, 20),
        "élégance": (None, "élégance", 30, 2, None), "élégances": (None, "élégances", 30, 1, None),
        "elégance": ("élégance", "élégance", 3, 1, 30), "unrelated": (None, "unrelated", 9, 0, None),
        "x" * 20_000: (None, "x" * 20_000, 2, 0, None)}


def test_blocks_change_nothing(spark):
    rng = random.Random(6)
    counts = {"".join(rng.choices("ab", k=rng.randrange(7, 10))): rng.choice((2, 3, 40)) for _ in range(300)}
    assert variants(spark, counts) == variants(spark, counts, block_words=20)
    near = lambda a, b: len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1 or (
        abs(len(a) - len(b)) == 1 and min(a, b, key=len) in [max(a, b, key=len)[:i] + max(a, b, key=len)[i + 1:]
                                                              for i in range(10)])
    assert {w: r[3] for w, r in variants(spark, counts).items()} == {w: sum(near(w, x) for x in counts) for w in counts}
