import random

import numpy as np
import pytest

from metafold.llm import word_runs


def brute_force(words):
    """Every run with its smallest period, by trying all periods."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping_text(r):
    """Random words with stretches that repeat with random periods, also inside each other."""
    words = [r.choice("abcdefgh"[: r.randrange(1, 9)]) for _ in range(r.randrange(60))]
    for _ in range(r.randrange(4)):
        unit = [r.choice("ab" if r.random() < 0.5 else "abcdefgh") for _ in range(r.randrange(1, 40))]
        if r.random() < 0.3:
            unit = unit[:5] * r.randrange(2, 7) + unit[5:]
        words += unit * r.randrange(2, 7) + unit[: r.randrange(len(unit) + 1)]
        words += [r.choice("abz") for _ in range(r.randrange(4))]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_brute_force(seed):
    r = random.Random(seed)
    texts = [looping_text(r) for _ in range(150)] + [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 700]
    numbers = np.array([ord(w) for t in texts for w in t])
    ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    text, *runs = word_runs.find_runs(numbers, ends)
    got = [[] for _ in texts]
    for t, *run in zip(text.tolist(), *(x.tolist() for x in runs), strict=True):
        got[t].append(tuple(run))
    for own, words in zip(got, texts, strict=True):
        assert own == brute_force(words), " ".join(words)


def test_one_period_of_each_run_stays(spark):
    phrase = "the cat sat on the mat and"
    rows = [
        (1, None, 9),
        (2, "", 9),
        (3, "no  repeats\there", 9),
        (4, "so " + "very " * 7 + "good", 9),
        (5, "\n".join([phrase] * 5) + " left", 9),
        (5, "no no no no no", 9),
        (6, "x " * 50_000, 9),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in word_runs.collapse_runs(docs).collect())
    assert got == [
        (1, "", []),
        (2, "", []),
        (3, "no repeats here", []),
        (4, "so very good", [(1, 7, 1)]),
        (5, "no no no no no", []),
        (5, phrase + " left", [(0, 35, 7)]),
        (6, "x", [(0, 50_000, 1)]),
    ]


def test_no_documents(spark):
    assert word_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
