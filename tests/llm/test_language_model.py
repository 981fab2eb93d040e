import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from metafold.llm import language_model as lm
from metafold.llm.words import numbered_words


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def brute_force(training, texts, order):
    """The model's definition, word by word."""
    end = None
    counts = [Counter() for _ in range(order + 1)]
    single = Counter()
    for text in training:
        own = [*words(text), end]
        single.update(own)
        padded = [end] * (order - 1) + own
        counts[order].update(tuple(padded[i : i + order]) for i in range(len(own)))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    off, followers = {}, {}
    for k in range(1, order + 1):
        of = Counter(counts[k].values())
        off[k] = lm.discounts([of[i] for i in (1, 2, 3, 4)])
        followers[k] = defaultdict(list)
        for gram, count in counts[k].items():
            followers[k][gram[:-1]].append(count)

    def chance(gram):
        if not gram:
            return 1 / (len(single) + 1)
        lower, known = chance(gram[1:]), followers[len(gram)].get(gram[:-1])
        if not known:
            return lower
        d, count = off[len(gram)], counts[len(gram)][gram]
        freed = sum(d[min(c, 3) - 1] for c in known)
        return (count - (d[min(count, 3) - 1] if count else 0) + freed * lower) / sum(known)

    total = sum(single.values())
    out = []
    for text in texts:
        own = [*words(text), end]
        padded = [end] * (order - 1) + own
        base = sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in own)
        score = sum(math.log10(chance(tuple(padded[i : i + order]))) for i in range(len(own)))
        out.append((len(own), sum(single[w] > 0 for w in own), base, score))
    return out


def odd_texts(n, seed):
    r = random.Random(seed)
    known = [r.choice("abcdeé") * r.randrange(1, 3) + r.choice(["", "X", "ß"]) for _ in range(30)]
    texts = [" ".join(r.choice(known[: r.randrange(1, 30)]) for _ in range(r.randrange(40))) for _ in range(n)]
    return [None, "", " \t\n", "A a\x0bA\x85b 　 c", "z" * 2000, *texts]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_the_definition(spark, order):
    training, texts = odd_texts(150, 1), odd_texts(60, 2)
    model = lm.train(spark.createDataFrame([(t, 1) for t in training], "text string, count int"), order)
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    got = {r.doc_id: r for r in lm.score_documents(docs, model).collect()}
    assert len(got) == len(texts)
    for i, (size, known, base, score) in enumerate(brute_force(training, texts, order)):
        assert (got[i].n_tokens, got[i].n_known) == (size, known)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score == pytest.approx(score)


@pytest.mark.parametrize("training", [[], [None], ["one"]])
def test_tiny_corpora(spark, training):
    model = lm.train(spark.createDataFrame([(t,) for t in training], "text string"))
    for (size, known, base, score), *got in zip(brute_force(training, ["one two", None], 2), *model.score(pa.array(["one two", None])).values(), strict=True):
        assert got == [size, known, pytest.approx(base), pytest.approx(score)]


def test_no_documents(spark):
    model = lm.train(spark.createDataFrame([("a b",)], "text string"))
    assert lm.score_documents(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_words_split_at_ascii_white_space_only():
    r = random.Random(5)
    signs = [" ", "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x85", "\xa0", "　", "a", "B", "é", "\x00", "İ", "Σ"]
    texts = [None, "", " ", *("".join(r.choice(signs) for _ in range(r.randrange(30))) for _ in range(2000))]
    numbers, ends, distinct = numbered_words(pa.array(texts), lower=True)
    found = [distinct[i].as_py() for i in numbers]
    for i, text in enumerate(texts):
        assert found[ends[i] : ends[i + 1]] == words(text), repr(text)
