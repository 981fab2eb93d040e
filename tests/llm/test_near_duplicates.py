import random

import numpy as np

from metafold.llm import near_duplicates as n
from metafold.llm.components import connected_components


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_brute_force(spark):
    r = random.Random(4)
    texts = {1: None, 2: "", 3: " \n ", 4: "short text", 5: "Short  TEXT", 6: "short text too", 7: "again " * 3000}
    for i in range(40):
        words = [f"w{r.randrange(5000)}" for _ in range(150)]
        for k in range(r.choice([1, 1, 2, 6])):
            own = list(words)
            for _ in range(r.choice([0, 1, 2, 20])):
                own[r.randrange(150)] = f"w{r.randrange(5000)}"
            texts[100 + 10 * i + k] = " ".join(own)
    # A large group of near copies, each with another word changed.
    hot = [f"h{i}" for i in range(300)]
    for k in range(150):
        texts[1000 + k] = " ".join([*hot[:k], f"x{k}", *hot[k + 1 :]])
    docs = spark.createDataFrame([(i, t, "b") for i, t in texts.items()], "doc_id long, text string, band string")
    got = {x.doc_id: x.group_id for x in n.near_duplicate_groups(docs).collect()}
    assert set(got) == set(texts)
    bags = {i: shingles(t or "") for i, t in texts.items()}
    for a in texts:
        for b in texts:
            if a < b:
                union = len(bags[a] | bags[b])
                alike = len(bags[a] & bags[b]) / union if union else 1.0
                if alike >= 0.86:
                    assert got[a] == got[b], (a, b, alike)
                if alike == 0:
                    assert got[a] != got[b]
    assert len({got[1000 + k] for k in range(150)}) == 1
    kept = n.without_near_duplicates(docs)
    assert kept.schema == docs.schema and {x.doc_id for x in kept.collect()} == set(got.values())
    assert n.near_duplicate_groups(docs.limit(0)).count() == 0


def test_groups_linked_through_few_members(spark):
    r = random.Random(9)
    base = [f"b{i}" for i in range(300)]
    texts = {0: " ".join(base)}
    # Copies with five changed words are similar to the unchanged text only.
    for k in range(1, 200):
        own = list(base)
        for place in r.sample(range(5, 295, 10), k % 5 + 1):
            own[place] = f"x{k}y{place}"
        texts[k] = " ".join(own)
    # Each text changes three more words of the one before.
    chain = [f"c{i}" for i in range(300)]
    for k in range(12):
        for place in range(3):
            chain[20 * k + 6 * place + 5] = f"z{k}y{place}"
        texts[1000 + k] = " ".join(chain)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {x.doc_id: x.group_id for x in n.near_duplicate_groups(docs).collect()}
    assert got == {i: 1000 if i >= 1000 else 0 for i in texts}


def test_unlike_copies_are_not_all_compared(spark, monkeypatch):
    r = random.Random(3)
    base = [f"b{i}" for i in range(300)]
    # Five changed words leave a copy similar to the unchanged text only, eight to none.
    texts = {0: " ".join(base)}
    for k in range(1, 301):
        own = list(base)
        for place in r.sample(range(5, 295, 10), 5 if k % 3 else 8):
            own[place] = f"x{k}y{place}"
        texts[k] = " ".join(own)
    compared = []
    verify = n._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(n, "_verified", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {x.doc_id: x.group_id for x in n.near_duplicate_groups(docs).collect()}
    assert got == {k: k if k and k % 3 == 0 else 0 for k in texts}
    assert sum(compared) < 10 * len(texts)


def test_draws_agree_as_often_as_bags_are_similar():
    random = np.random.default_rng(1)
    a, b, rows = (random.integers(0, 1 << 48, 300, dtype=np.uint64) for _ in range(3))
    alike = 0
    for k in range(60):
        left, right = np.sort(a + np.uint64(k * 999_983)), np.sort(np.concatenate([a[:270], b[:30]]) + np.uint64(k * 999_983))
        keys = n.band_keys(np.concatenate([left, right]), np.ones(600), np.array([0, 300, 600]))
        alike += (keys[0] == keys[1]).mean()
    assert abs(alike / 60 - (270 / 330) ** n.BAND_ROWS) < 0.08


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)] + [(50, 40), (41, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 40: 40, 41: 40, 50: 40}
