import random

import numpy as np

from metafold.llm import toxicity

# Made-up insults and filler words: half of the insults appear only in the test texts,
# as misspellings of the known ones.
INSULTS = ["stupidhead", "worthlessly", "disgusting"]
MISSPELT = ["stupiidhead", "worthlesly", "disgustting"]
FILLER = "river stone walks under green morning table seven lights over quiet paper garden".split()


def make(n, insults, seed):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        words = [r.choice(FILLER) for _ in range(r.randrange(10, 60))]
        if i % 4 == 0:
            words[:: 6] = [r.choice(insults) for _ in words[:: 6]]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_learns_misspellings_and_keeps_every_row(spark):
    rows = make(400, INSULTS, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows] + [(None, 1), (5, None)], "doc_id long, label int")
    model = toxicity.train(docs, labels)
    unseen = make(200, MISSPELT, 2)
    right = (model.score([t for _, t, _ in unseen]) >= 0.5) == np.array([k == 1 for *_, k in unseen])
    assert right.mean() > 0.95

    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "river stone", None), (3, "river stone", None)], docs.schema)
    scored = toxicity.score_documents(odd, model).collect()
    assert [r.doc_id for r in scored] == [1, 2, 3, 3] and all(0 <= r.score <= 1 for r in scored)
    kept = toxicity.without_toxic(docs, model)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, _, k in rows if k == 0}
    assert toxicity.without_toxic(docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "river")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert model.score(["anything", ""]).max() < 0.5
    model = toxicity.train(docs, spark.createDataFrame([(8, 0), (9, 1)], "doc_id long, label int"))
    assert model.score(["anything"]).max() < 0.5
