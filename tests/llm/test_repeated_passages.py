import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from metafold.llm import repeated_passages as p


def brute_force(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone, strict=True) if not g)).hexdigest()))
    return out


@pytest.mark.parametrize("sorted_segments", [2_000, 3, 0])
def test_equals_brute_force(spark, sorted_segments):
    r = random.Random(8)
    def word():
        return "".join(r.choice("abcdé") for _ in range(r.randrange(1, 9)))

    def prose(n):
        return " ".join(word() for _ in range(n))

    shared = [prose(25) for _ in range(4)]
    texts = [None, "", "short", "a" * 700, "ab" * 300, prose(300)]
    texts += [texts[5], texts[5][:400] + "X" + texts[5][400:], prose(20) + texts[3][:90]]
    for _ in range(25):
        texts.append(prose(r.randrange(30)) + r.choice(shared) + prose(r.randrange(40)) + r.choice(shared)[: r.randrange(60, 140)])
    docs = spark.createDataFrame([(i * 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ranges string")
    got = {x.doc_id // 7: x for x in p.remove_repeated_passages(docs, 80, sorted_segments).collect()}
    assert set(got) == set(range(len(texts)))
    for i, want in enumerate(brute_force([(t or "").encode() for t in texts], 80)):
        assert (got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == want, i
        assert got[i].n_bytes == len((texts[i] or "").encode())


def test_suffix_order():
    r = random.Random(3)
    data = np.frombuffer("".join(r.choice("ab") * r.randrange(1, 9) for _ in range(400)).encode(), np.uint8)
    starts = np.arange(len(data) - 30)
    ordered, _ = p.sort_suffixes(data, starts, 30)
    raw = data.tobytes()
    assert ordered.tolist() == sorted(starts.tolist(), key=lambda i: (raw[i : i + 30], i))


def test_no_documents(spark):
    assert p.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
