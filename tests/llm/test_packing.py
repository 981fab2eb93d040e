import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from metafold.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(6))
def test_every_token_once_and_little_padding(seed):
    r = random.Random(seed)
    top = [3, 40, 700, 2048, 5000, 30000][seed]
    lengths = [r.randrange(1, top + 1) for _ in range(300)]
    sequences = packing.pack(lengths)
    found = sorted(p for _, pieces in sequences for p in pieces)
    at = {}
    for doc, start, length in found:
        assert length > 0 and start == at.get(doc, 0)
        at[doc] = start + length
    assert at == dict(enumerate(lengths))
    filled = [sum(p[2] for p in pieces) for _, pieces in sequences]
    assert sum(size != tier for size, (tier, _) in zip(filled, sequences, strict=True)) <= 1
    assert all(size <= tier for size, (tier, _) in zip(filled, sequences, strict=True))


def test_steps_get_equal_shares_of_each_tier():
    sequences = packing.pack([random.Random(5).randrange(1, 3000) for _ in range(900)])
    groups = packing.step_groups(sequences, 32_768)
    sizes = [sum(t for (t, _), g in zip(sequences, groups, strict=True) if g == k) for k in range(max(groups) + 1)]
    assert len(sizes) > 3 and max(sizes) - min(sizes) <= 2 * 2048


def test_pieces_rebuild_the_documents(spark):
    texts = [None, "", "One two, three!", "word " * 5000, "a" * 3000, "One two, three!"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, tier int")
    rows = packing.pack_documents(docs, PATH).collect()
    known = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in own for x in r.ids]
        assert ids == known.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
        assert {r.doc_tokens for r in own} == {len(ids)}
    for s in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
