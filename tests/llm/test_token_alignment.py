import hashlib
import os
import random
from collections import Counter

import pytest

from metafold.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
# Texts made up to be hard to align.
ODD = [
    None, "", " ", "a", "  two  blanks ", "it's 1234 öäü ß", "日本語 テスト 123", "😀😀 a😀\n\n\tb", "▁ is a blank to one of them", "a▁b",
    "<|endoftext|> </s> <s> <unk> <0x41>", "\x00 zero \x7f", "é é", "x" * 900, "!" * 300, "\r\n 　 \xa0",
]


def random_texts(n, seed):
    r = random.Random(seed)
    parts = ["the", "ing", " ", "  ", "\n", "'s", "re", "é", "9", "!", "Zeit", "中", "ll", "😀"]
    return ["".join(r.choice(parts) for _ in range(r.randrange(60))) for _ in range(n)]


def brute_force(texts):
    """Compare every token of A with every token of B."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}

    def spans(tokens):
        at, out = 0, []
        for i, raw in tokens:
            out.append((i, at, at + len(raw)))
            at += len(raw)
        return out, b"".join(raw for _, raw in tokens)

    found = []
    for text in texts:
        of_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(f" {text or ''}", add_special_tokens=False).ids]
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        (a_spans, a_bytes), (b_spans, b_bytes) = spans(of_a), spans(of_b)
        if not text or a_bytes != f" {text}".encode() or b_bytes != a_bytes:
            found.append(([], [], []))
            continue
        links = [(i, j) for i, s, e in a_spans for j, t, f in b_spans if s < f and t < e]
        found.append((a_spans, b_spans, links))
    counts = Counter(pair for _, _, links in found for pair in links)
    most = Counter()
    for (_, j), count in counts.items():
        most[j] = max(most[j], count)
    out = []
    for a_spans, b_spans, links in found:
        cuts = sorted({e for _, _, e in a_spans} & {e for _, _, e in b_spans})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in own if low <= s and e <= cut) for own in (a_spans, b_spans)))
            low = cut
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((len(a_spans), len(b_spans), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest))
    return out


@pytest.mark.parametrize("keep", [True, False])
def test_equals_brute_force(spark, keep):
    texts = ODD + random_texts(150, 2) + ["the same text"] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_a int").repartition(3)
    found = token_alignment.align_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model", keep)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(brute_force(texts)):
        assert tuple(got[i])[1:8] == want, repr(texts[i])
        if keep:
            assert (len(got[i].a_ids), len(got[i].b_groups)) == want[:2]
            assert set(got[i].a_groups) == set(got[i].b_groups) == set(range(want[2]))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model").count() == 0
