import hashlib
import os
import random

import numpy as np
import pytest

from metafold.llm import byte_pairs

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts made up to meet every rule of the split pattern.
ODD = [
    "", " ", "  ", "\n", " \n ", "a", "'s", "it's we'll they're 'tis ''s \"'s 's't' 'll", "x 's", "I'M I'm'd",
    "a  b   c\t\td \n e\n\nf  ", "don't're've", "12 345 6a7", " !!  ?? ..a", "é́ ß Σας ΣΑΣ İstanbul ŉ",
    "日本語 テスト 123", "😀😀 a😀", " x  y  z", "a" * 700, "ab" * 400 + " " + "!" * 600, " " * 900, "'l 'r 'v'",
    "٣٤٥ ½ Ⅷ", "<|endoftext|> a",
]


def random_texts(n, seed=3):
    r = random.Random(seed)
    parts = ["the", "ing", " ", "  ", "\n", "'", "'s", "re", "é", "9", "!", "ß", "\t", "Zeit", "中", ".", "ll"]
    return ["".join(r.choice(parts) for _ in range(r.randrange(60))) for _ in range(n)]


def test_byte_ids_equal_the_library():
    import base64

    import tiktoken

    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + random_texts(600)
    encoder = byte_pairs.byte_encoder(path)
    ids, at = encoder.encode(texts)
    for i, text in enumerate(texts):
        own = ids[at[i] : at[i + 1]]
        assert own.tolist() == known.encode_ordinary(text), repr(text)
        assert encoder.decode(own) == text.encode()


def test_word_ids_equal_the_library():
    from tokenizers import Tokenizer

    path = f"{FOLDER}/word_bpe_49k.json"
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    texts = ODD + random_texts(600, seed=4)
    ids, at = byte_pairs.word_encoder(path).encode(texts)
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == known.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_words_with_one_polynomial_hash_are_told_apart():
    """The two words of this kind have equal sums of powers modulo 2**64, whatever the base."""
    import base64

    import tiktoken

    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    ids, at = byte_pairs.byte_encoder(path).encode(texts)
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == known.encode_ordinary(text)


def test_long_rows_merge_like_the_matrix():
    encoder = byte_pairs.byte_encoder(f"{FOLDER}/byte_bpe_50k.tiktoken")
    r = random.Random(1)
    for _ in range(30):
        word = "".join(r.choice("abcest ") for _ in range(r.randrange(2, 90))).encode()
        symbols = encoder.single[np.frombuffer(word, np.uint8)]
        matrix = byte_pairs.merge_matrix(symbols[None, :], encoder.pairs)[0]
        assert byte_pairs.merge_long(symbols, encoder.pairs).tolist() == matrix[matrix >= 0].tolist()


@pytest.mark.parametrize("rows", [[], [(1, None, 7), (2, "", 7), (3, "two words", 7), (4, "two words", 7)]])
def test_documents_keep_every_row(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    out = {r.doc_id: r for r in byte_pairs.encode_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").collect()}
    assert set(out) == {r[0] for r in rows}
    for doc_id, text, _ in rows:
        assert out[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert out[doc_id].n_tokens == len(out[doc_id].ids)
