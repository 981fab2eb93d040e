import hashlib

from metafold.llm.digest_index import DigestIndex, exact_duplicates, text_digest


def plain(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_equal_texts_keep_the_largest_id(spark, scratch):
    texts = [None, "", "Ab Ç", "ab Ç", "ab ç", "x" * 100_000, "X" * 100_000, "ab Ç", " ab ç", *["copy"] * 300]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    out = {r.doc_id: r for r in exact_duplicates(docs, DigestIndex(spark, f"{scratch}/index", 4)).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        same = [k for k, t in enumerate(texts) if plain(t) == plain(text)]
        assert (out[i].keep_id, out[i].group_size, out[i].kept) == (max(same), len(same), i == max(same))
        assert out[i].text_sha256 == hashlib.sha256(plain(text).encode()).hexdigest()


def test_later_loads_and_reopened_index(spark, scratch):
    def digests(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return docs.select("doc_id", text_digest(docs.text).alias("digest"))

    index = DigestIndex(spark, f"{scratch}/index", 4)
    index.add(digests([(1, "a"), (2, "a"), (3, "b")]))
    again = DigestIndex(spark, f"{scratch}/index", 8)
    assert again.buckets == 4
    for _ in range(2):
        again.add(digests([(8, "a"), (9, "c")]))
    assert {r.keep_id for r in again.entries().collect()} == {2, 3, 9} and again.entries().count() == 3
    assert {(r.doc_id, r.keep_id) for r in again.resolve(digests([(8, "a"), (9, "c")])).collect()} == {(8, 2), (9, 9)}


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs, DigestIndex(spark, f"{scratch}/index", 4)).count() == 0
