from pyspark.sql import functions as F

from metafold.llm import fingerprints as f


def test_likeness_follows_the_share_of_common_runs(spark):
    """Against the exact share of runs of three words, counted one by one."""
    base = [f"w{i}" for i in range(900)]
    texts = [base, ["new", *base], base[450:] + base[:450], base[:600] + [f"x{i}" for i in range(300)], [f"y{i}" for i in range(900)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = f.fingerprints(docs, ["doc_id"]).select("doc_id", F.struct("checks", "runs", "lanes").alias("p"))
    pairs = prints.toDF("a", "pa").join(prints.toDF("b", "pb")).select("a", "b", f.likeness(F.col("pa"), F.col("pb")).alias("near"))

    def runs(words):
        return {tuple(words[i : i + 3]) for i in range(len(words))}

    for r in pairs.collect():
        one, other = runs(texts[r.a]), runs(texts[r.b])
        assert abs(r.near - 2 * len(one & other) / (len(one) + len(other))) < 0.2, (r.a, r.b)


def test_paragraphs_add_up_in_any_order(spark):
    docs = spark.createDataFrame([(1, "one two\nthree four five six"), (2, "three four five six\none two"), (3, "one two"), (4, "three four five six")], "doc_id long, text string")
    prints = f.fingerprints(docs, ["doc_id"]).select("doc_id", F.struct("checks", "runs", "lanes").alias("p"))
    own = {r.doc_id: r.t for r in prints.select("doc_id", f.as_text(F.col("p")).alias("t")).collect()}
    assert own[1] == own[2]
    pair = prints.where("doc_id = 3").select(F.col("p").alias("a")).join(prints.where("doc_id = 4").select(F.col("p").alias("b")))
    whole = f.combine(F.col("a"), F.col("b"))
    row = pair.select(f.as_text(whole).alias("sum"), f.as_text(f.combine(whole, F.col("b"), -1)).alias("rest")).first()
    assert row.sum == own[1] and row.rest == own[3]


def test_no_documents(spark):
    assert f.fingerprints(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
