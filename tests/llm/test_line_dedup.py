import random
from pathlib import Path

from pyspark.sql import functions as F

from metafold.llm import line_dedup
from metafold.session import work_root


def brute_force(docs, threshold=0.8):
    lines = sorted((i, k, x) for i, t in docs for k, x in enumerate((t or "").split("\n")))
    gone = set()
    for n, (i, k, x) in enumerate(lines):
        own = set(x.lower().split())
        for _, _, y in lines[:n]:
            other = set(y.lower().split())
            if own and other and len(own & other) / len(own | other) >= threshold - 1e-9:
                gone.add((i, k))
                break
    return gone


def test_equals_brute_force(spark):
    r = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    kept = [[r.choice(words) for _ in range(r.randrange(1, 30))] for _ in range(40)]
    docs = [(-1, None), (0, ""), (1, "\n \n"), (2, "hot line\n" * 50), (3, "HOT Line hot")]
    for i in range(4, 60):
        lines = []
        for _ in range(r.randrange(1, 5)):
            line = list(r.choice(kept))
            for _ in range(r.randrange(0, 4)):
                line[r.randrange(len(line))] = r.choice(words)
            lines.append(" ".join(line))
        docs.append((i, "\n".join(lines)))
    frame = spark.createDataFrame([(i, t, 5, "x") for i, t in docs], "doc_id long, text string, n_chars int, words string")
    gone = brute_force(docs)
    assert {(x.doc_id, x.position) for x in line_dedup.repeated_lines(frame).collect()} == gone
    out = line_dedup.without_repeated_lines(frame)
    assert out.schema == frame.schema
    rows = {x.doc_id: x for x in out.collect()}
    for i, t in docs:
        want = t and "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone)
        assert rows[i].text == want
    assert line_dedup.without_repeated_lines(frame.limit(0)).count() == 0


def test_column_names_don_t_clash(spark):
    rows = [(1, "a b c\nd e f", 1, 2, 3), (2, "d e f\n\ng", 1, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int, row int, flags int")
    out = line_dedup.without_repeated_lines(docs)
    assert out.schema == docs.schema
    assert sorted(map(tuple, out.collect())) == [rows[0], (2, "\ng", 1, 2, 3)]


def test_texts_of_very_many_lines(spark):
    lines = [f"w{i}" for i in range(80_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "w5\nnew")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert out == {1: "\n".join(lines), 2: "new"}


def test_words_with_one_hash_differ(spark):
    word = F.concat(F.lit("key"), F.col("id").cast("string"))
    same = spark.range(400_000).select(word.alias("word")).groupBy(F.hash("word")).agg(F.collect_list("word").alias("words"))
    a, b = same.where("size(words) > 1").first().words[:2]
    docs = spark.createDataFrame([(1, a), (2, b), (3, f"one two three {a}"), (4, f"one two three {b}")], "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).count() == 0


def test_long_lines_and_ids_that_share_a_bit(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MARK_BITS", 4)
    monkeypatch.setattr(line_dedup, "LONG_LINE", 10)
    r = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    kept = [r.sample(words, r.randrange(8, 40)) for _ in range(25)]
    docs = [(0, None), (1, "")]
    for i in range(2, 40):
        lines = [list(r.choice(kept)) for _ in range(3)]
        for line in lines:
            for _ in range(r.randrange(0, 5)):
                line[r.randrange(len(line))] = r.choice(words)
        docs.append((i, "\n".join(map(" ".join, lines))))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    gone = brute_force(docs)
    assert 10 < len(gone) < 110
    want = {i: t and "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in docs}
    assert {x.doc_id: x.text for x in line_dedup.without_repeated_lines(frame).collect()} == want


def test_texts_are_not_stored_again(spark):
    r = random.Random(7)
    docs = [(i, "\n".join(" ".join(f"{r.getrandbits(60):x}" for _ in range(20)) for _ in range(5))) for i in range(1000)]
    root = Path(work_root(spark).removeprefix("file:"))
    before = {f for f in root.rglob("*") if f.is_file()}
    assert line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).count() == 1000
    stored = sum(f.stat().st_size for f in root.rglob("*") if f.is_file() and f not in before)
    assert stored < sum(len(t) for _, t in docs) / 4
