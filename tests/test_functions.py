import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metafold.functions.json_text import (
    default_empty,
    fill_nulls,
    json_top_type,
    member_count,
    parse_strict,
)
from metafold.functions.times import (
    END_SENTINEL,
    START_SENTINEL,
    duration_hms,
    utc_timestamp,
    with_sentinel,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_duration_hms_golden(spark):
    cases = {
        None: "00:00:00",
        999: "00:00:00",
        59999: "00:00:59",
        3661000: "01:01:01",
        90000000: "25:00:00",
        360000000: "100:00:00",
        -1000: "-1:59:59",
    }
    df = one_col(spark, list(cases), "ms bigint")
    got = {r.ms: r.d for r in df.select("ms", duration_hms(F.col("ms")).alias("d")).collect()}
    assert got == cases


def test_utc_timestamp_golden(spark):
    cases = {
        "2024-01-01T02:00:00+02:00": dt.datetime(2024, 1, 1, 0, 0),
        "2024-01-03T21:08:34-05:00": dt.datetime(2024, 1, 4, 2, 8, 34),
        "2024-01-01T12:26:44.6804989Z": dt.datetime(2024, 1, 1, 12, 26, 44, 680498),
        "2024-01-01 00:00:00.000": dt.datetime(2024, 1, 1),
        "2024-01-01": None,
        "garbage": None,
        "2024-01-01T25:00:00Z": None,
    }
    df = one_col(spark, list(cases), "t string")
    got = {r.t: r.u for r in df.select("t", utc_timestamp(F.col("t")).alias("u")).collect()}
    assert got == cases


def test_utc_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = one_col(spark, ["2024-01-01T02:00:00+02:00", "2024-01-01T00:00:00"], "t string")
        got = sorted(r.u for r in df.select(utc_timestamp(F.col("t")).alias("u")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)]


def test_sentinels(spark):
    df = one_col(spark, [None, "nope"], "t string")
    rows = df.select(
        "t",
        with_sentinel(F.col("t"), START_SENTINEL).alias("s"),
        with_sentinel(F.col("t"), END_SENTINEL).alias("e"),
    ).collect()
    got = {r.t: (r.s, r.e) for r in rows}
    assert got[None] == (dt.datetime(1900, 1, 1), dt.datetime(2999, 1, 1))
    assert got["nope"] == (None, None)


def test_fill_nulls_golden(spark):
    cases = {
        '{"a":null,"d":[null,{"e":null}]}': '{"a":"None","d":[null,{"e":"None"}]}',
        '{"a":":null"}': '{"a":":null"}',
        "null": "null",
        '{"k\\\\": null , "q":"x\\"y:null"}': '{"k\\\\":"None" , "q":"x\\"y:null"}',
    }
    df = one_col(spark, list(cases), "t string")
    got = {r.t: r.f for r in df.select("t", fill_nulls(F.col("t")).alias("f")).collect()}
    assert got == cases


def test_default_empty_golden(spark):
    cases = {None: "{}", "null": "{}", '"None"': "{}", ' "None" ': "{}", "[]": "[]", "0": "0", '""': '""', "{'a': 1}": "{'a': 1}"}
    df = one_col(spark, list(cases), "t string")
    got = {r.t: r.r for r in df.select("t", default_empty(F.col("t")).alias("r")).collect()}
    assert got == cases


def test_strict_json_validity(spark):
    valid = ['{}', '[]', 'null', '"None"', ' {"a" : null } ', 'true', '1.5e3', '-0', '[1]', '"s"']
    invalid = [
        "None", "{'a': 1}", '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}]', '1]', '1, 2', "NaN",
        "01", '{"a":1,}', "{a:1}", "", "  ", "[1,2", '{"a": "x', "True", "+1",
    ]
    df = one_col(spark, valid + invalid, "t string")
    got = {r.t: r.ok for r in df.select("t", parse_strict(F.col("t")).isNotNull().alias("ok")).collect()}
    assert all(got[t] for t in valid)
    assert not any(got[t] for t in invalid)


def test_top_type_and_members(spark):
    df = one_col(spark, ['{"a":1,"b":{"c":2}}', "[1,2]", '"x"', "12", "false", "null"], "t string")
    rows = df.select("t", json_top_type(F.col("t")).alias("k"), member_count(F.col("t")).alias("n")).collect()
    got = {r.t: (r.k, r.n) for r in rows}
    assert got['{"a":1,"b":{"c":2}}'] == ("object", 2)
    assert got["[1,2]"][0] == "array"
    assert got['"x"'][0] == "string"
    assert got["12"][0] == "number"
    assert got["false"][0] == "boolean"
    assert got["null"][0] == "null"


def _model_fill(value):
    """Recursive Python model of null filling."""
    if isinstance(value, dict):
        return {k: ("None" if v is None else _model_fill(v)) for k, v in value.items()}
    if isinstance(value, list):
        return [None if v is None else _model_fill(v) for v in value]
    return value


_keys = st.text(alphabet=st.sampled_from('ab:"\\ nul'), min_size=0, max_size=4)
_leaves = st.none() | st.booleans() | st.integers(-5, 5) | st.text(alphabet=st.sampled_from('a:"\\ null{}[],'), max_size=6)
_json = st.recursive(
    _leaves,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(_keys, inner, max_size=3),
    max_leaves=12,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(_json, min_size=1, max_size=8), st.booleans())
def test_fill_nulls_matches_recursive_model(spark, values, spaced):
    sep = (", ", ": ") if spaced else (",", ":")
    texts = [json.dumps(v, separators=sep) for v in values]
    df = one_col(spark, texts, "t string")
    rows = df.select("t", fill_nulls(F.col("t")).alias("f")).collect()
    for r in rows:
        assert json.loads(r.f) == _model_fill(json.loads(r.t))
