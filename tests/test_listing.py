import datetime as dt

from pyspark.sql import functions as F

from metafold import schemas
from metafold.operators import listing as lst
from metafold.sources.landed import read_landed

T0 = dt.datetime(2024, 3, 1)
T1 = dt.datetime(2024, 3, 2)


def _item(i, etag="e"):
    return f'{{"id": "d{i}", "name": "n{i}", "type": "dataset", "properties": {{"a": null}}, "etag": "{etag}"}}'


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.struct_of(schemas.LISTING_PAGES))


def test_quarantine_second_item_without_etag(spark):
    no_etag = '{"id": "d2", "name": "n2", "type": "dataset", "properties": {}}'
    rows = [(1, "rg", "f", "datasets", T0, 1, [_item(1), no_etag, _item(3)], None, T0)]
    items = lst.classify_items(lst.flatten_items(pages_df(spark, rows)))
    got = sorted((r.position, r.reason) for r in items.collect())
    assert got == [(1, None), (2, "missing_member"), (3, None)]


def test_reject_reasons(spark):
    texts = ["null", "[1]", '{"id": null, "name": 1, "type": 2, "properties": 3, "etag": 4}', "{'id': 1}", '{"id": "x"']
    rows = [(1, "rg", "f", "datasets", T0, 1, texts, None, T0)]
    items = lst.classify_items(lst.flatten_items(pages_df(spark, rows)))
    got = [r.reason for r in items.orderBy("position").collect()]
    assert got == ["not_object", "not_object", "null_id", "invalid_json", "invalid_json"]


def test_properties_keep_null_members(spark):
    rows = [(1, "rg", "f", "datasets", T0, 1, [_item(1)], None, T0)]
    items = lst.accepted_items(pages_df(spark, rows))
    row = items.select(*lst.catalog_columns(F.col("item"))).first()
    assert row.properties == '{"a":null}'
    assert (row.id, row.name, row.type, row.etag) == ("d1", "n1", "dataset", "e")


def test_accepted_plus_rejected_equals_items(spark, odd):
    pages = read_landed(spark, odd, "listing_pages")
    items = lst.classify_items(lst.flatten_items(lst.pages_in_use(pages)))
    total = items.count()
    ok = items.where(F.col("reason").isNull()).count()
    bad = items.where(F.col("reason").isNotNull()).count()
    assert ok + bad == total and bad > 0
