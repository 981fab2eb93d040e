"""Definition listings: pages in use, items, acceptance and projection.

A listing is the set of pages landed for one (resource_group, factory_name, entity) at
one ``listing_at``. Pages landed twice share a ``page_id``. Items are JSON texts; each is
parsed once into a variant and every later field is read from that variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metafold.functions.json_text import (
    json_member,
    json_member_text,
    json_top_type,
    member_string,
    parse_strict,
)

LISTING_KEYS = ["resource_group", "factory_name", "entity"]
# The five members every listed definition carries.
KNOWN_MEMBERS = ("id", "name", "type", "properties", "etag")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages landed twice (same page_id, whole row repeated) count once."""
    return pages.dropDuplicates(["page_id"])


def pages_in_use(pages: DataFrame) -> DataFrame:
    """Pages of the latest listing of every (resource_group, factory_name, entity).

    The latest ``listing_at`` per listing key is a small aggregate over key columns; a
    semi join keeps the matching pages, so no task ever holds all pages of one factory.
    """
    latest = pages.groupBy(*LISTING_KEYS).agg(F.max("listing_at").alias("listing_at"))
    return distinct_pages(pages.join(latest, LISTING_KEYS + ["listing_at"], "left_semi"))


def cap_pages(pages: DataFrame, max_pages: int | Column | None) -> DataFrame:
    """Keep pages numbered up to ``max(1, max_pages)``: the first page is always read.

    A column for ``max_pages`` can set another limit for every factory.
    """
    if max_pages is None:
        return pages
    limit = max_pages if isinstance(max_pages, Column) else F.lit(int(max_pages))
    return pages.where(F.col("page_no") <= F.greatest(F.lit(1), limit))


def flatten_items(pages: DataFrame) -> DataFrame:
    """One row per element of ``value``, with its 1-based ``position``; empty pages give
    no rows."""
    return pages.select(
        "page_id",
        "resource_group",
        "factory_name",
        "entity",
        "listing_at",
        "page_no",
        F.posexplode("value").alias("position", "item_text"),
    ).withColumn("position", (F.col("position") + 1).cast("int"))


def item_reject_reason(item: Column, text: Column) -> Column:
    """Why a listed item is not accepted, or null when it is."""
    missing = F.lit(False)
    for m in KNOWN_MEMBERS:
        missing = missing | json_member(item, f"$.{m}").isNull()
    return (
        F.when(item.isNull(), F.lit("invalid_json"))
        .when(json_top_type(text) != "object", F.lit("not_object"))
        .when(missing, F.lit("missing_member"))
        .when(F.is_variant_null(json_member(item, "$.id")), F.lit("null_id"))
    )


def classify_items(items: DataFrame) -> DataFrame:
    """Add the parsed ``item`` variant and a ``reason`` (null for accepted items)."""
    parsed = items.withColumn("item", parse_strict(F.col("item_text")))
    return parsed.withColumn("reason", item_reject_reason(F.col("item"), F.col("item_text")))


def accepted_items(pages: DataFrame) -> DataFrame:
    """Accepted items of the given pages, with their parsed variant."""
    return classify_items(flatten_items(pages)).where(F.col("reason").isNull())


def catalog_columns(item: Column) -> list[Column]:
    """id, name, type, properties (JSON text, nulls kept) and etag of an item."""
    return [
        member_string(item, "$.id").alias("id"),
        member_string(item, "$.name").alias("name"),
        member_string(item, "$.type").alias("type"),
        json_member_text(item, "$.properties").alias("properties"),
        member_string(item, "$.etag").alias("etag"),
    ]


def extra_members(item: Column) -> Column:
    """JSON object of the top-level members beyond the five known ones (``{}`` if none)."""
    members = F.try_variant_get(item, "$", "map<string,variant>")
    extra = F.map_filter(members, lambda k, _: ~k.isin(*KNOWN_MEMBERS))
    return F.coalesce(F.to_json(extra), F.lit("{}"))
