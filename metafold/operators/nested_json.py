"""Objects at any depth of JSON values, found level by level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metafold.operators.graph import persisted


def _members(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def _elements(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def nested_objects(values: DataFrame, keep: Sequence[str], folder: str) -> DataFrame:
    """Every JSON object in the variant column ``value``, itself or at any depth inside it.

    One row per object, with the columns ``keep`` of the row it was found in. Each level
    is written to ``folder``, so the plan doesn't grow with the depth, and only objects
    and arrays go on to the next one.
    """
    level = persisted(values.select(*keep, "value"), folder)
    levels = []
    while not level.isEmpty():
        levels.append(level.where(_members(F.col("value")).isNotNull()))
        inner = F.coalesce(F.map_values(_members(F.col("value"))), _elements(F.col("value")))
        inner = level.select(*keep, F.explode(inner).alias("value"))
        level = persisted(inner.where(_members(F.col("value")).isNotNull() | _elements(F.col("value")).isNotNull()), folder)
    out = levels[0] if levels else level
    for more in levels[1:]:
        out = out.unionByName(more)
    return out


def kind_of(value: Column) -> Column:
    """array, boolean, null, number, object or string."""
    name = F.schema_of_variant(value)
    return (
        F.when(name.startswith("OBJECT"), "object")
        .when(name.startswith("ARRAY"), "array")
        .when(name == "STRING", "string")
        .when(name == "BOOLEAN", "boolean")
        .when(name == "VOID", "null")
        .otherwise("number")
    )


def nested_fields(values: DataFrame, keep: Sequence[str], folder: str) -> DataFrame:
    """Every member of every JSON object in the variant column ``value``, at any depth.

    One row per member, with the columns ``keep`` of the row it was found in, its ``path``
    (names joined by dots, with ``[]`` for each array entered) and its ``kind``. Levels are
    written to ``folder`` like those of ``nested_objects``.
    """
    level = persisted(values.select(*keep, F.lit(None).cast("string").alias("path"), "value"), folder)
    fields = None
    while fields is None or not level.isEmpty():
        members = level.select(*keep, F.col("path").alias("above"), F.explode(_members(F.col("value"))).alias("name", "value"))
        members = members.select(*keep, F.concat_ws(".", "above", "name").alias("path"), "value")
        found = members.select(*keep, "path", kind_of(F.col("value")).alias("kind"))
        fields = found if fields is None else fields.unionByName(found)
        elements = level.select(*keep, F.concat(F.coalesce("path", F.lit("")), F.lit("[]")).alias("path"), F.explode(_elements(F.col("value"))).alias("value"))
        inner = members.unionByName(elements)
        level = persisted(inner.where(_members(F.col("value")).isNotNull() | _elements(F.col("value")).isNotNull()), folder)
    return fields
