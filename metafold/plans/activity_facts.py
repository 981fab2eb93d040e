"""Activity runs prepared for analysts: a wide fact table and a catalog of payload fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.functions.json_text import parse_strict, string_member
from metafold.operators import records as rec
from metafold.operators.graph import persisted
from metafold.operators.nested_json import nested_fields
from metafold.plans.catalog_reports import accepted_in_use
from metafold.plans.run_reports import run_tree_descendants
from metafold.session import new_run_folder
from metafold.sources.landed import read_landed

FACTORY = ["resource_group", "factory_name"]
KEYS = ["pipeline_run_id", "activity_run_id"]
MEASURES = [
    *FACTORY, "pipeline_name", "activity_name", "activity_type", "linked_service_name", "status",
    "activity_run_start", "activity_run_end", "duration_in_ms",
]
PAYLOADS = ["additional_properties", "input", "output", "error"]

_STRING = r'"(?:[^"\\]++|\\.)*+"'
#: The next string that isn't a member's name, with all that comes before it as group 1.
STRING_VALUE = rf'(?s)\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'
#: The next number outside strings, likewise.
NUMBER_VALUE = rf'(?s)\G((?:[^"0-9-]++|{_STRING})*+)[0-9-][0-9.eE+-]*+'


def run_origins(runs: DataFrame, folder: str) -> DataFrame:
    """Per run, its status and the top-level run behind it, with what started that one.

    Runs that start each other in a circle have no top-level run.
    """
    runs = persisted(runs, folder)
    tree = run_tree_descendants(runs, folder).select("run_id", "root_run_id")
    roots = runs.select(
        F.col("run_id").alias("root_run_id"),
        F.col("pipeline_name").alias("root_pipeline_name"),
        string_member(parse_strict(F.col("invoked_by")), "$.name").alias("started_by"),
    )
    origins = tree.join(roots, "root_run_id")
    return runs.select("run_id", F.col("status").alias("run_status")).join(origins, "run_id", "left")


def property_by_name(items: DataFrame, entity: str, path: str, name: str, value: str) -> DataFrame:
    """One text property of the definitions of an entity, per factory and ``name``; the greatest if several share it."""
    item = F.col("item")
    named = items.where(F.col("entity") == entity).select(*FACTORY, string_member(item, "$.name").alias(name), string_member(item, path).alias(value))
    return named.where(F.col(name).isNotNull()).groupBy(*FACTORY, name).agg(F.max(value).alias(value))


def activity_run_facts(latest: DataFrame, runs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """Every activity run with its run, the top-level run behind it, its connection's type and its pipeline's folder.

    ``latest`` and ``runs`` are the current states of activity and pipeline runs, ``items``
    the definitions in use. Each side has one row per key, so no activity run is repeated.
    """
    origins = run_origins(runs, folder).withColumnRenamed("run_id", "pipeline_run_id")
    types = property_by_name(items, "linked_services", "$.properties.type", "linked_service_name", "connection_type")
    folders = property_by_name(items, "pipelines", "$.properties.folder.name", "pipeline_name", "workflow_folder")
    facts = latest.join(origins, "pipeline_run_id", "left").join(types, [*FACTORY, "linked_service_name"], "left").join(folders, [*FACTORY, "pipeline_name"], "left")
    return facts.select(*KEYS, *MEASURES, "run_status", "root_run_id", "root_pipeline_name", "started_by", "connection_type", "workflow_folder")


def activity_run_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact table that dashboards read, and return it."""
    folder = new_run_folder(spark, "activity_run_facts")
    latest = rec.activity_latest_state(read_landed(spark, root, "activity_run_feed"), MEASURES)
    runs = rec.run_latest_state(read_landed(spark, root, "pipeline_run_feed"), ["pipeline_name", "status", "invoked_by"])
    return persisted(activity_run_facts(latest, runs, accepted_in_use(spark, root), folder), f"{folder}/facts")


def shape(payload: Column) -> Column:
    """Valid JSON text with every string value emptied and every number set to 0."""
    return F.regexp_replace(F.regexp_replace(payload, STRING_VALUE, '$1""'), NUMBER_VALUE, r"$1\0")


def payload_fields(feed: DataFrame, folder: str) -> DataFrame:
    """Every field at any depth of activity payloads, with its kinds of value.

    Payloads mostly differ in their values, not in their fields. They are reduced to their
    shapes first and counted, and only the different shapes are taken apart.
    """
    shapes = {f"_{c}": shape(F.col(c)) for c in PAYLOADS}
    latest = rec.activity_latest_state(feed.withColumns(shapes), ["activity_type", *shapes])
    each = latest.select("activity_type", "last_updated", F.explode(F.create_map(*[x for c in PAYLOADS for x in (F.lit(c), F.col(f"_{c}"))])).alias("payload", "shape"))
    field = ["activity_type", "payload", "path"]
    counted = each.where(F.col("shape").isNotNull()).groupBy("activity_type", "payload", "shape").agg(F.count(F.lit(1)).alias("records"), F.max("last_updated").alias("last_seen"))
    keep = ["activity_type", "payload", "shape", "records", "last_seen"]
    found = nested_fields(counted.withColumn("value", parse_strict(F.col("shape"))), keep, folder)
    # A shape may have a field several times, in an array; its records count once.
    per_shape = found.groupBy(*keep, "path").agg(F.collect_set("kind").alias("kinds"))
    return per_shape.groupBy(*field).agg(
        F.sum("records").alias("records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_sort("kinds"))))).alias("kinds"),
        F.max("last_seen").alias("last_seen"),
    )


def payload_field_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """What can be queried in the payloads of activity runs."""
    return payload_fields(read_landed(spark, root, "activity_run_feed"), new_run_folder(spark, "payload_field_catalog"))
