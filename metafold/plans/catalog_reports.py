"""Reports over the definitions in use: column catalog, activity catalog, dataset
references, trigger-to-pipeline map and the dependency graphs between definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.functions.json_text import member_string, variant_text
from metafold.operators import graph
from metafold.operators import listing as lst
from metafold.operators.nested_json import nested_objects
from metafold.operators.records import activity_latest_state
from metafold.plans.run_reports import medians
from metafold.session import new_run_folder
from metafold.sources.landed import read_landed

FACTORY = ["resource_group", "factory_name"]


def accepted_in_use(spark: SparkSession, root: str, entity: str | None = None) -> DataFrame:
    pages = read_landed(spark, root, "listing_pages")
    if entity is not None:
        pages = pages.where(F.col("entity") == entity)
    return lst.accepted_items(lst.pages_in_use(pages))


def _array(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "array<variant>")


def _name(value: Column) -> Column:
    return member_string(value, "$.name")


def dataset_column_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per declared column of every dataset definition in use."""
    ds = accepted_in_use(spark, root, "datasets")
    cols = ds.select(
        "page_id",
        "position",
        *FACTORY,
        _name(F.col("item")).alias("dataset_name"),
        F.posexplode(_array(F.col("item"), "$.properties.schema")).alias("i", "col"),
    )
    return cols.select(
        "page_id",
        "position",
        (F.col("i") + 1).cast("int").alias("column_position"),
        *FACTORY,
        "dataset_name",
        member_string(F.col("col"), "$.name").alias("column_name"),
        member_string(F.col("col"), "$.type").alias("column_type"),
    )


def pipeline_activities(items: DataFrame) -> DataFrame:
    """One row per activity declared in each accepted pipeline item."""
    return items.select(
        "page_id",
        "position",
        *FACTORY,
        _name(F.col("item")).alias("workflow_name"),
        F.posexplode(_array(F.col("item"), "$.properties.activities")).alias("i", "act"),
    )


def _refs(value: Column, path: str) -> Column:
    """referenceName of each element of the array at ``path`` (nulls dropped)."""
    refs = F.transform(F.coalesce(_array(value, path), F.array()), lambda x: member_string(x, "$.referenceName"))
    return F.filter(refs, lambda r: r.isNotNull())


def workflow_activity_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    acts = pipeline_activities(accepted_in_use(spark, root, "pipelines"))
    a = F.col("act")
    deps = F.transform(F.coalesce(_array(a, "$.dependsOn"), F.array()), lambda d: member_string(d, "$.activity"))
    return acts.select(
        "page_id",
        "position",
        (F.col("i") + 1).cast("int").alias("activity_position"),
        *FACTORY,
        "workflow_name",
        _name(a).alias("activity_name"),
        member_string(a, "$.type").alias("activity_type"),
        member_string(a, "$.linkedServiceName.referenceName").alias("linked_service"),
        F.array_sort(F.array_distinct(F.filter(deps, lambda d: d.isNotNull()))).alias("depends_on"),
        F.coalesce(F.size(_array(a, "$.inputs")), F.lit(0)).cast("int").alias("n_inputs"),
        F.coalesce(F.size(_array(a, "$.outputs")), F.lit(0)).cast("int").alias("n_outputs"),
        member_string(a, "$.typeProperties.pipeline.referenceName").alias("child_workflow"),
    )


def dataset_links(pipelines: DataFrame) -> DataFrame:
    """(factory, workflow, activity, dataset, direction) declared by pipeline items."""
    acts = pipeline_activities(pipelines)
    a = F.col("act")
    ins = acts.select(*FACTORY, "workflow_name", _name(a).alias("activity_name"),
                      F.explode(_refs(a, "$.inputs")).alias("dataset_name"), F.lit("in").alias("direction"))
    outs = acts.select(*FACTORY, "workflow_name", _name(a).alias("activity_name"),
                       F.explode(_refs(a, "$.outputs")).alias("dataset_name"), F.lit("out").alias("direction"))
    return ins.unionByName(outs).distinct()


def dataset_references_job(spark: SparkSession, root: str) -> DataFrame:
    links = dataset_links(accepted_in_use(spark, root, "pipelines"))
    names = accepted_in_use(spark, root, "datasets").select(
        *FACTORY, _name(F.col("item")).alias("dataset_name")
    ).distinct().withColumn("dataset_exists", F.lit(True))
    out = links.join(names, [*FACTORY, "dataset_name"], "left")
    return out.select(
        *FACTORY, "workflow_name", "activity_name", "dataset_name", "direction",
        F.coalesce("dataset_exists", F.lit(False)).alias("dataset_exists"),
    )


def unused_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    ds = accepted_in_use(spark, root, "datasets").select(
        *FACTORY,
        _name(F.col("item")).alias("dataset_name"),
        member_string(F.col("item"), "$.properties.linkedServiceName.referenceName").alias("ls"),
    )
    used = dataset_links(accepted_in_use(spark, root, "pipelines")).select(*FACTORY, "dataset_name").distinct()
    unused = ds.where(F.col("dataset_name").isNotNull()).join(used, [*FACTORY, "dataset_name"], "left_anti")
    return unused.groupBy(*FACTORY, "dataset_name").agg(F.max("ls").alias("linked_service"))


def trigger_targets(triggers: DataFrame) -> DataFrame:
    """(factory, trigger, pipeline, parameters, kind, state) per pipelines_and_params entry."""
    t = triggers.select(
        *FACTORY,
        _name(F.col("item")).alias("trigger_name"),
        member_string(F.col("item"), "$.properties.kind").alias("kind"),
        member_string(F.col("item"), "$.properties.runtime_state").alias("runtime_state"),
        F.explode(_array(F.col("item"), "$.properties.pipelines_and_params")).alias("pp"),
    )
    params = F.coalesce(variant_text(F.try_variant_get(F.col("pp"), "$.parameters", "variant")), F.lit("{}"))
    return t.select(
        *FACTORY,
        "trigger_name",
        member_string(F.col("pp"), "$.pipelineReference.referenceName").alias("workflow_name"),
        params.alias("parameters"),
        "kind",
        "runtime_state",
    )


def trigger_workflow_map_job(spark: SparkSession, root: str) -> DataFrame:
    m = trigger_targets(accepted_in_use(spark, root, "triggers"))
    return m.dropDuplicates([*FACTORY, "trigger_name", "workflow_name", "parameters"])


def untriggered_workflows_job(spark: SparkSession, root: str) -> DataFrame:
    pipes = accepted_in_use(spark, root, "pipelines")
    names = pipes.select(*FACTORY, _name(F.col("item")).alias("workflow_name")).where(
        F.col("workflow_name").isNotNull()
    ).distinct()
    targets = trigger_targets(accepted_in_use(spark, root, "triggers"))
    started = targets.where(F.col("runtime_state") == "Started").select(*FACTORY, "workflow_name")
    stopped = targets.where(~F.col("runtime_state").eqNullSafe(F.lit("Started"))).select(
        *FACTORY, "workflow_name"
    ).distinct().withColumn("has_stopped_trigger", F.lit(True))
    acts = pipeline_activities(pipes)
    children = acts.select(
        *FACTORY,
        F.col("workflow_name").alias("parent"),
        member_string(F.col("act"), "$.typeProperties.pipeline.referenceName").alias("workflow_name"),
    ).where(F.col("workflow_name").isNotNull() & ~F.col("parent").eqNullSafe(F.col("workflow_name")))
    reached = started.unionByName(children.select(*FACTORY, "workflow_name"))
    out = names.join(reached, [*FACTORY, "workflow_name"], "left_anti").join(
        stopped, [*FACTORY, "workflow_name"], "left"
    )
    return out.select(
        *FACTORY, "workflow_name", F.coalesce("has_stopped_trigger", F.lit(False)).alias("has_stopped_trigger")
    )


ITEM = ["page_id", "position"]


def activity_graph(pipelines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Declared activities and their dependencies, per pipeline item.

    Nodes have the item, its factory and workflow_name, and ``node``, the activity's name;
    edges have ``node`` and ``pred``, an activity of the same item that it waits for.
    """
    acts = pipeline_activities(pipelines)
    a = F.col("act")
    nodes = acts.select(*ITEM, *FACTORY, "workflow_name", _name(a).alias("node")).where(F.col("node").isNotNull()).distinct()
    deps = acts.select(
        *ITEM, _name(a).alias("node"),
        F.explode(F.transform(F.coalesce(_array(a, "$.dependsOn"), F.array()), lambda d: member_string(d, "$.activity"))).alias("pred"),
    )
    known = nodes.select(*ITEM, F.col("node").alias("pred"))
    return nodes, deps.where(F.col("node").isNotNull()).join(known, [*ITEM, "pred"], "left_semi")


def activity_dependency_depth_job(spark: SparkSession, root: str) -> DataFrame:
    """Longest chain of predecessors of every declared activity, per pipeline item."""
    nodes, edges = activity_graph(accepted_in_use(spark, root, "pipelines"))
    folder = new_run_folder(spark, "activity_dependency_depth")
    depth = graph.longest_path_depth(nodes.select(*ITEM, "node"), edges, ITEM, folder)
    names = nodes.select(*ITEM, "workflow_name").distinct()
    out = depth.join(names, ITEM, "left")
    return out.select(
        *ITEM, F.col("node").alias("activity_name"), "workflow_name", F.col("depth").cast("int")
    )


def critical_paths(pipelines: DataFrame, latest: DataFrame, folder: str) -> DataFrame:
    """Per pipeline item, the chain of dependent activities that takes longest.

    An activity weighs its median duration over the succeeded runs among ``latest`` (the
    current state of activity runs), or nothing if it has none. ``path_ms`` and ``path``
    are null if the item's activities wait for each other in a circle.
    """
    nodes, edges = activity_graph(pipelines)
    activity = [*FACTORY, "workflow_name", "node"]
    done = latest.where((F.col("status") == "Succeeded") & (F.col("duration_in_ms") >= 0)).select(
        *FACTORY, F.col("pipeline_name").alias("workflow_name"), F.col("activity_name").alias("node"), "duration_in_ms"
    )
    # Written once, as the median reads the runs several times.
    typical = medians(graph.persisted(done.dropna(subset=activity), folder), activity, "duration_in_ms")
    weighed = nodes.join(typical, activity, "left").select(*ITEM, "workflow_name", "node", F.coalesce("median", F.lit(0.0)).alias("weight"))
    weighed = graph.persisted(weighed, folder)
    paths = graph.heaviest_paths(weighed, edges, ITEM, folder)
    per_item = weighed.join(paths, [*ITEM, "node"]).groupBy(*ITEM).agg(
        F.max("workflow_name").alias("workflow_name"),
        F.max(F.struct("length", "path")).alias("best"),
        F.bool_or(F.col("length").isNull()).alias("circle"),
        F.sum("weight").alias("total_ms"),
    )
    known = ~F.col("circle")
    return per_item.select(
        *ITEM, "workflow_name", F.when(known, F.col("best.length")).alias("path_ms"), F.when(known, F.col("best.path")).alias("path"), "total_ms"
    )


def workflow_critical_path_job(spark: SparkSession, root: str) -> DataFrame:
    """The chain of activities to speed up first, for every pipeline in use."""
    feed = read_landed(spark, root, "activity_run_feed")
    latest = activity_latest_state(feed, [*FACTORY, "pipeline_name", "activity_name", "status", "duration_in_ms"])
    return critical_paths(accepted_in_use(spark, root, "pipelines"), latest, new_run_folder(spark, "workflow_critical_path"))


#: Type of a reference inside a definition, and the listing that it points to.
REFERENCES = {
    "DatasetReference": "datasets",
    "LinkedServiceReference": "linked_services",
    "PipelineReference": "pipelines",
    "TriggerReference": "triggers",
}


def broken_references(items: DataFrame, folder: str) -> DataFrame:
    """References to definitions that no accepted item of the same factory has, with their uses.

    References are looked for at any depth of an item's properties, such as in activities
    that other activities contain. Names are compared as exact text.
    """
    target = F.create_map(*[F.lit(x) for pair in REFERENCES.items() for x in pair])
    named = items.select(*FACTORY, "entity", _name(F.col("item")).alias("name"), F.try_variant_get("item", "$.properties", "variant").alias("value"))
    named = graph.persisted(named, folder)
    value, reference = F.col("value"), F.try_variant_get("value", "$.referenceName", "variant")
    found = nested_objects(named, [*FACTORY, "entity", "name"], folder).where(F.schema_of_variant(reference) == "STRING")
    links = found.select(
        *FACTORY, "entity", "name", F.try_element_at(target, member_string(value, "$.type")).alias("target_entity"), member_string(value, "$.referenceName").alias("target_name")
    )
    uses = links.where("target_entity is not null").groupBy(*links.columns).agg(F.count(F.lit(1)).alias("uses"))
    there = named.select(*FACTORY, F.col("entity").alias("target_entity"), F.col("name").alias("target_name")).distinct()
    return uses.join(there, there.columns, "left_anti").select(*links.columns, "uses")


def broken_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Everything in use that refers to a definition its factory no longer has."""
    return broken_references(accepted_in_use(spark, root), new_run_folder(spark, "broken_references"))


def tumbling_dependency_closure_job(spark: SparkSession, root: str) -> DataFrame:
    """Every tumbling trigger each tumbling trigger waits on, with the fewest hops."""
    trig = accepted_in_use(spark, root, "triggers").where(
        member_string(F.col("item"), "$.properties.kind") == "tumbling"
    )
    nodes = trig.select(*FACTORY, _name(F.col("item")).alias("node")).where(F.col("node").isNotNull()).distinct()
    deps = trig.select(
        *FACTORY,
        _name(F.col("item")).alias("src"),
        F.explode(
            F.transform(
                F.coalesce(_array(F.col("item"), "$.properties.depends_on"), F.array()),
                lambda d: member_string(d, "$.referenceTrigger.referenceName"),
            )
        ).alias("dst"),
    )
    edges = deps.join(nodes.withColumnRenamed("node", "dst"), [*FACTORY, "dst"], "left_semi").where(
        F.col("src").isNotNull()
    )
    folder = new_run_folder(spark, "tumbling_dependency_closure")
    walk = graph.reachable(edges, nodes, FACTORY, folder, include_start=False)
    return walk.select(
        *FACTORY,
        F.col("start").alias("trigger_name"),
        F.col("node").alias("depends_on_trigger"),
        F.col("hops").cast("int"),
    )


def derived_datasets(pipelines: DataFrame, folder: str) -> DataFrame:
    """Every dataset derived from another one, directly or through others, per factory.

    A dataset that an activity writes is derived from each one that it reads. ``hops`` is
    the fewest derivations between the two; a dataset that feeds itself is listed too.
    """
    a = F.col("act")
    edges = (
        pipeline_activities(pipelines)
        .select(*FACTORY, F.array_distinct(_refs(a, "$.inputs")).alias("ins"), F.array_distinct(_refs(a, "$.outputs")).alias("outs"))
        .select(*FACTORY, F.explode("ins").alias("src"), "outs")
        .select(*FACTORY, "src", F.explode("outs").alias("dst"))
        .distinct()
    )
    starts = edges.select(*FACTORY, F.col("src").alias("node")).distinct()
    return graph.reachable(edges, starts, FACTORY, folder, include_start=False).select(
        *FACTORY,
        F.col("start").alias("dataset_name"),
        F.col("node").alias("derived_dataset"),
        F.col("hops").cast("int"),
    )


def dataset_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """What a change of each dataset would reach."""
    return derived_datasets(accepted_in_use(spark, root, "pipelines"), new_run_folder(spark, "dataset_impact"))


def dataset_freshness(pipelines: DataFrame, latest: DataFrame, folder: str) -> DataFrame:
    """When each dataset was last written, failed attempts since, and whether newer data lies upstream.

    ``latest`` is the current state of activity runs. Attempts are tied to a dataset by the
    names of the pipeline and the activity that declare it as an output.
    """
    activity, dataset = [*FACTORY, "pipeline_name", "activity_name"], [*FACTORY, "dataset_name"]
    a = F.col("act")
    writers = pipeline_activities(pipelines).select(
        *FACTORY, F.col("workflow_name").alias("pipeline_name"), _name(a).alias("activity_name"), F.explode(_refs(a, "$.outputs")).alias("dataset_name")
    )
    writers = graph.persisted(writers.distinct(), folder)
    ended = latest.where(F.col("activity_run_end").isNotNull() & F.col("status").isin("Succeeded", "Failed"))
    # Attempts that ended together are one row, so a busy activity is reduced before the joins.
    attempts = graph.persisted(ended.groupBy(*activity, "status", "activity_run_end").agg(F.count(F.lit(1)).alias("n")), folder)
    success = attempts.where(F.col("status") == "Succeeded").groupBy(*activity).agg(F.max("activity_run_end").alias("written"))
    written = writers.join(success, activity, "left").groupBy(*dataset).agg(F.max("written").alias("last_written_at"))
    written = graph.persisted(written, folder)
    since = F.col("last_written_at").isNull() | (F.col("activity_run_end") > F.col("last_written_at"))
    failed = writers.join(written, dataset).join(attempts.where(F.col("status") == "Failed"), activity).where(since)
    failed = failed.groupBy(*dataset).agg(F.sum("n").alias("failed_since"))
    sources = derived_datasets(pipelines, folder).where(F.col("dataset_name") != F.col("derived_dataset"))
    upstream = sources.join(written, dataset).groupBy(*FACTORY, F.col("derived_dataset").alias("dataset_name")).agg(F.max("last_written_at").alias("upstream_written_at"))
    newer = F.col("last_written_at").isNull() | (F.col("last_written_at") < F.col("upstream_written_at"))
    return written.join(failed, dataset, "left").join(upstream, dataset, "left").select(
        *dataset, "last_written_at", F.coalesce("failed_since", F.lit(0)).cast("bigint").alias("failed_since"), "upstream_written_at",
        (F.col("upstream_written_at").isNotNull() & newer).alias("is_stale"),
    )


def dataset_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    """Which datasets are out of date, and which attempts to write them failed."""
    feed = read_landed(spark, root, "activity_run_feed")
    latest = activity_latest_state(feed, [*FACTORY, "pipeline_name", "activity_name", "status", "activity_run_end"])
    return dataset_freshness(accepted_in_use(spark, root, "pipelines"), latest, new_run_folder(spark, "dataset_freshness"))
