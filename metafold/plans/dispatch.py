"""Entry point for load requests: validate, resolve arguments, route to a table load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.plans import settings
from metafold.sources.landed import read_landed

# The orchestrator APIs a request may name, and the table load each one runs.
ROUTES = {
    "GetPipelineRuns": "load_workflow_runs",
    "GetActivityRuns": "load_activity_runs",
    "GetPipelines": "load_workflows",
    "GetTriggers": "load_triggers",
    "GetTriggerRuns": "load_trigger_runs",
    "GetLinkedServices": "load_linked_services",
    "GetDatasets": "load_datasets",
}
LISTING_APIS = ("GetPipelines", "GetTriggers", "GetLinkedServices", "GetDatasets")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """One row per request: status code, the load to run, the reason of a rejection,
    the resolved limit and look-back days. Routing is a literal map lookup, so this is
    one projection over the requests."""
    api = F.col("api_name")
    route = F.create_map(*[F.lit(x) for kv in ROUTES.items() for x in kv])
    known = api.isNotNull() & api.isin(*ROUTES)
    has_factory = F.col("resource_group").isNotNull() & F.col("factory_name").isNotNull()
    ok = known & has_factory
    reason = F.when(~known | api.isNull(), "unknown api_name").when(~has_factory, "missing factory")
    limit = (
        F.when(api.isin(*LISTING_APIS), F.coalesce("api_limit", F.lit(settings.MAX_PAGES)))
        .when(api == "GetActivityRuns", F.coalesce("api_limit", F.lit(settings.MAX_RUNS)))
    )
    return requests.select(
        "request_id",
        F.when(ok, 200).otherwise(400).cast("int").alias("status_code"),
        F.when(ok, route[api]).alias("load_name"),
        F.when(~ok, reason).alias("reason"),
        F.when(ok, limit).cast("int").alias("limit_value"),
        F.when(ok, F.coalesce("watermark_offset", F.lit(settings.LOOKBACK_DAYS))).cast("int").alias(
            "lookback_days"
        ),
    )


def dispatch_load_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return resolve_requests(read_landed(spark, root, "load_requests"))
