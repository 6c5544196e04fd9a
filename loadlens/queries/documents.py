"""Queries over XML request logs and saved execution plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.jobs.traces import export_request_logs
from loadlens.operators import repetition, request_logs
from loadlens.operators.candidates import get_unqualified_names
from loadlens.operators.catalog import get_procedures, compute_table_sizes
from loadlens.operators.traces import filter_trace_events, build_finalist_finder
from loadlens.plans import attributes, costs
from loadlens.queries.workload import DEFAULT_SCOPE, Scope, Workload
from loadlens.sources.files import list_files
from loadlens.storage.scratch import allocate_scratch_folder


def extract_requests(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return one row per command in the request logs, with the full request text."""
    return request_logs.extract_requests(
        Workload(spark, folder, scope).request_files
    ).drop("identity")


def catalog_request_repetition(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count total and distinct requests per finalist."""
    workload = Workload(spark, folder, scope)
    return repetition.compute_request_repetition(
        request_logs.extract_requests(workload.request_files), workload.finalist_names()
    )


def top_repeated_requests(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each finalist's ten most frequent requests, which are the best candidates for caching."""
    workload = Workload(spark, folder, scope)
    return repetition.find_top_repeated_requests(
        request_logs.extract_requests(workload.request_files), workload.finalist_names()
    )


def approx_request_repetition(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return total and approximate distinct request counts for every procedure in the catalog."""
    workload = Workload(spark, folder, scope)
    procedure_names = get_unqualified_names(get_procedures(workload.objects))
    return repetition.estimate_request_repetition(
        request_logs.extract_requests(workload.request_files), procedure_names
    )


def export_trace_requests(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Export the finalists' traced calls as request logs, then read the logs back and return the parsed requests."""
    workload = Workload(spark, folder, scope)
    output_path = allocate_scratch_folder(spark, "requests").path
    export_request_logs(
        filter_trace_events(
            workload.events(), build_finalist_finder(workload.finalist_names())
        ),
        output_path,
    )
    id_columns = ["event_id", "session_id"]
    requests = request_logs.extract_requests(
        list_files(spark, output_path), attributes=id_columns
    )
    return requests.select(
        "file_name", *[F.col(name).cast("long") for name in id_columns], "command_text"
    )


def plan_leaf_operators(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the leaf operators of each saved plan, ranked by ascending cost."""
    return costs.extract_leaf_operators(Workload(spark, folder, scope).plan_files)


def plan_leaf_attributes(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Extract all XML attributes of leaf operators and their nested elements, to help diagnose high costs."""
    return attributes.extract_leaf_attributes(Workload(spark, folder, scope).plan_files)


def plan_operator_own_costs(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each saved plan's operator tree, with each operator's cost excluding its children."""
    return costs.compute_operator_own_costs(Workload(spark, folder, scope).plan_files)


def plan_cost_by_table(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the estimated cost of seeks and scans per table, along with the table's size."""
    workload = Workload(spark, folder, scope)
    return costs.aggregate_cost_by_table(
        workload.plan_files, compute_table_sizes(workload.objects, workload.partitions)
    )


def plan_shape_changes(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Detect changes in each procedure's plan shape, with the estimated cost before and after."""
    return costs.detect_shape_changes(Workload(spark, folder, scope).plan_files)
