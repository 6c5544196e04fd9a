"""Test the properties of Spark physical plans that determine whether a query scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from loadlens.queries import (
    dependencies,
    documents,
    funnel,
    health,
    steps,
    traces,
    usage,
)

JVM_ONLY_QUERIES = [
    funnel.write_screen_evidence,
    steps.normalize_costs,
    steps.usage_history,
    steps.filter_trace_events,
    usage.prior_table_readings,
    usage.table_usage_rollup,
    usage.index_usefulness,
    health.collector_outages,
    health.procedure_hourly_load,
    health.page_life_low_episodes,
    health.memory_pressure_suspects,
    traces.trace_call_pairs,
    traces.peak_session_concurrency,
    traces.call_templates,
    traces.measure_tuning_effect,
    dependencies.detect_nested_objects,
    dependencies.reconcile_source_dependencies,
    dependencies.shared_table_procedure_pairs,
]


@pytest.fixture
def plan_of(spark, sample_export, capsys, monkeypatch):
    """Return a function that captures the physical plans of a query's result and its intermediate Parquet writes."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)

    def explain(query):
        query(spark, sample_export).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_no_cross_joins_python_udfs_or_unpartitioned_windows(plan_of, query):
    plan = plan_of(query)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_trace_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(traces.approx_call_latency_quantiles)
    assert re.search(
        r"PushedFilters: .*EqualTo\(database_name,app\).*EqualTo\(event_class,10\)",
        plan,
    )
    assert "text_data" not in plan


def test_unused_indexes_are_filtered_before_catalog_join(plan_of):
    plan = plan_of(steps.usage_history)
    assert re.search(
        r"Condition : .*database_name.*last_user_seek.* OR .*last_user_update", plan
    )


def test_call_texts_are_read_and_hashed_once(plan_of):
    assert (
        len(
            re.findall(
                "ReadSchema: .*text_data", plan_of(traces.cache_lifetime_hit_rates)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [documents.extract_requests, documents.plan_leaf_operators]
)
def test_documents_are_parsed_once_and_not_shuffled(plan_of, query):
    plan = plan_of(query)
    assert len(re.findall(r"\(\d+\) MapInArrow", plan)) == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [documents.top_repeated_requests, health.memory_pressure_suspects]
)
def test_top_n_applies_partial_limit_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))
