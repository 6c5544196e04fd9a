"""Check that every query expressible in SQL matches its DuckDB reference on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadlens.queries import (
    dependencies,
    dependencies_sql,
    funnel,
    funnel_sql,
    health,
    health_sql,
    steps,
    steps_sql,
    streams,
    traces,
    traces_sql,
    usage,
    usage_sql,
)
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

JOBS = [
    (funnel.screen_read_only_procedures, funnel_sql.SCREEN_READ_ONLY_PROCEDURES),
    (funnel.write_screen_evidence, funnel_sql.WRITE_SCREEN_EVIDENCE),
    (funnel.load_candidate_stages, funnel_sql.LOAD_CANDIDATE_STAGES),
    (funnel.collect_procedure_stats, funnel_sql.COLLECT_PROCEDURE_STATS),
    (funnel.collect_all_procedure_stats, funnel_sql.COLLECT_ALL_PROCEDURE_STATS),
    (funnel.upsert_cache_epochs, funnel_sql.UPSERT_CACHE_EPOCHS),
    (funnel.procedure_objective_scores, funnel_sql.PROCEDURE_OBJECTIVE_SCORES),
    (funnel.select_costliest_procedures, funnel_sql.SELECT_COSTLIEST_PROCEDURES),
    (funnel.daily_costliest_procedures, funnel_sql.DAILY_COSTLIEST_PROCEDURES),
    (funnel.score_weight_sensitivity, funnel_sql.SCORE_WEIGHT_SENSITIVITY),
    (funnel.procedure_pareto_front, funnel_sql.PROCEDURE_PARETO_FRONT),
    (funnel.register_dependent_tables, funnel_sql.REGISTER_DEPENDENT_TABLES),
    (funnel.procedure_write_exposure, usage_sql.PROCEDURE_WRITE_EXPOSURE),
    (funnel.tuning_funnel, funnel_sql.TUNING_FUNNEL),
    (funnel.funnel_attrition, funnel_sql.FUNNEL_ATTRITION),
    (funnel.choose_finalists, usage_sql.CHOOSE_FINALISTS),
    (funnel.run_caching_study, traces_sql.CACHING_STUDY),
    (usage.capture_table_reads, usage_sql.CAPTURE_TABLE_READS),
    (usage.capture_table_writes, usage_sql.CAPTURE_TABLE_WRITES),
    (usage.resume_usage_history, usage_sql.RESUME_USAGE_HISTORY),
    (usage.backfill_late_polls, usage_sql.BACKFILL_LATE_POLLS),
    (usage.track_dependent_writes, usage_sql.TRACK_DEPENDENT_WRITES),
    (usage.prior_table_readings, usage_sql.PRIOR_TABLE_READINGS),
    (usage.tracked_table_row_counts, usage_sql.TRACKED_TABLE_ROW_COUNTS),
    (usage.table_read_write_profile, usage_sql.TABLE_READ_WRITE_PROFILE),
    (usage.table_usage_rollup, usage_sql.TABLE_USAGE_ROLLUP),
    (usage.index_usefulness, usage_sql.INDEX_USEFULNESS),
    (health.ingest_telemetry, health_sql.INGEST_TELEMETRY),
    (health.audit_catalog, health_sql.AUDIT_CATALOG),
    (health.collector_outages, health_sql.COLLECTOR_OUTAGES),
    (health.procedure_hourly_load, health_sql.PROCEDURE_HOURLY_LOAD),
    (health.plan_cache_churn, health_sql.PLAN_CACHE_CHURN),
    (health.plan_regressions, health_sql.PLAN_REGRESSIONS),
    (health.track_page_life, health_sql.TRACK_PAGE_LIFE),
    (health.page_life_low_episodes, health_sql.PAGE_LIFE_LOW_EPISODES),
    (health.memory_pressure_suspects, health_sql.MEMORY_PRESSURE_SUSPECTS),
    (health.page_life_read_correlation, health_sql.PAGE_LIFE_READ_CORRELATION),
    (traces.capture_finalist_trace, traces_sql.CAPTURE_FINALIST_TRACE),
    (traces.trace_call_pairs, traces_sql.TRACE_CALL_PAIRS),
    (traces.trace_transactions, traces_sql.TRACE_TRANSACTIONS),
    (traces.peak_session_concurrency, traces_sql.PEAK_SESSION_CONCURRENCY),
    (traces.call_templates, traces_sql.CALL_TEMPLATES),
    (traces.slow_call_outliers, traces_sql.SLOW_CALL_OUTLIERS),
    (traces.blocking_suspects, dependencies_sql.BLOCKING_SUSPECTS),
    (traces.measure_tuning_effect, traces_sql.TUNING_EFFECT),
    (traces.repeat_calls_between_writes, traces_sql.REPEAT_CALLS_BETWEEN_WRITES),
    (traces.procedure_co_call_rules, traces_sql.PROCEDURE_CO_CALL_RULES),
    (traces.cache_lifetime_hit_rates, traces_sql.CACHE_LIFETIME_HIT_RATES),
    (traces.session_call_loops, traces_sql.SESSION_CALL_LOOPS),
    (traces.observed_peak_hours, traces_sql.OBSERVED_PEAK_HOURS),
    (traces.approx_heavy_calls, traces_sql.HEAVY_CALLS),
    (dependencies.dependency_edges, dependencies_sql.DEPENDENCY_EDGES),
    (dependencies.dependency_paths, dependencies_sql.DEPENDENCY_PATHS),
    (dependencies.detect_nested_objects, dependencies_sql.DETECT_NESTED_OBJECTS),
    (
        dependencies.transitive_dependent_tables,
        dependencies_sql.TRANSITIVE_DEPENDENT_TABLES,
    ),
    (dependencies.table_change_impact, dependencies_sql.TABLE_CHANGE_IMPACT),
    (dependencies.indirect_writers, dependencies_sql.INDIRECT_WRITERS),
    (dependencies.dependency_cycles, dependencies_sql.DEPENDENCY_CYCLES),
    (dependencies.dependency_layers, dependencies_sql.DEPENDENCY_LAYERS),
    (
        dependencies.shared_table_procedure_pairs,
        dependencies_sql.SHARED_TABLE_PROCEDURE_PAIRS,
    ),
    (dependencies.hidden_table_writes, dependencies_sql.HIDDEN_TABLE_WRITES),
    (dependencies.unused_objects, dependencies_sql.UNUSED_OBJECTS),
]

STREAMS_AND_STEPS = [
    (streams.stream_procedure_stats, funnel_sql.COLLECT_PROCEDURE_STATS),
    (streams.stream_costliest_procedures, funnel_sql.SELECT_COSTLIEST_PROCEDURES),
    (streams.stream_table_usage, usage_sql.USAGE_HISTORY),
    (streams.stream_usage_with_late_polls, usage_sql.ON_TIME_USAGE_HISTORY),
    (streams.stream_delivery_lag, usage_sql.DELIVERY_LAG),
    (streams.stream_dependent_writes, usage_sql.TRACK_DEPENDENT_WRITES),
    (streams.stream_live_funnel, usage_sql.WRITES_SINCE_WATCHED),
    (streams.stream_page_life, health_sql.TRACK_PAGE_LIFE),
    (streams.stream_page_life_alerts, health_sql.PAGE_LIFE_DROPS),
    (streams.stream_finalist_trace, traces_sql.CAPTURE_FINALIST_TRACE),
    (streams.stream_call_windows, traces_sql.CALL_WINDOWS),
    (steps.screen_read_only, steps_sql.SCREEN_READ_ONLY),
    (steps.exclude_by_name, steps_sql.EXCLUDE_BY_NAME),
    (steps.screened_name_list, steps_sql.SCREENED_NAME_LIST),
    (steps.parse_candidates, funnel_sql.LOAD_CANDIDATE_STAGES),
    (steps.candidates_after_selection, steps_sql.CANDIDATES_AFTER_SELECTION),
    (steps.resolve_procedures, funnel_sql.CANDIDATE_PLAN_POLLS),
    (steps.procedure_snapshot_totals, steps_sql.PROCEDURE_SNAPSHOT_TOTALS),
    (steps.flag_peak_hours, steps_sql.FLAG_PEAK_HOURS),
    (steps.new_cache_epochs, steps_sql.NEW_CACHE_EPOCHS),
    (steps.refresh_cache_epochs, steps_sql.REFRESH_CACHE_EPOCHS),
    (steps.eligible_epochs, steps_sql.ELIGIBLE_EPOCHS),
    (steps.procedure_totals, steps_sql.PROCEDURE_TOTALS),
    (steps.procedure_rates, steps_sql.PROCEDURE_RATES),
    (steps.normalize_costs, steps_sql.NORMALIZE_COSTS),
    (steps.top_percent_candidates, funnel_sql.RANKED_SHORTLIST),
    (steps.dependent_tables, funnel_sql.REGISTER_DEPENDENT_TABLES),
    (steps.resolve_index_usage, steps_sql.RESOLVE_INDEX_USAGE),
    (steps.table_read_totals, steps_sql.TABLE_READ_TOTALS),
    (steps.table_write_totals, steps_sql.TABLE_WRITE_TOTALS),
    (steps.read_deltas, usage_sql.CAPTURE_TABLE_READS),
    (steps.write_deltas, usage_sql.CAPTURE_TABLE_WRITES),
    (steps.usage_history, usage_sql.USAGE_HISTORY),
    (steps.prior_reading, steps_sql.PRIOR_READING),
    (steps.dependent_write_totals, usage_sql.DEPENDENT_WRITE_TOTALS),
    (steps.dependent_write_deltas, usage_sql.TRACK_DEPENDENT_WRITES),
    (steps.sample_page_life, steps_sql.SAMPLE_PAGE_LIFE),
    (steps.filter_trace_events, traces_sql.CAPTURE_FINALIST_TRACE),
]

CASES = [("awkward_export", *pair) for pair in JOBS + STREAMS_AND_STEPS] + [
    ("sample_export", *pair) for pair in JOBS
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently because a single query leaves Spark mostly idle."""

    def run_query(query, export_dir):
        return query(spark, export_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    export_dirs = {
        case["export"]: request.getfixturevalue(case["export"])
        for case in selected_cases
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (c["export"], c["query"]): pool.submit(
            run_query, c["query"], export_dirs[c["export"]]
        )
        for c in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "export, query, sql",
    CASES,
    ids=[f"{export}-{query.__name__}" for export, query, _ in CASES],
)
def test_query_matches_sql(request, results, export, query, sql):
    actual = results[export, query].result()
    expected = run_sql(request.getfixturevalue(export), sql)
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert len(expected) > 0
    assert_rows_equal(actual, collect_sorted_rows(expected, *actual.column_names))
