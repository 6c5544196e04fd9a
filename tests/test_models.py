import numpy as np
import pytest
from pyspark.sql import functions as F

from loadlens.models.duration import predict_durations
from loadlens.models.forecast import forecast_hourly_calls
from loadlens.models.profiles import RATES, cluster_profiles
from loadlens.models.repeats import predict_repeats
from loadlens.queries import funnel_sql, predictions, traces_sql
from loadlens.queries.workload import Workload
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    event,
    make_df,
    collect_sorted_rows,
    run_sql,
)

LAST_DAY = "2025-02-09"
RATE_SCHEMA = "schema_name string, procedure_name string, " + ", ".join(
    f"{rate} long" for rate in RATES
)


def after(cutoff):
    return F.col("event_ts") >= F.lit(cutoff).cast("timestamp_ntz")


def test_profile_clusters_are_compact_and_independent_of_row_order(
    spark, sample_export
):
    scores = run_sql(sample_export, funnel_sql.PROCEDURE_OBJECTIVE_SCORES)
    result = predictions.cluster_procedure_profiles(spark, sample_export).toArrow()
    profiles = result.to_pandas().merge(scores.to_pandas(), validate="one_to_one")
    log_rates = np.log1p(profiles[RATES])
    features = (log_rates - log_rates.mean()) / log_rates.std(ddof=0)
    centroid_offsets = features - features.groupby(profiles["cluster_id"]).transform(
        "mean"
    )
    assert len(profiles) == len(scores)
    assert set(profiles["cluster_id"]) == set(range(5))
    assert np.allclose(profiles["distance"], np.linalg.norm(centroid_offsets, axis=1))
    assert (profiles["distance"] ** 2).sum() <= 0.5 * (features.to_numpy() ** 2).sum()

    reversed_rates = make_df(
        spark,
        RATE_SCHEMA,
        collect_sorted_rows(scores, "schema_name", "procedure_name", *RATES)[::-1],
    )
    assert_rows_equal(cluster_profiles(reversed_rates), collect_sorted_rows(result))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_procedures_with_identical_rates_share_one_cluster(spark, count):
    rates = make_df(
        spark, RATE_SCHEMA, [("dbo", str(n), 7, 7, 7, 0) for n in range(count)]
    )
    assert_rows_equal(
        cluster_profiles(rates), [("dbo", str(n), 0, 0.0) for n in range(count)]
    )


def test_duration_model_outperforms_median_baseline(spark, sample_export):
    calls = run_sql(
        sample_export, f"{traces_sql.EVENTS} AND event_class = 10 AND duration_us >= 0"
    ).to_pandas()
    is_held_out = calls["event_ts"] >= LAST_DAY
    result = predictions.predict_call_duration(spark, sample_export).toPandas()
    log_durations = np.log1p(result["duration_us"])
    baseline_mae = (
        (log_durations - np.log1p(calls["duration_us"][~is_held_out].median()))
        .abs()
        .mean()
    )
    assert sorted(result["event_id"]) == sorted(calls["event_id"][is_held_out])
    assert (result["predicted_us"] >= 0).all()
    assert (
        log_durations - np.log1p(result["predicted_us"])
    ).abs().mean() <= 0.5 * baseline_mae


def test_holdout_durations_do_not_leak_into_model(spark, sample_export):
    events = Workload(spark, sample_export).events()
    perturbed_events = events.withColumn(
        "duration_us", F.col("duration_us") * F.when(after(LAST_DAY), 50).otherwise(1)
    )
    assert_rows_equal(
        predict_durations(perturbed_events).drop("duration_us"),
        collect_sorted_rows(predict_durations(events).drop("duration_us")),
    )


def test_duration_model_handles_little_or_no_training_data(spark):
    holdout_events = [
        event(9, make_timestamp(day=1), duration_us=5, object_id=None, cpu_ms=-3)
    ]
    assert_rows_equal(
        predict_durations(make_df(spark, "trace_events", holdout_events)), [(9, 5, 0.0)]
    )
    training_events = [event(1, duration_us=99), event(2, duration_us=9_999)]
    assert_rows_equal(
        predict_durations(
            make_df(spark, "trace_events", training_events + holdout_events)
        ),
        [(9, 5, 999.0)],
    )


def test_repeat_labels_match_sql_and_auc_meets_threshold(spark, large_export):
    labels_sql = f"""
    SELECT event_id, (lead(event_ts) OVER (PARTITION BY object_id, lower(text_data) ORDER BY event_ts, event_id)
                      <= event_ts + INTERVAL 1 HOUR) IS TRUE
    FROM ({traces_sql.CALLS}) WHERE text_data IS NOT NULL
    QUALIFY event_ts >= '{LAST_DAY}' AND event_ts + INTERVAL 1 HOUR <= max(event_ts) OVER ()
    """
    result = predictions.predict_call_repeat(spark, large_export).toArrow()
    assert collect_sorted_rows(result, "event_id", "repeated") == collect_sorted_rows(
        run_sql(large_export, labels_sql)
    )
    repeated = result["repeated"].to_pandas()
    probability = result["repeat_probability"].to_pandas()
    area_under_curve = (
        probability.rank()[repeated].mean() - (repeated.sum() + 1) / 2
    ) / (~repeated).sum()
    assert probability.between(0, 1).all()
    assert area_under_curve >= 0.6


def test_repeat_probability_is_independent_of_future_calls(spark, sample_export):
    events = Workload(spark, sample_export).events()
    morning_predictions = predict_repeats(
        events.where(~after(f"{LAST_DAY} 12:00:00"))
    ).toArrow()
    full_day_predictions = {
        row[0]: row for row in collect_sorted_rows(predict_repeats(events))
    }
    assert len(morning_predictions) > 100
    assert_rows_equal(
        morning_predictions,
        [
            full_day_predictions[event_id]
            for event_id in morning_predictions["event_id"].to_pylist()
        ],
    )


def test_repeat_model_handles_no_training_data(spark):
    calls = [
        event(n, event_ts, text_data="p")
        for n, event_ts in enumerate(
            [
                make_timestamp(1),
                make_timestamp(2),
                make_timestamp(3, 0, 1),
                make_timestamp(4, 0, 1),
            ]
        )
    ]
    assert_rows_equal(
        predict_repeats(make_df(spark, "trace_events", calls)),
        [(0, True, 0), (1, False, 0), (2, True, 0)],
    )


def test_forecast_outperforms_flat_and_even_split_baselines(spark, large_export):
    training_calls = run_sql(
        large_export, f"{traces_sql.CALLS} AND event_ts < '{LAST_DAY}'"
    ).to_pandas()
    result = predictions.forecast_hourly_calls(spark, large_export).toPandas()
    hourly_totals = result.groupby("hour_start")[
        ["actual_calls", "forecast_calls"]
    ].sum()
    flat_baseline = (
        len(training_calls) / 24 / training_calls["event_ts"].dt.date.nunique()
    )
    even_split_baseline = result.groupby("hour_start")["forecast_calls"].transform(
        "mean"
    )
    assert len(result) == 24 * training_calls["object_id"].nunique()
    assert (
        np.abs(hourly_totals.forecast_calls - hourly_totals.actual_calls).mean()
        <= 0.5 * np.abs(flat_baseline - hourly_totals.actual_calls).mean()
    )
    assert (
        np.square(result.forecast_calls - result.actual_calls).sum()
        < np.square(even_split_baseline - result.actual_calls).sum()
    )


def test_holdout_day_does_not_leak_into_forecast(spark):
    training_events = [event(n, make_timestamp(9, day=n % 2)) for n in range(6)]
    holdout_events = [
        event(6, make_timestamp(15, day=2)),
        event(7, make_timestamp(15, day=2), object_id=2),
    ]
    expected = [
        (1, make_timestamp(hour, day=2), int(hour == 15), 3.0 * (hour == 9))
        for hour in range(24)
    ]
    assert_rows_equal(
        forecast_hourly_calls(
            make_df(spark, "trace_events", training_events + holdout_events)
        ),
        expected,
    )
    assert_rows_equal(
        forecast_hourly_calls(make_df(spark, "trace_events", holdout_events)), []
    )
