"""Every job that plain SQL can state equals its DuckDB query, on clean and on dirty tables."""

import pytest

from haze.plans import history, history_sql, readings, readings_sql, training, training_sql
from tests.reference import mismatches

CASES = {
    "decode_messages": (readings.decode_messages, readings_sql.DECODE_MESSAGES),
    "require_complete": (readings.require_complete, readings_sql.REQUIRE_COMPLETE),
    "drop_incomplete_measures": (readings.drop_incomplete_measures,
                                 readings_sql.DROP_INCOMPLETE_MEASURES),
    "drop_any_missing": (readings.drop_any_missing, readings_sql.DROP_ANY_MISSING),
    "classify_aqi": (readings.classify_aqi, readings_sql.CLASSIFY_AQI),
    "current_alerts": (readings.current_alerts, readings_sql.CURRENT_ALERTS),
    "alert_changes": (readings.alert_changes, readings_sql.ALERT_CHANGES),
    "daily_alert_counts": (readings.daily_alert_counts, readings_sql.DAILY_ALERT_COUNTS),
    "location_freshness": (readings.location_freshness, readings_sql.LOCATION_FRESHNESS),
    "late_readings": (readings.late_readings, readings_sql.LATE_READINGS),
    "dedupe_redelivered_readings": (readings.dedupe_redelivered_readings,
                                    readings_sql.DEDUPE_REDELIVERED_READINGS),
    "to_points": (readings.to_points, readings_sql.TO_POINTS),
    "upsert_points_store": (readings.upsert_points_store, readings_sql.UPSERT_POINTS_STORE),
    "hourly_trend_rollup": (readings.hourly_trend_rollup, readings_sql.HOURLY_TREND_ROLLUP),
    "daily_trend_rollup": (readings.daily_trend_rollup, readings_sql.DAILY_TREND_ROLLUP),
    "worst_locations_by_pm25": (readings.worst_locations_by_pm25,
                                readings_sql.WORST_LOCATIONS_BY_PM25),
    "select_catalog_locations": (readings.select_catalog_locations,
                                 readings_sql.SELECT_CATALOG_LOCATIONS),
    "quarantine_bad_messages": (readings.quarantine_bad_messages,
                                readings_sql.QUARANTINE_BAD_MESSAGES),
    "split_responses": (history.split_responses, history_sql.SPLIT_RESPONSES),
    "explode_history": (history.explode_history, history_sql.EXPLODE_HISTORY),
    "attach_coordinates": (history.attach_coordinates, history_sql.ATTACH_COORDINATES),
    "check_columns": (history.check_columns, history_sql.CHECK_COLUMNS),
    "head_readings": (history.head_readings, history_sql.HEAD_READINGS),
    "fetch_outcomes": (history.fetch_outcomes, history_sql.FETCH_OUTCOMES),
    "feature_means": (history.feature_means, history_sql.FEATURE_MEANS),
    "current_alert_from_history": (history.current_alert_from_history,
                                   history_sql.CURRENT_ALERT_FROM_HISTORY),
    "location_summary": (history.location_summary, history_sql.LOCATION_SUMMARY),
    "preview_history": (history.preview_history, history_sql.PREVIEW_HISTORY),
    "aqi_series": (history.aqi_series, history_sql.AQI_SERIES),
    "location_dashboard": (history.location_dashboard, history_sql.LOCATION_DASHBOARD),
    "merge_history_series": (history.merge_history_series, history_sql.MERGE_HISTORY_SERIES),
    "end_to_end_points_from_responses": (history.end_to_end_points_from_responses,
                                         history_sql.END_TO_END_POINTS_FROM_RESPONSES),
    "geocode_locations": (history.geocode_locations, history_sql.GEOCODE_LOCATIONS),
    "catalog_gazetteer_gaps": (history.catalog_gazetteer_gaps,
                               history_sql.CATALOG_GAZETTEER_GAPS),
    "read_training_table": (training.read_training_table, training_sql.READ_TRAINING_TABLE),
    "drop_incomplete_training_rows": (training.drop_incomplete_training_rows,
                                      training_sql.DROP_INCOMPLETE_TRAINING_ROWS),
    "fit_minmax": (training.fit_minmax, training_sql.FIT_MINMAX),
    "fit_minmax_per_station": (training.fit_minmax_per_station,
                               training_sql.FIT_MINMAX_PER_STATION),
    "apply_minmax": (training.apply_minmax, training_sql.APPLY_MINMAX),
    "inverse_minmax": (training.inverse_minmax, training_sql.INVERSE_MINMAX),
    "make_sequences": (training.make_sequences, training_sql.MAKE_SEQUENCES),
    "chronological_split": (training.chronological_split, training_sql.CHRONOLOGICAL_SPLIT),
    "regular_station_hours": (training.regular_station_hours, training_sql.REGULAR_STATION_HOURS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, any_dir, name):
    job, sql = CASES[name]
    assert mismatches(job(spark, any_dir), sql, any_dir) == []
