"""Test cases pairing each SQL-expressible query with its DuckDB reference SQL."""

from gaugeway.delays import duckdb_sql as delays_sql
from gaugeway.delays import queries as delays
from gaugeway.pumps import duckdb_sql as pumps_sql
from gaugeway.pumps import queries as pumps
from gaugeway.ratings import duckdb_sql as ratings_sql
from gaugeway.ratings import queries as ratings
from gaugeway.routes import duckdb_sql as routes_sql
from gaugeway.routes import queries as routes
from gaugeway.workbench import duckdb_sql as workbench_sql
from gaugeway.workbench import queries as workbench

QUERIES_WITH_SQL = [
    (pumps.pump_alert_report_job, pumps_sql.PARSED_ALERT_HISTORY),
    (pumps.sensor_csv_load, pumps_sql.PARSED_READINGS),
    (pumps.pump_register_load, pumps_sql.TYPED_REGISTER),
    (pumps.sensor_event_time, pumps_sql.EVENT_TIMES),
    (pumps.sensor_quality_by_delivery, pumps_sql.DELIVERY_QUALITY),
    (pumps.low_psi_alerts, pumps_sql.ALERTS),
    (pumps.alerts_with_maintenance, pumps_sql.ALERT_HISTORY),
    (pumps.alerts_without_match, pumps_sql.UNMATCHED_ALERTS),
    (pumps.alert_last_maintenance, pumps_sql.ALERT_LAST_VISIT),
    (pumps.pump_mean_psi, pumps_sql.MEAN_PSI),
    (pumps.pump_daily_stats, pumps_sql.ROUNDED_DAILY_STATS),
    (pumps.window_measure_backfill, pumps_sql.WINDOW_MEASURE_STATS),
    (pumps.window_event_backfill, pumps_sql.WINDOW_EVENT_COUNTS),
    (pumps.vendor_alert_rates, pumps_sql.VENDOR_ALERT_RATES),
    (pumps.maintenance_psi_effect, pumps_sql.MAINTENANCE_EFFECT),
    (pumps.pump_health_summary, pumps_sql.HEALTH_SUMMARY),
    (pumps.low_psi_episodes, pumps_sql.LOW_EPISODES),
    (pumps.pump_run_backfill, pumps_sql.WORKING_RUNS),
    (pumps.psi_rolling_anomalies, pumps_sql.PRESSURE_ANOMALIES),
    (pumps.daily_stats_incremental_merge, pumps_sql.MERGED_DAILY_PRESSURE),
    (pumps.pump_resample_job, pumps_sql.REGULAR_SERIES),
    (pumps.pump_monitor_stream_job, pumps_sql.MONITOR_OVERVIEW),
    (pumps.pump_window_stream_job, pumps_sql.WINDOW_REPORTS),
    (pumps.pump_window_archive_job, pumps_sql.CLOSED_WINDOWS),
    (pumps.stream_sensor_ingest, pumps_sql.INGESTED_READINGS),
    (pumps.stream_low_psi_alerts, pumps_sql.ALERTS),
    (pumps.stream_alerts_with_maintenance, pumps_sql.ALERT_HISTORY),
    (pumps.stream_daily_stats, pumps_sql.DAILY_STATS),
    (pumps.stream_window_event_counts, pumps_sql.WINDOW_EVENT_COUNTS),
    (pumps.stream_window_psi_stats, pumps_sql.WINDOW_PSI_STATS),
    (pumps.stream_window_late_readings, pumps_sql.WINDOW_LATENESS),
    (pumps.stream_distinct_readings, pumps_sql.DISTINCT_READINGS),
    (pumps.stream_pump_latest_state, pumps_sql.LATEST_STATE),
    (pumps.stream_pump_run_sessions, pumps_sql.WORKING_RUNS),
    (routes.flight_graph_job, routes_sql.FLIGHT_NETWORK_SUMMARY),
    (routes.airfield_graph_job, routes_sql.AIRFIELD_SUMMARY),
    (routes.flight_airports, routes_sql.AIRPORTS),
    (routes.flight_routes, routes_sql.ROUTES),
    (routes.flight_route_triplets, routes_sql.FLIGHT_TRIPLETS),
    (routes.long_routes, routes_sql.LONG_ROUTES),
    (routes.highest_degree_airports, routes_sql.HIGHEST_DEGREES),
    (routes.top_airports_by_routes, routes_sql.BEST_CONNECTED),
    (routes.top_airports_by_flights, routes_sql.BUSIEST_AIRPORTS),
    (routes.top_distinct_distances, routes_sql.GREATEST_DISTANCES),
    (routes.longest_route_sentences, routes_sql.LONGEST_SENTENCES),
    (routes.one_stop_connections, routes_sql.ONE_STOP_CONNECTIONS),
    (routes.route_triplets, routes_sql.AIRFIELD_TRIPLETS),
    (routes.airfield_long_routes, routes_sql.LONG_AIR_ROUTES),
    (routes.airfield_degrees, routes_sql.AIRFIELD_DEGREES),
    (routes.graph_integrity_findings, routes_sql.INTEGRITY_FINDINGS),
    (routes.airfield_pagerank, routes_sql.PAGERANK),
    (routes.airfield_communities, routes_sql.COMMUNITIES),
    (routes.airfield_triangles, routes_sql.TRIANGLES),
    (ratings.rating_lines_parse, ratings_sql.PARSED_RATINGS),
    (ratings.movie_lines_parse, ratings_sql.PARSED_MOVIES),
    (ratings.user_lines_parse, ratings_sql.PARSED_USERS),
    (ratings.export_rejected_lines, ratings_sql.REJECTED_LINES),
    (ratings.movie_rating_stats, ratings_sql.MOVIE_STATS),
    (ratings.most_active_users, ratings_sql.MOST_ACTIVE_USERS),
    (ratings.user_high_ratings, ratings_sql.HIGH_RATINGS),
    (ratings.genre_ratings_by_audience, ratings_sql.GENRES_BY_AUDIENCE),
    (ratings.ratings_latest_upsert, ratings_sql.CURRENT_RATINGS),
    (ratings.similar_movies, ratings_sql.SIMILAR_MOVIES),
    (ratings.baseline_rating_errors, ratings_sql.BASELINE_ERRORS),
    (ratings.prediction_comparison_job, ratings_sql.MATCHED_PREDICTIONS),
    (ratings.prediction_ranking_quality, ratings_sql.RANKING_QUALITY),
    (delays.flight_schema_inference, delays_sql.INFERRED_TYPES),
    (delays.flight_lines_parse, delays_sql.PARSED_FLIGHTS),
    (delays.flight_category_dictionaries, delays_sql.DICTIONARIES),
    (delays.flight_features, delays_sql.FEATURES),
    (delays.route_delay_stats, delays_sql.ROUTE_DELAYS),
    (delays.delay_rates_by_feature, delays_sql.DELAYS_BY_FEATURE),
    (delays.aircraft_knock_on_delays, delays_sql.PROPAGATED_DELAYS),
    (workbench.sql_over_named_tables, workbench_sql.ACTIVITY_DIGEST),
    (workbench.stream_sql_alert_windows, workbench_sql.ALERT_WINDOWS),
    (workbench.stream_sql_psi_windows, pumps_sql.WINDOW_PSI_STATS),
]
