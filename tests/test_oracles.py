"""Each job at sf0.01 against its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from corvid.plans import colour, comments, graph, pageviews, points, temperature, text, warehouse, weather, weblogs
from tests.oracle import assert_same

CASES = {
    "related_communities": (comments.run_related_communities, comments.RELATED_COMMUNITIES_SQL, False),
    "warehouse_key_audit": (warehouse.run_warehouse_key_audit, warehouse.WAREHOUSE_KEY_AUDIT_SQL, False),
    "most_viewed_pages": (pageviews.run_most_viewed_pages, pageviews.MOST_VIEWED_PAGES_SQL, True),
    "host_visits": (weblogs.run_host_visits, weblogs.HOST_VISITS_SQL, False),
    "named_link_paths": (graph.run_named_link_paths, graph.NAMED_LINK_PATHS_SQL, False),
    "load_star_schema": (warehouse.run_load_star_schema, warehouse.LOAD_STAR_SCHEMA_SQL, False),
    "word_count_raw": (text.run_word_count_raw, text.WORD_COUNT_RAW_SQL, True),
    "word_count": (text.run_word_count, text.WORD_COUNT_SQL, False),
    "comment_word_count": (text.run_comment_word_count, text.COMMENT_WORD_COUNT_SQL, False),
    "community_averages": (comments.run_community_averages, comments.COMMUNITY_AVERAGES_SQL, False),
    "split_comments": (comments.run_split_comments, comments.SPLIT_COMMENTS_SQL, False),
    "relative_scores": (comments.run_relative_scores, comments.RELATIVE_SCORES_SQL, False),
    "best_relative_comment": (comments.run_best_relative_comment, comments.BEST_RELATIVE_COMMENT_SQL, False),
    "clean_comments": (comments.run_clean_comments, comments.CLEAN_COMMENTS_SQL, False),
    "latest_comment_versions": (comments.run_latest_comment_versions, comments.LATEST_COMMENT_VERSIONS_SQL, False),
    "pagecount_hours": (pageviews.run_pagecount_hours, pageviews.PAGECOUNT_HOURS_SQL, False),
    "hourly_max_views": (pageviews.run_hourly_max_views, pageviews.HOURLY_MAX_VIEWS_SQL, False),
    "hourly_top_page": (pageviews.run_hourly_top_page, pageviews.HOURLY_TOP_PAGE_SQL, False),
    "hourly_top_pages": (pageviews.run_hourly_top_pages, pageviews.HOURLY_TOP_PAGES_SQL, True),
    "hourly_top_pages_list": (pageviews.run_hourly_top_pages_list, pageviews.HOURLY_TOP_PAGES_LIST_SQL, False),
    "hourly_language_leaders": (pageviews.run_hourly_language_leaders, pageviews.HOURLY_LANGUAGE_LEADERS_SQL, False),
    "weather_etl": (weather.run_weather_etl, weather.WEATHER_ETL_SQL, False),
    "station_day_pairs": (weather.run_station_day_pairs, weather.STATION_DAY_PAIRS_SQL, False),
    "widest_daily_range": (weather.run_widest_daily_range, weather.WIDEST_DAILY_RANGE_SQL, True),
    "days_to_rain_total": (weather.run_days_to_rain_total, weather.DAYS_TO_RAIN_TOTAL_SQL, False),
    "host_traffic": (weblogs.run_host_traffic, weblogs.HOST_TRAFFIC_SQL, False),
    "host_traffic_correlation": (weblogs.run_host_traffic_correlation, weblogs.HOST_TRAFFIC_CORRELATION_SQL, False),
    "total_bytes": (weblogs.run_total_bytes, weblogs.TOTAL_BYTES_SQL, False),
    "log_summary": (weblogs.run_log_summary, weblogs.LOG_SUMMARY_SQL, False),
    "host_daily_traffic": (weblogs.run_host_daily_traffic, weblogs.HOST_DAILY_TRAFFIC_SQL, False),
    "local_customers": (warehouse.run_local_customers, warehouse.LOCAL_CUSTOMERS_SQL, False),
    "median_by_payment_type": (warehouse.run_median_by_payment_type, warehouse.MEDIAN_BY_PAYMENT_TYPE_SQL, False),
    "spend_by_locality": (warehouse.run_spend_by_locality, warehouse.SPEND_BY_LOCALITY_SQL, False),
    "spend_at_tagged_venues": (warehouse.run_spend_at_tagged_venues, warehouse.SPEND_AT_TAGGED_VENUES_SQL, True),
    "daily_spend": (warehouse.run_daily_spend, warehouse.DAILY_SPEND_SQL, True),
    "purchase_date_span": (warehouse.run_purchase_date_span, warehouse.PURCHASE_DATE_SPAN_SQL, False),
    "customers_per_province": (warehouse.run_customers_per_province, warehouse.CUSTOMERS_PER_PROVINCE_SQL, False),
    "overall_spend": (warehouse.run_overall_spend, warehouse.OVERALL_SPEND_SQL, False),
    "venue_tags": (warehouse.run_venue_tags, warehouse.VENUE_TAGS_SQL, False),
    "spend_by_amenity": (warehouse.run_spend_by_amenity, warehouse.SPEND_BY_AMENITY_SQL, False),
    "register_purchase_partitions": (
        warehouse.run_register_purchase_partitions,
        warehouse.REGISTER_PURCHASE_PARTITIONS_SQL,
        False,
    ),
    "link_edges": (graph.run_link_edges, graph.LINK_EDGES_SQL, False),
    "node_degrees": (graph.run_node_degrees, graph.NODE_DEGREES_SQL, False),
    "bfs_distances": (graph.run_bfs_distances, graph.BFS_DISTANCES_SQL, False),
    "reach_by_distance": (graph.run_reach_by_distance, graph.REACH_BY_DISTANCE_SQL, False),
    "bfs_snapshots": (graph.run_bfs_snapshots, graph.BFS_SNAPSHOTS_SQL, False),
    "shortest_path": (graph.run_shortest_path, graph.SHORTEST_PATH_SQL, True),
    "batch_linear_fit": (points.run_batch_linear_fit, points.BATCH_LINEAR_FIT_SQL, False),
    "colour_lab": (colour.run_colour_lab, colour.COLOUR_LAB_SQL, False),
    "colour_hsv": (colour.run_colour_hsv, colour.COLOUR_HSV_SQL, False),
    "colour_word_index": (colour.run_colour_word_index, colour.COLOUR_WORD_INDEX_SQL, False),
    "tmax_with_previous_day": (temperature.run_tmax_with_previous_day, temperature.TMAX_WITH_PREVIOUS_DAY_SQL, False),
    "tmax_train_validation_split": (
        temperature.run_tmax_train_validation_split,
        temperature.TMAX_TRAIN_VALIDATION_SPLIT_SQL,
        False,
    ),
    "community_score_spread": (comments.run_community_score_spread, comments.COMMUNITY_SCORE_SPREAD_SQL, False),
    "station_monthly_extremes": (weather.run_station_monthly_extremes, weather.STATION_MONTHLY_EXTREMES_SQL, False),
    "pagecount_language_totals": (pageviews.run_pagecount_language_totals, pageviews.PAGECOUNT_LANGUAGE_TOTALS_SQL, False),
    "host_hourly_peaks": (weblogs.run_host_hourly_peaks, weblogs.HOST_HOURLY_PEAKS_SQL, False),
    "comment_reply_depth": (comments.run_comment_reply_depth, comments.COMMENT_REPLY_DEPTH_SQL, False),
    "host_status_breakdown": (weblogs.run_host_status_breakdown, weblogs.HOST_STATUS_BREAKDOWN_SQL, False),
    "community_daily_activity": (comments.run_community_daily_activity, comments.COMMUNITY_DAILY_ACTIVITY_SQL, False),
    "load_access_logs": (
        lambda spark, d: weblogs.run_load_access_logs(spark, d).drop("id"),
        weblogs.LOAD_ACCESS_LOGS_SQL,
        False,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    run, sql, ordered = CASES[name]
    assert_same(run(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    run, sql, ordered = CASES[name]
    assert_same(run(spark, odd_dir), odd_dir, sql, ordered=ordered)
