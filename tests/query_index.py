"""Query name -> function, for tests that check every query the same way."""

from eventide.plans import app_events, carts, devices, json_jobs, line_inputs, orders, streams, text_inputs, traffic, users

QUERY_FUNCTIONS = {
    "product_window_counts": app_events.product_window_counts,
    "top_products": app_events.top_products,
    "top_products_list": app_events.top_products_list,
    "launches_by_os": app_events.launches_by_os,
    "launches_by_province": app_events.launches_by_province,
    "ip_geo_enrich": app_events.ip_geo_enrich,
    "first_seen_flag": app_events.first_seen_flag,
    "latest_device_state": app_events.latest_device_state,
    "arrival_time_event_counts": app_events.arrival_time_event_counts,
    "hourly_launch_report": app_events.hourly_launch_report,
    "new_device_daily_report": app_events.new_device_daily_report,
    "device_sessions": app_events.device_sessions,
    "late_event_split": app_events.late_event_split,
    "parse_pairs": line_inputs.parse_pairs,
    "keyed_sum": line_inputs.keyed_sum,
    "running_total": line_inputs.running_total,
    "count_window_tumbling": line_inputs.count_window_tumbling,
    "count_window_sliding": line_inputs.count_window_sliding,
    "block_average_job": line_inputs.block_average_job,
    "block_average_truncated": line_inputs.block_average_truncated,
    "tumbling_sum": line_inputs.tumbling_sum,
    "tumbling_avg": line_inputs.tumbling_avg,
    "sliding_sum": line_inputs.sliding_sum,
    "session_sum": line_inputs.session_sum,
    "gapped_window_sum": line_inputs.gapped_window_sum,
    "parse_numbers": line_inputs.parse_numbers,
    "tumbling_sum_all": line_inputs.tumbling_sum_all,
    "tumbling_max": line_inputs.tumbling_max,
    "event_time_watermark": line_inputs.event_time_watermark,
    "late_row_split": line_inputs.late_row_split,
    "event_window_sum": line_inputs.event_window_sum,
    "event_time_word_sum_job": line_inputs.event_time_word_sum_job,
    "text_scan": text_inputs.text_scan,
    "filter_present_lines": text_inputs.filter_present_lines,
    "tokenize_normalized": text_inputs.tokenize_normalized,
    "batch_word_count_job": text_inputs.batch_word_count_job,
    "topic_read": text_inputs.topic_read,
    "tokenize_raw": text_inputs.tokenize_raw,
    "merge_exploded": text_inputs.merge_exploded,
    "merge_mapped": text_inputs.merge_mapped,
    "delimited_scan_traffic": traffic.delimited_scan_traffic,
    "expand_rows": traffic.expand_rows,
    "traffic_by_url_job": traffic.traffic_by_url_job,
    "traffic_by_day_and_url": traffic.traffic_by_day_and_url,
    "delimited_scan_users": users.delimited_scan_users,
    "user_table_read_job": users.user_table_read_job,
    "user_age_upsert_job": users.user_age_upsert_job,
    "user_age_bands": users.user_age_bands,
    "json_event_scan": json_jobs.json_event_scan,
    "json_top_products_job": json_jobs.json_top_products_job,
    "json_top_products_list_job": json_jobs.json_top_products_list_job,
    "json_launches_by_os_job": json_jobs.json_launches_by_os_job,
    "json_launches_by_province_job": json_jobs.json_launches_by_province_job,
    "json_first_seen_device_job": json_jobs.json_first_seen_device_job,
    "union_event_feeds": json_jobs.union_event_feeds,
    "launches_by_os_stream": streams.launches_by_os_stream,
    "launches_by_province_stream": streams.launches_by_province_stream,
    "stream_word_count_job": streams.stream_word_count_job,
    "topic_token_count_job": streams.topic_token_count_job,
    "topic_token_count_to_kv_job": streams.topic_token_count_to_kv_job,
    "restartable_pair_sum_job": streams.restartable_pair_sum_job,
    "first_seen_flag_stream": streams.first_seen_flag_stream,
    "top_products_stream": streams.top_products_stream,
    "top_products_list_stream": streams.top_products_list_stream,
    "event_lines_ingest_job": streams.event_lines_ingest_job,
    "topic_publish_job": streams.topic_publish_job,
    "product_funnel_hourly": app_events.product_funnel_hourly,
    "device_retention_daily": app_events.device_retention_daily,
    "pair_window_totals_stream": streams.pair_window_totals_stream,
    "event_time_word_sum_stream": streams.event_time_word_sum_stream,
    "running_total_stream": streams.running_total_stream,
    "count_window_sliding_stream": streams.count_window_sliding_stream,
    "block_average_stream": streams.block_average_stream,
    "active_devices_rolling": devices.active_devices_rolling,
    "device_retention_by_channel": devices.device_retention_by_channel,
    "broadcast_enrich": orders.broadcast_enrich,
    "channel_new_devices_daily": app_events.channel_new_devices_daily,
    "purchase_attribution_job": app_events.purchase_attribution_job,
    "products_viewed_together": app_events.products_viewed_together,
    "top_products_correction_job": app_events.top_products_correction_job,
    "event_archive_job": app_events.event_archive_job,
    "device_growth_weekly": devices.device_growth_weekly,
    "location_lookup_list": app_events.location_lookup_list,
    "impossible_travel_job": app_events.impossible_travel_job,
    "trending_words_job": text_inputs.trending_words_job,
    "watermark_delay_report": app_events.watermark_delay_report,
    "event_format_report": json_jobs.event_format_report,
    "abandoned_carts_job": carts.abandoned_carts_job,
    "people_across_devices_job": json_jobs.people_across_devices_job,
}
