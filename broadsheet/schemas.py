"""Schema definitions for the records and tables that the jobs read."""

ARTICLE_FIELDS = {
    "title": "string",
    "content": "string",
    "category": "array<string>",
    "img_count": "int",
    "original_created_date": "string",
    "formatted_created_date": "timestamp_ntz",
    "discussion_count": "int",
}
ARTICLE_RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ARTICLE_FIELDS.items()
)
RATING_RECORD_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at bigint"
MOVIE_RECORD_SCHEMA = "movie_id bigint, title string"
PURCHASE_RECORD_SCHEMA = "customer_id bigint, order_id bigint, price double"
RECEIPT_SCHEMA = (
    "request_id bigint, request_kind string, status string, person_id bigint, movie_id bigint, "
    "node_id bigint, edge_id bigint"
)

TABLE_SCHEMAS = {
    "crawl_pages": "fetch_id bigint, url string, archive_page bigint, fetched_at timestamp_ntz, html string",
    "recrawl_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, html string",
    "articles": f"article_id bigint, {ARTICLE_RECORD_SCHEMA}",
    "article_feed": "partition_id bigint, msg_offset bigint, arrived_at timestamp_ntz, payload string",
    "text_lines": "line_id bigint, file_name string, received_at timestamp_ntz, line string",
    "weather_readings": "station_id string, obs_day string, kind string, tenths int",
    "ratings": f"line_no bigint, {RATING_RECORD_SCHEMA}",
    "flights": (
        "flight_id bigint, flight_year int, flight_month int, day_of_month int, day_of_week int, "
        "crs_dep_time int, crs_arr_time int, unique_carrier string, crs_elapsed_time string, "
        "origin string, dest string, distance int, cancelled int, arr_delay string"
    ),
    "property_prices": (
        "sale_no bigint, transaction_date double, house_age double, distance_to_mrt double, "
        "convenience_stores int, latitude double, longitude double, unit_price double"
    ),
    "hero_lines": "line_id bigint, file_name string, line string",
    "graph_nodes": (
        "node_id bigint, labels array<string>, full_name string, born int, sex string, friends int, "
        "title string, released int, tagline string"
    ),
    "graph_edges": (
        "edge_id bigint, src bigint, dst bigint, edge_type string, earnings bigint, "
        "role_names array<string>, view_count bigint"
    ),
    "graph_requests": (
        "request_id bigint, requested_at timestamp_ntz, request_kind string, person_id bigint, "
        "movie_id bigint, prop_name string, prop_value string, title string, released int, tagline string, "
        "earnings bigint, role_names array<string>"
    ),
}
