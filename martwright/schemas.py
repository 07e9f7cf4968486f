"""Schemas of the landing and raw tables, as Spark DDL."""

API_RESPONSES = (
    "seq bigint, fetched_at timestamp_ntz, endpoint string, request string, page_offset bigint, "
    "status bigint, payload string"
)

# One row per track, with the fields of its album.
ALBUMS = (
    "track_id string, track_name string, track_number bigint, duration_ms bigint, duration_sec double, "
    "album_id string, album_name string, album_type string, total_tracks bigint, release_date timestamp_ntz, "
    "label string, album_popularity bigint, artist_id string, artist_0 string, ingestion_date date"
)
TRACKS = (
    "track_id string, track_popularity bigint, explicit boolean, ingestion_date date"
)
ARTIST = (
    "artist_id string, name string, artist_popularity bigint, followers bigint, "
    "genre_0 string, genre_1 string, genre_2 string, genre_3 string, genre_4 string, ingestion_date date"
)
DISCOGRAPHY = "artist_id string, track_name string, artist_name string, popularity bigint, release_date date, duration_ms bigint"

SESSION_CSV_LINES = "file_name string, line_no bigint, file_kind string, delivery_date date, line_text string"
USER_SESSION_CHANNEL = (
    "user_id bigint, session_id string, channel string, load_date date"
)
SESSION_TIMESTAMP = "session_id string, ts timestamp_ntz, load_date date"

_SCD2_COLUMNS = "scd_id string, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"
SESSION_HISTORY = f"user_id bigint, session_id string, channel string, ts timestamp_ntz, {_SCD2_COLUMNS}"
TRACK_POPULARITY_HISTORY = (
    f"track_id string, track_popularity bigint, explicit boolean, {_SCD2_COLUMNS}"
)

QUOTES = (
    "symbol string, trade_date date, open_price bigint, close_price bigint, high_price bigint, low_price bigint, "
    "volume bigint"
)
STOCK_PRICES = (
    "symbol string, trade_date date, open_price double, close_price double, low_price double, high_price double, "
    "volume bigint"
)
PRICE_FEED = (
    "seq bigint, fetched_on date, symbol string, bar_ts timestamp_ntz, "
    "open_price double, high_price double, low_price double, close_price double, volume double"
)

ARTICLES = (
    "seq bigint, url string, title string, subtitle string, topic string, likes bigint, reading_min double, "
    "published_on date"
)
VECTOR_REQUESTS = (
    "seq bigint, op string, vector_id string, embedding array<float>, metadata string"
)

SOURCE_TABLES = {
    "api_responses": API_RESPONSES,
    "albums": ALBUMS,
    "tracks": TRACKS,
    "artist": ARTIST,
    "session_csv_lines": SESSION_CSV_LINES,
    "user_session_channel": USER_SESSION_CHANNEL,
    "session_timestamp": SESSION_TIMESTAMP,
    "session_history": SESSION_HISTORY,
    "stock_prices": STOCK_PRICES,
    "price_feed": PRICE_FEED,
    "articles": ARTICLES,
    "vector_requests": VECTOR_REQUESTS,
    "vector_changes": VECTOR_REQUESTS,
}
