"""SQL definitions of the staging and training views, for downstream consumers to query after the jobs finish."""

from martwright.sinks.views import View

STAGING_VIEWS = {
    "stg_albums": View(
        "albums",
        "SELECT * EXCEPT (ingestion_date) FROM albums WHERE release_date IS NOT NULL",
    ),
    "stg_artist": View(
        "artist", "SELECT * EXCEPT (ingestion_date) FROM artist WHERE name IS NOT NULL"
    ),
    "stg_tracks": View(
        "tracks",
        "SELECT track_id, track_popularity, explicit FROM tracks "
        "WHERE ingestion_date = (SELECT max(ingestion_date) FROM tracks)",
    ),
    "stg_user_session_channel": View(
        "user_session_channel",
        "SELECT user_id, session_id, channel FROM user_session_channel",
    ),
    "stg_session_timestamp": View(
        "session_timestamp", "SELECT session_id, ts FROM session_timestamp"
    ),
    "price_training": View(
        "stock_prices", "SELECT trade_date, close_price, symbol FROM stock_prices"
    ),
}
