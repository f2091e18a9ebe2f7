"""SQL expressions for time buckets and ingestion delays, independent of the session time zone."""

# The Monday on or before a row's crawl date, and the UTC hour in which it was fetched.
WEEK_START = "trunc(crawl_date, 'week') AS week_start"
HOUR_START = (
    "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600) AS hour_start"
)

# A row is late if it lands more than an hour after it was fetched. After a day, it is excluded from
# real-time metrics.
LATE_AFTER_HOURS = 1
MAX_DELAY_HOURS = 24
DELAY_MINUTES = "(unix_micros(landed_at) - unix_micros(fetched_at)) / 60e6"

# A row is on time if it lands by the end of its crawl date in UTC+7.
ON_TIME = "unix_seconds(landed_at) + 7 * 3600 < (unix_date(crawl_date) + 1L) * 86400"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return SQL for the index of a timestamp's ``seconds``-wide bucket since the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def landed_within(hours: int) -> str:
    """Return a SQL predicate for rows that landed at most ``hours`` hours after being fetched."""
    return f"{DELAY_MINUTES} <= {60 * hours}"
