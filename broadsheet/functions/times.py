"""SQL expressions for timestamps, all in UTC."""

from datetime import UTC, datetime

from broadsheet.settings import MAX_YEAR, MIN_YEAR

ISO_DATE_TIME = (
    r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
)
MICROSECONDS_PER_DAY = 86_400_000_000

_MIN_TIMESTAMP = datetime(MIN_YEAR, 1, 1, tzinfo=UTC)
_MAX_TIMESTAMP_EXCLUSIVE = datetime(MAX_YEAR + 1, 1, 1, tzinfo=UTC)
_EPOCH_MILLIS_THRESHOLD = 100_000_000_000


def timestamp_literal(dt: datetime) -> str:
    """Format `dt` as a SQL timestamp literal, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return f"TIMESTAMP '{aware_dt.isoformat(sep=' ')}'"


def is_valid_timestamp(ts: str) -> str:
    """Check that `ts` is in the valid year range. The predicate supports Parquet pushdown."""
    return f"({ts} >= {timestamp_literal(_MIN_TIMESTAMP)} AND {ts} < {timestamp_literal(_MAX_TIMESTAMP_EXCLUSIVE)})"


def valid_timestamp_or_null(ts: str) -> str:
    """Return `ts` if it is in the valid year range, otherwise null."""
    return f"CASE WHEN {is_valid_timestamp(ts)} THEN {ts} END"


def age_in_days(ts: str, as_of: str) -> str:
    """Return the fractional days from `ts` to `as_of`, negative if `ts` is later."""
    return f"((unix_micros({as_of}) - unix_micros({ts})) / {MICROSECONDS_PER_DAY}D)"


def iso_date(ts: str) -> str:
    """Format `ts` as YYYY-MM-DD."""
    return f"date_format({ts}, 'yyyy-MM-dd')"


def parse_timestamp_lenient(text: str) -> str:
    """Parse an ISO string, epoch seconds or epoch milliseconds; null if invalid or out of range."""
    epoch = f"try_cast({text} AS bigint)"
    # Spark only parses a UTC offset after a seconds field, which is optional in ISO 8601.
    with_seconds = f"overlay({text} PLACING ':00' FROM 17 FOR 0)"
    iso = f"coalesce(try_cast({text} AS timestamp), try_cast({with_seconds} AS timestamp))"
    min_epoch = int(_MIN_TIMESTAMP.timestamp())
    max_epoch = int(_MAX_TIMESTAMP_EXCLUSIVE.timestamp())
    return f"""
        CASE WHEN {text} RLIKE r'^{ISO_DATE_TIME}\\z' THEN {valid_timestamp_or_null(iso)}
             WHEN NOT {text} RLIKE r'^[+-]?\\d+\\z' THEN NULL
             WHEN {epoch} >= {min_epoch} AND {epoch} < {max_epoch} THEN timestamp_seconds({epoch})
             WHEN {epoch} >= {_EPOCH_MILLIS_THRESHOLD} AND {epoch} < {max_epoch * 1000}
             THEN timestamp_millis({epoch})
        END"""
