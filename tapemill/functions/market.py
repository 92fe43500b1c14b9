"""SQL expressions for price and bar validation, trade ordering and symbol parsing."""

from collections.abc import Iterable

from tapemill.functions import double

# The dashboard shows a symbol in red at or above this price.
BAND_THRESHOLD = 80.0

# Symbols have the format VENUE:INSTRUMENT and are split at the first colon.
HAS_VENUE = "contains(symbol, ':')"
VENUE = "substring_index(symbol, ':', 1)"
INSTRUMENT = "substring(symbol, instr(symbol, ':') + 1)"

CANDLE_DIRECTION = "CASE WHEN close >= open THEN 'up' WHEN close < open THEN 'down' END"


def is_finite(*columns: str) -> str:
    """Check that no column is null, infinite or NaN (which Spark orders above infinity)."""
    return _all_of(f"{c} > double('-inf') AND {c} < double('inf')" for c in columns)


def is_positive(*columns: str) -> str:
    """Check that every column is finite and greater than zero."""
    return _all_of(f"{c} > 0 AND {c} < double('inf')" for c in columns)


def finite_or_null(column: str) -> str:
    return f"if({is_finite(column)}, {column}, NULL)"


def positive_or_default(column: str, default: str = "NULL") -> str:
    return f"if({is_positive(column)}, {column}, {default})"


def band(price: str, threshold: float = BAND_THRESHOLD) -> str:
    """Map a price to its dashboard colour: red at or above the threshold, green below it."""
    limit = double(threshold)
    return f"CASE WHEN {price} >= {limit} THEN 'red' WHEN {price} < {limit} THEN 'green' END"


def trade_sort_key(microseconds: str, seq: str) -> str:
    """Pack a timestamp and a sequence number into one exact decimal sort key.

    Unlike a struct it has a fixed width, which keeps `min_by` and `max_by` in a hash aggregation.
    """
    return f"(cast({microseconds} AS DECIMAL(18, 0)) * {2**64} + {seq})"


def _all_of(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(conditions)})"


TRADE_TIME_ORDER = trade_sort_key("unix_micros(event_time)", "seq")
OPEN_CLOSE_IN_RANGE = "(open BETWEEN low AND high AND close BETWEEN low AND high)"
IS_VALID_BAR = _all_of(
    [is_positive("open", "high", "low", "close"), OPEN_CLOSE_IN_RANGE]
)
