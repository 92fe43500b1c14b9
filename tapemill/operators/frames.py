"""Validation of raw JSON feed frames, for both batch and streaming.

Nearly all frames contain only the standard envelope keys and take the fast path: a regex validates
them and `from_json` parses them in the JVM. Only the rest fall back to the strict Python parser.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions import to_named_columns, strict_json
from tapemill.schemas import ENVELOPE_TYPE

# All quantifiers are possessive, so matching takes linear time and does not grow the stack, even
# for a frame with thousands of trades.
_STRING_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4})*+"'
)
_NUMBER_PATTERN = (
    r"(?!-0[^.eE])-?+(?:0|[1-9]\d{0,17}+)(?:\.\d{1,30}+)?+(?:[eE][+-]?+\d{1,3}+)?+"
)
_TIMESTAMP_PATTERN = r"[1-9]\d{0,17}+"

# The feed's native compact format: all keys present and sorted, with no whitespace.
_COMPACT_CODES_PATTERN = (
    rf"(?:null|\[(?:{_STRING_PATTERN}(?:,{_STRING_PATTERN})*+)?+\])"
)
_COMPACT_TRADE_PATTERN = rf'\{{"c":{_COMPACT_CODES_PATTERN},"p":{_NUMBER_PATTERN},"s":{_STRING_PATTERN},"t":{_TIMESTAMP_PATTERN},"v":{_NUMBER_PATTERN}\}}'
_COMPACT_FRAME_PATTERN = rf'\A\{{(?:"data":\[(?:{_COMPACT_TRADE_PATTERN}(?:,{_COMPACT_TRADE_PATTERN})*+)?+\],)?+"type":{_STRING_PATTERN}\}}\z'

# General format: any key order, with `c` optional. Spaces are placeholders for optional whitespace.
_GENERAL_CODES_PATTERN = (
    rf"(?:null|\[ (?:{_STRING_PATTERN} (?:, {_STRING_PATTERN} )*+)?+\])"
)
_TRADE_FIELD_PATTERN = rf'(?:"s" : {_STRING_PATTERN}|"[pv]" : {_NUMBER_PATTERN}|"t" : {_TIMESTAMP_PATTERN}|"c" : {_GENERAL_CODES_PATTERN}) '
_REQUIRED_KEYS_LOOKAHEAD = "".join(
    rf'(?=(?:(?!"{key}"){_TRADE_FIELD_PATTERN}, )*+"{key}")' for key in "sptv"
)
_TRADE_PATTERN = rf"\{{ {_REQUIRED_KEYS_LOOKAHEAD}{_TRADE_FIELD_PATTERN}(?:, {_TRADE_FIELD_PATTERN})*+\}} "
_DATA_FIELD_PATTERN = rf'"data" : \[ (?:{_TRADE_PATTERN}(?:, {_TRADE_PATTERN})*+)?+\] '
_TYPE_FIELD_PATTERN = rf'"type" : {_STRING_PATTERN} '
_GENERAL_FRAME_PATTERN = rf"\A \{{ (?:{_DATA_FIELD_PATTERN}, {_TYPE_FIELD_PATTERN}|{_TYPE_FIELD_PATTERN}(?:, {_DATA_FIELD_PATTERN})?+)\}} \z"
FAST_PATH_FRAME_PATTERN = (
    _COMPACT_FRAME_PATTERN + "|" + _GENERAL_FRAME_PATTERN.replace(" ", r"[ \t\n\r]*+")
)

_FALLBACK_TEXT_SQL = "if(usual IS NULL, frame_text, NULL)"


def validate_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's outcome, trade_count, bad_trades and, if it is accepted, its envelope.

    The outcome is the first match among 'not_object', 'no_data' (pings and notices),
    'bad_envelope', 'bad_trade' and 'accepted'. One invalid trade rejects the whole frame. Only
    rejected frames keep their frame_text.
    """
    parsed = _parse_fast_path(frames, FAST_PATH_FRAME_PATTERN)
    parsed = parsed.withColumn(
        "strict", strict_json.validate_frame(F.expr(_FALLBACK_TEXT_SQL))
    )
    return parsed.select(
        "frame_id",
        "received_at",
        *to_named_columns(
            frame_text="if(strict.outcome NOT IN ('accepted', 'no_data'), frame_text, NULL)",
            outcome="""
                CASE WHEN usual IS NULL THEN coalesce(strict.outcome, 'not_object')
                     WHEN usual.data IS NULL THEN 'no_data'
                     ELSE 'accepted' END""",
            trade_count="coalesce(array_size(usual.data), strict.trade_count)",
            bad_trades="if(usual.data IS NULL, strict.bad_trades, 0)",
            envelope="if(usual.data IS NULL, strict.envelope, usual)",
        ),
    )


def get_accepted_frames(
    validated: DataFrame, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return the envelopes of accepted frames, optionally filtering their trades to `symbols`."""
    accepted = validated.where("outcome = 'accepted'").select(
        "frame_id", "received_at", "envelope"
    )
    if symbols is None:
        return accepted
    trades = F.filter("envelope.data", lambda trade: trade["s"].isin(list(symbols)))
    return accepted.withColumn("envelope", F.col("envelope").withField("data", trades))


def get_rejected_frames(validated: DataFrame) -> DataFrame:
    rejected = validated.where("outcome NOT IN ('accepted', 'no_data')")
    return rejected.select("frame_id", "received_at", "frame_text", "outcome")


def count_frame_fields(frames: DataFrame) -> DataFrame:
    """Count field occurrences per frame, scope ('frame' or 'trade'), key and JSON type."""
    fields = F.coalesce(
        strict_json.count_field_types(F.expr(_FALLBACK_TEXT_SQL)),
        _count_fast_path_fields(),
    )
    # A parsed envelope cannot distinguish a missing `c` from a null one, so only compact frames
    # can take the fast path.
    parsed = _parse_fast_path(frames, _COMPACT_FRAME_PATTERN)
    return parsed.select("received_at", F.inline(fields)).where("occurrences > 0")


def _parse_fast_path(frames: DataFrame, pattern: str) -> DataFrame:
    """Add `usual`: the parsed envelope if the frame matches `pattern`, otherwise null."""
    text = F.col("frame_text")
    return frames.withColumn(
        "usual", F.when(text.rlike(pattern), F.from_json(text, ENVELOPE_TYPE))
    )


def _count_fast_path_fields() -> Column:
    trade_count = "array_size(usual.data)"
    trades_with_codes = "array_size(array_compact(usual.data.c))"
    fields = [
        ("frame", "type", "string", "int(usual IS NOT NULL)"),
        ("frame", "data", "array", "int(usual.data IS NOT NULL)"),
        ("trade", "s", "string", trade_count),
        ("trade", "p", "number", trade_count),
        ("trade", "t", "number", trade_count),
        ("trade", "v", "number", trade_count),
        ("trade", "c", "array", trades_with_codes),
        ("trade", "c", "null", f"{trade_count} - {trades_with_codes}"),
    ]
    template = "struct('{}' AS scope, '{}' AS field_name, '{}' AS json_type, {} AS occurrences)"
    return F.expr(f"array({', '.join(template.format(*field) for field in fields)})")
