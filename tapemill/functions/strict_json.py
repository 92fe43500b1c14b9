"""Strict JSON parsing for frames that do not match the feed's usual format.

Spark's JSON functions cannot validate these. `from_json` coerces numbers to strings and treats a
missing key as null; `parse_json` accepts trailing text and rejects duplicate keys.
"""

import json
import re
from collections import Counter
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tapemill.schemas import ENVELOPE_TYPE

_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.?)*+"?|[^"\[\]{}]++|.', re.DOTALL)
_ENVELOPE_DEPTH = 4


def validate_frame(text: Column) -> Column:
    """Return a frame's validation outcome, its trade counts and, if accepted, its envelope."""
    fields = f"outcome: STRING, trade_count: BIGINT, bad_trades: BIGINT, envelope: {ENVELOPE_TYPE}"
    return _apply_json_udf(text, _validate_parsed_frame, f"STRUCT<{fields}>")


def count_field_types(text: Column) -> Column:
    """Count the occurrences of each (key, JSON type) pair in a frame and in its trades."""
    fields = "scope: STRING, field_name: STRING, json_type: STRING, occurrences: INT"
    return _apply_json_udf(text, _count_parsed_field_types, f"ARRAY<STRUCT<{fields}>>")


def _apply_json_udf(
    text: Column, func: Callable[[Any], Any], return_type: str
) -> Column:
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def inspect_json(texts: pa.Array) -> pa.Array:
        results = [
            None if text is None else func(_try_parse_json(text))
            for text in texts.to_pylist()
        ]
        return pa.array(results, arrow_type)

    # Mark as nondeterministic so the optimizer does not copy the UDF into downstream filters.
    return inspect_json.asNondeterministic()(text)


def _try_parse_json(text: str) -> Any:
    try:
        try:
            return _loads(text)
        except RecursionError:
            return _loads(_truncate_nesting(text))
    except ValueError:
        return None


def _loads(text: str) -> Any:
    return json.loads(
        text, parse_int=_parse_integer, parse_constant=_reject_nonstandard_constant
    )


def _truncate_nesting(text: str) -> str:
    """Validate and empty containers nested deeper than a trade's codes, innermost first."""
    stack = [[]]
    for token in _TOKEN.findall(text):
        if token in "[{":
            stack.append([])
        stack[-1].append(token)
        if token in "]}" and len(stack) > 1:
            container = "".join(stack.pop())
            if len(stack) > _ENVELOPE_DEPTH:
                container = json.dumps(type(_loads(container))())
            stack[-1].append(container)
    if len(stack) > 1:
        raise ValueError("a container is not closed")
    return "".join(stack[0])


def _parse_integer(digits: str) -> int | float:
    """Return an int if the value fits in a signed 64-bit integer, otherwise the nearest double."""
    fits_int64 = len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
    return int(digits) if fits_int64 else float(digits)


def _reject_nonstandard_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def _validate_parsed_frame(frame: Any) -> tuple:
    if not isinstance(frame, dict):
        return "not_object", None, None, None
    if "data" not in frame:
        return "no_data", None, None, None
    if not isinstance(frame.get("type"), str) or not isinstance(frame["data"], list):
        return "bad_envelope", None, None, None
    trades = [_parse_trade(element) for element in frame["data"]]
    if bad_trade_count := trades.count(None):
        return "bad_trade", len(trades), bad_trade_count, None
    return "accepted", len(trades), 0, (_sanitize_surrogates(frame["type"]), trades)


def _parse_trade(element: Any) -> tuple | None:
    if not isinstance(element, dict):
        return None
    symbol, price, time, volume, codes = map(element.get, ("s", "p", "t", "v", "c"))
    is_numeric = (
        type(price) in (int, float)
        and type(volume) in (int, float)
        and type(time) is int
    )
    if not is_numeric or not isinstance(symbol, str):
        return None
    if codes is not None:
        if not isinstance(codes, list) or not all(
            isinstance(code, str) for code in codes
        ):
            return None
        codes = [_sanitize_surrogates(code) for code in codes]
    return _sanitize_surrogates(symbol), float(price), time, float(volume), codes


def _count_parsed_field_types(frame: Any) -> list[tuple]:
    if not isinstance(frame, dict):
        return []
    elements = frame["data"] if isinstance(frame.get("data"), list) else []
    objects = [
        ("frame", frame),
        *(("trade", e) for e in elements if isinstance(e, dict)),
    ]
    counts = Counter(
        (scope, _sanitize_surrogates(key), _JSON_TYPES[type(value)])
        for scope, fields in objects
        for key, value in fields.items()
    )
    return [(*field, count) for field, count in counts.items()]
