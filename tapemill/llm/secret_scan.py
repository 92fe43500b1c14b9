"""Scan texts for credentials, including inside nested URL, Unicode, base64 and compression layers."""

import hashlib
import re
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapemill.llm.columns import PassthroughColumns, sanitize_text
from tapemill.llm.decoding import ENCODING_PREFILTER_PATTERN, Layer, unwrapped


class SecretRule(NamedTuple):
    """A detection rule. The secret is the last capture group, or else the full match, of at least `min_length`."""

    kind: str
    pattern: str
    min_length: int


class SecretFinding(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: list[str]


# Password and token assignments, cloud access keys, and long hexadecimal keys.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 24),
)

# Finding kind for a span that exceeds the decode budget, such as a decompression bomb.
OPAQUE = "opaque"

# Decode budget per text: a fixed number of bytes plus a multiple of the text's size.
DECODE_BUDGET_BYTES = 2**24
DECODE_BUDGET_FACTOR = 32

_FINDINGS_SCHEMA = "findings ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, encodings: ARRAY<STRING>>>"
_FINDING_FIELD_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()))


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    keep: Sequence[str] | None = None,
    decoded_bytes: int = DECODE_BUDGET_BYTES,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `findings`, an array of (kind, start, end, encodings) per text, without a shuffle.

    Each rule finds leftmost, non-overlapping matches in the text and in every decoded layer. Offsets
    are end-exclusive code point positions in the original text, so a span can be sliced out directly.
    `encodings` lists the layers around a secret, outermost first, and is empty for plaintext.
    Findings are sorted by start, rule and end. Patterns must be valid in both `re` and RE2, because
    a vectorised prefilter skips texts that contain neither a match nor an encoding.

    A span covers only the secret or, with `whole_matches`, the rule's full match, such as the name
    before an assigned value. Either way, the minimum length applies to the secret itself.

    Null and empty texts have no findings. Long texts are scanned in full, and nesting depth is
    unlimited. Content that would exceed the decode budget, `decoded_bytes` plus
    `DECODE_BUDGET_FACTOR` times the text size, is reported as `opaque`, never treated as clean.
    Duplicate rows get the same findings. Empty input gives empty output. The columns in `keep`
    (all by default) pass through, except one named `findings`.
    """
    prefilter_pattern = "|".join(
        [*(rule.pattern for rule in rules), ENCODING_PREFILTER_PATTERN]
    )

    def scan_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch["text"]
        findings = [[] for _ in range(len(texts))]
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            findings[row_index] = find_secrets(
                texts[row_index].as_py(), rules, decoded_bytes, whole_matches
            )
        return [
            pa.array(
                findings,
                pa.list_(pa.struct(zip(SecretFinding._fields, _FINDING_FIELD_TYPES))),
            )
        ]

    return PassthroughColumns(docs, keep, text=sanitize_text()).annotated(
        _FINDINGS_SCHEMA, scan_batch
    )


def find_secrets(
    text: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    decoded_bytes: int = DECODE_BUDGET_BYTES,
    whole_matches: bool = False,
) -> list[SecretFinding]:
    """Find the secrets in one text with a breadth-first search over its decoded layers.

    Layers are deduplicated by source span and content, which breaks cycles such as an archive that
    contains itself. Outer layers are visited first, so a secret that appears in several layers is
    reported with its shortest encoding chain.
    """
    data = text.encode()
    remaining_budget = decoded_bytes + DECODE_BUDGET_FACTOR * len(data)
    worklist = deque([Layer(data)])
    seen = set()
    findings = {}
    while worklist:
        layer = worklist.popleft()
        for rule_index, start, end in _iter_rule_matches(
            layer.data, rules, whole_matches
        ):
            (start, end), encodings = layer.trace(start, end)
            findings.setdefault((start, rule_index, end), encodings)
        for inner_layer in unwrapped(layer, remaining_budget + 1):
            (start, end), encodings = inner_layer.trace(0, len(inner_layer.data))
            dedup_key = start, end, hashlib.sha256(inner_layer.data).digest()
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(inner_layer.data) > remaining_budget:
                findings.setdefault((start, len(rules), end), encodings)
            else:
                remaining_budget -= len(inner_layer.data)
                worklist.append(inner_layer)
    if not findings:
        return []

    kinds = [*(rule.kind for rule in rules), OPAQUE]
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)

    def to_code_point_offset(byte_offset: int) -> int:
        return byte_offset - int(continuation_offsets.searchsorted(byte_offset))

    return [
        SecretFinding(
            kinds[rule_index],
            to_code_point_offset(start),
            to_code_point_offset(end),
            encodings,
        )
        for (start, rule_index, end), encodings in sorted(findings.items())
    ]


def _iter_rule_matches(
    data: bytes, rules: Sequence[SecretRule], whole: bool
) -> Iterator[tuple[int, int, int]]:
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(rule.pattern.encode(), data):
            start, end = match.span(match.re.groups)
            if end - start >= rule.min_length:
                yield (rule_index, *match.span()) if whole else (rule_index, start, end)
