import base64
import bz2
import gzip
import hashlib
import io
import lzma
import re
import zipfile
import zlib
from urllib.parse import quote, quote_plus

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapemill.llm import secret_scan
from tapemill.llm.decoding import Layer
from tapemill.llm.queries import secret_spans
from tapemill.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.samples import frame, get_physical_plan, add_extra_columns

# All credentials in this file are fake test values.
SECRET = 'password = "Hunter2+Hunter2"'
ACCESS_KEY = "AKIA" + "TESTONLY" * 2


def zipped(text):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in {
            "readme.txt": "nothing here",
            "app/settings.ini": text,
        }.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return base64.b64encode(buffer.getvalue()).decode()


ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "form": quote_plus,
    "backslash": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "entity": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "wide": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(0x21, 0x7F)}
    ),
    "invisible": "\u200b".join,
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "mime": lambda text: base64.encodebytes(b" " * 50 + text.encode() + b" ").decode(),
    "gzip": lambda text: base64.b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    "zlib": lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    "bzip2": lambda text: base64.b64encode(bz2.compress(text.encode())).decode(),
    "xz": lambda text: base64.b64encode(
        lzma.compress(text.encode(), preset=0)
    ).decode(),
    "zip": zipped,
}


def reference_secret_spans(text, whole_matches=False):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assign_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_corpus_spans_match_regex_reference(spark, corpus_dir, documents):
    rows = secret_spans(spark, corpus_dir).collect()
    assert len(rows) == len(documents) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_secret_spans(
            documents[row.doc_id]["text"], whole_matches=True
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
        ]


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    plaintext_spans = {
        f"é🙂 {SECRET}": "assign:3:30",
        f"API_KEY': '{'ab' * 12}' {ACCESS_KEY}": "assign:0:35,hex:11:35,access:37:57",
        "password = short, token=longer%20": "assign:18:30",
        "token%3Dabcdef": "",
        None: "",
    }
    encoded_spans = {"token%3Dabcdef": "assign:0:14"}
    frame(spark, enumerate(plaintext_spans)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    assert [row[1:4] for row in rows] == [
        (1, 0, 0),
        (1, 1, 1),
        (1, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]
    assert [row.spans for row in rows] == list(
        (plaintext_spans | encoded_spans).values()
    )
    digests = [
        hashlib.sha256(serialized.encode()).hexdigest()
        for serialized in plaintext_spans.values()
    ]
    assert [row.base_sha256 for row in rows] == digests


FRAGMENTS = [
    "token",
    "ApiKey",
    "ſecret",
    "=",
    " ",
    '"',
    "é🙂",
    "0123456789ab",
    "%3D",
    ACCESS_KEY,
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_decoding_preserves_plaintext_findings(text):
    assert [
        finding[:3] for finding in find_secrets(text) if not finding.encodings
    ] == reference_secret_spans(text)


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_decoding_preserves_plaintext_whole_matches(text):
    plaintext_spans = [
        finding[:3]
        for finding in find_secrets(text, whole_matches=True)
        if not finding.encodings
    ]
    assert plaintext_spans == reference_secret_spans(text, whole_matches=True)


@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=3))
def test_detects_secret_in_nested_encodings(encodings):
    encoded = SECRET
    for name in encodings:
        encoded = ENCODERS[name](encoded)
    findings = [
        finding
        for finding in find_secrets(f"é🙂 {encoded} end")
        if finding.kind == "assign"
    ]
    assert findings and all(
        3 <= finding.start < finding.end <= 3 + len(encoded) for finding in findings
    )


def test_spans_map_to_offsets_in_encoded_text():
    text = "é go?token%253Dab%2563def&x=1"
    [finding] = find_secrets(text)
    assert (text[finding.start : finding.end], finding.encodings) == (
        "ab%2563def",
        ["url", "url"],
    )

    text = (
        "é path/"
        + base64.b64encode(f"my key is {ACCESS_KEY}, keep it".encode()).decode()
    )
    [finding] = find_secrets(text)
    assert (finding.start - 7, finding.end - 7) == (10 * 4 // 3, 30 * 4 // 3)
    [finding] = find_secrets(
        base64.b64encode(f"{SECRET} ".encode("utf-16-le")).decode()
    )
    assert finding.encodings == ["base64", "unicode"]


def test_nesting_has_no_depth_limit_and_all_occurrences_are_reported():
    findings = find_secrets("token%" + "25" * 300 + "3Dabcdef")
    assert [finding.encodings for finding in findings if finding.kind == "assign"] == [
        ["url"] * 301
    ]
    encoded = ENCODERS["gzip"](SECRET)
    assert [finding.start for finding in find_secrets(f"{encoded} {encoded}")] == [
        0,
        len(encoded) + 1,
    ]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def reverse_layer(layer, max_bytes):
        yield Layer(
            layer.data[::-1], "reversed", layer, lambda start, end: (0, len(layer.data))
        )

    monkeypatch.setattr(secret_scan, "unwrapped", reverse_layer)
    assert [finding.encodings for finding in find_secrets(ACCESS_KEY[::-1])] == [
        ["reversed"]
    ]


@pytest.mark.parametrize(
    "compress", [gzip.compress, zlib.compress, bz2.compress, lzma.compress]
)
def test_detects_secret_despite_invalid_checksum(compress):
    # Deliberately corrupt the stream's trailer.
    stream = bytearray(compress(f"{list(range(2000))} {SECRET}".encode()))
    stream[-3] ^= 0xFF
    assert [
        finding.kind for finding in find_secrets(base64.b64encode(stream).decode())
    ] == ["assign"]


def test_secret_span_excludes_form_encoded_spaces():
    text = "q=" + quote_plus("token  = abc+def, secret: ghijkl")
    secrets = [text[finding.start : finding.end] for finding in find_secrets(text)]
    assert secrets == ["abc%2Bdef", "ghijkl"]


@pytest.mark.parametrize("sign", "=:")
@pytest.mark.parametrize("disguise", ["wide", "invisible"])
def test_decodes_form_encoded_spaces_around_obfuscated_separator(disguise, sign):
    obfuscate = ENCODERS[disguise]
    text = quote_plus(obfuscate(f"token  {sign}  abc+def"))
    secrets = [text[finding.start : finding.end] for finding in find_secrets(text)]
    assert secrets == [quote_plus(obfuscate("abc+def"))]


@pytest.mark.parametrize("secret", ["abc​+​def", "abc+＝def"])
def test_preserves_literal_plus_in_obfuscated_secret(secret):
    value = quote(secret, safe="+")
    text = f"token+%3d+{value}"
    assert [text[finding.start : finding.end] for finding in find_secrets(text)] == [
        value
    ]


def test_reports_decompression_bomb():
    [finding] = find_secrets(ENCODERS["bzip2"](" " * 10**6), decoded_bytes=1000)
    assert (finding.kind, finding.start, finding.encodings) == (
        "opaque",
        0,
        ["base64", "bzip2"],
    )


@pytest.mark.parametrize(
    "text", ["\\ud800 &#9999999; &#0; %ff%", "H4sI" + "A" * 41, "x^2 \\u{0}"]
)
def test_malformed_encodings_produce_no_findings(text):
    assert find_secrets(text) == []


def test_scan_secrets_handles_all_encodings_and_edge_case_rows(spark):
    texts = [
        *(encode(SECRET) for encode in ENCODERS.values()),
        "word " * 400_000 + ACCESS_KEY,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, SECRET),
        (50, None),
        (51, ""),
        (52, "clean"),
    ]
    result = scan_secrets(add_extra_columns(frame(spark, rows), "findings kind"))
    assert result.columns == ["doc_id", "text", "kind", "findings"]
    findings = [list(map(tuple, row.findings)) for row in result.collect()]
    assert findings == [find_secrets(text or "") for _, text in rows]
    assert all(findings[:-3]) and not any(findings[-3:])
    assert (
        "Exchange" not in get_physical_plan(result)
        and scan_secrets(frame(spark, [])).collect() == []
    )
