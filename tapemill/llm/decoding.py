"""Decode encodings that can obscure a secret, and map decoded offsets back to the source."""

import binascii
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

Span = tuple[int, int]

_BASE64_DIGIT = "[A-Za-z0-9+/_-]"
_NOT_LOWER_CASE = "[A-Z0-9+/_-]"

# Invisible characters: soft hyphen, zero-width space, non-joiner and joiner, word joiner, and BOM.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_ESCAPE_SEQUENCE_PATTERN = (
    r"%[0-9A-Fa-f]{2}|[%\\]u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U000[0-9A-Fa-f]{5}"
    r"""|\\u\{[0-9A-Fa-f]{1,5}\}|\\["'/\\]"""
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon|percnt);"
)

# Matches every text that `unwrapped` can decode. Avoids lookaround so that Arrow can evaluate it.
ENCODING_PREFILTER_PATTERN = "|".join(
    [
        _ESCAPE_SEQUENCE_PATTERN,
        f"[{_INVISIBLE_CHARS}\uff01-\uff5e\\x00]",
        f"{_BASE64_DIGIT}{{8}}{_NOT_LOWER_CASE}",
        f"{_BASE64_DIGIT}{_NOT_LOWER_CASE}{_BASE64_DIGIT}{{8}}",
        f"{_BASE64_DIGIT}{{60}}",
    ]
)

# Matches escape sequences, form-encoded spaces around an escaped `=` or `:`, full-width ASCII,
# invisible characters, UTF-16 null bytes, and line breaks in wrapped base64.
_ESCAPE_RE = re.compile(
    "|".join(
        [
            _ESCAPE_SEQUENCE_PATTERN,
            r"\+(?<=%3[ADad]\+)\+*|\+(?<!\+\+)\+*+(?=%3[ADad])",
            r"\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]",
            *_INVISIBLE_CHARS,
            r"\x00(?<=[ -~]\x00)(?=[ -~]\x00)",
            rf"\n(?<={_BASE64_DIGIT}{{60}}\n)|\r\n(?<={_BASE64_DIGIT}{{60}}\r\n)",
        ]
    ).encode()
)

# A form-encoded `=` or `:` may be obfuscated: full-width, or next to invisible characters.
_ENCODED_DELIMITER_PATTERN = "|".join(map(quote, "=:＝："))
_FORM_DELIMITER_RE = re.compile(f"(?i){_ENCODED_DELIMITER_PATTERN}".encode())
_FORM_SEPARATOR_RE = re.compile(
    rf"(?i)(?:\+|{_ENCODED_DELIMITER_PATTERN}|{'|'.join(map(quote, _INVISIBLE_CHARS))})++".encode()
)
_ASCII_SEPARATOR_RE = re.compile(rb"(?:\+|%3[ADad])++")

# The shortest secret takes 16 base64 characters. Runs that look like one long word are skipped.
_BASE64_RE = re.compile(
    f"(?<!{_BASE64_DIGIT})(?={_BASE64_DIGIT}{{16}}).[a-z]*+{_BASE64_DIGIT}+".encode()
)
_URLSAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")

# Magic bytes for each compression format; for ZIP, the fixed header of a deflated entry.
_COMPRESSION_MAGIC_RE = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zip>PK\x03\x04(?s:.{4}\x08\x00.{20}))"
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=2**27),
    "zip": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
}
_CHUNK_BYTES = 1024


@dataclass(frozen=True)
class Layer:
    """Bytes decoded from `parent` using `encoding`; `to_parent` maps a span to parent offsets."""

    data: bytes
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the corresponding span in the root layer and the encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]


def unwrapped(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Yield every layer produced by one decoding step. Decompression stops after `max_bytes`."""
    for variant in _iter_plus_variants(layer.data):
        yield from _unescape_layer(layer, variant)
    yield from _decode_base64_runs(layer)
    yield from _decompress_layer(layer, max_bytes)


def _iter_plus_variants(data: bytes) -> Iterator[bytes]:
    """Yield both interpretations of `+` next to an obfuscated delimiter: literal plus and space."""

    def plus_to_space(match: re.Match) -> bytes:
        is_obfuscated = _FORM_DELIMITER_RE.search(
            match[0]
        ) and not _ASCII_SEPARATOR_RE.fullmatch(match[0])
        return match[0].replace(b"+", b" ") if is_obfuscated else match[0]

    yield data
    if b"+" in data and _FORM_DELIMITER_RE.search(data):
        if (with_spaces := _FORM_SEPARATOR_RE.sub(plus_to_space, data)) != data:
            yield with_spaces


def _unescape_layer(layer: Layer, variant: bytes) -> Iterator[Layer]:
    """Decode one level of escapes across the whole layer, preserving the context of any secret."""
    decoded_starts, replacements, bytes_removed = [], [], 0

    def replace_escape(match: re.Match) -> bytes:
        nonlocal bytes_removed
        decoded = _decode_escape(match[0].decode())
        decoded_starts.append(match.start() - bytes_removed)
        replacements.append((decoded_starts[-1] + len(decoded), *match.span()))
        bytes_removed += len(match[0]) - len(decoded)
        return decoded

    def to_source_span(position: int) -> Span:
        index = bisect_right(decoded_starts, position) - 1
        decoded_end, start, end = replacements[index] if index >= 0 else (0, 0, 0)
        offset = position - decoded_end
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)

    data = _ESCAPE_RE.sub(replace_escape, variant)
    if replacements and data:
        escape_types = {
            "url" if layer.data[start] in b"%+" else "unicode"
            for _, start, _ in replacements
        }
        encoding = "+".join(sorted(escape_types))
        yield Layer(
            data,
            encoding,
            layer,
            lambda a, b: (to_source_span(a)[0], to_source_span(b - 1)[1]),
        )


def _decode_escape(escape: str) -> bytes:
    if escape[0] == "&":
        return html.unescape(escape).encode()
    if escape[0] == "+":
        return b" " * len(escape)
    if escape[0] not in "%\\":
        is_full_width = "\uff01" <= escape <= "\uff5e"
        return unicodedata.normalize("NFKC", escape).encode() if is_full_width else b""
    if len(escape) == 2:
        return escape[1].encode()
    if escape[1] in "uU":
        return chr(int(escape[2:].strip("{}"), 16)).encode(errors="replace")
    return bytes.fromhex(escape[-2:])


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since it may start with unrelated text."""
    for run in _BASE64_RE.finditer(layer.data):
        for offset in range(run.start(), run.start() + 4):
            encoded = layer.data[offset : run.end()].translate(_URLSAFE_TO_STANDARD)
            trimmed = encoded[:-1] if len(encoded) % 4 == 1 else encoded

            def to_parent(start: int, end: int, offset: int = offset) -> Span:
                return offset + 4 * start // 3, offset + (4 * end + 2) // 3

            yield Layer(
                binascii.a2b_base64(trimmed + b"=="), "base64", layer, to_parent
            )


def _decompress_layer(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Decompress each stream up to any truncation or corruption. Spans map to the whole stream."""
    for magic in _COMPRESSION_MAGIC_RE.finditer(layer.data):
        codec, offset = magic.lastgroup, magic.start()
        if (
            codec == "zip"
        ):  # The header ends with the lengths of the file name and extra field after it.
            offset = magic.end() + sum(struct.unpack("<HH", magic[0][-4:]))
        data, trailing_bytes = _decompress_stream(
            codec, memoryview(layer.data)[offset:], max_bytes
        )
        span = magic.start(), len(layer.data) - trailing_bytes
        if data:
            yield Layer(data, codec, layer, lambda start, end, span=span: span)


def _decompress_stream(
    codec: str, stream: memoryview, max_bytes: int, error_offset: int | None = None
) -> tuple[bytes, int]:
    """Return the decompressed data and the trailing byte count (0 if the end was not reached).

    A decompress call that hits corrupt data gives no output, so that chunk is retried byte by byte.
    """
    decompressor = _DECOMPRESSORS[codec]()
    output = bytearray()
    offset = 0
    while offset < len(stream) and len(output) < max_bytes and not decompressor.eof:
        chunk = stream[
            offset : offset
            + (_CHUNK_BYTES if error_offset is None or offset < error_offset else 1)
        ]
        try:
            output += decompressor.decompress(chunk, max_bytes - len(output))
        except (zlib.error, lzma.LZMAError, OSError):
            return (
                _decompress_stream(codec, stream, max_bytes, offset)
                if error_offset is None
                else (bytes(output), 0)
            )
        offset += len(chunk)
    return bytes(output), (
        len(stream) - offset + len(decompressor.unused_data) if decompressor.eof else 0
    )
