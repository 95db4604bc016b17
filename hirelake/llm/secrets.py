"""Secrets in whole texts, confirmed by their structure.

Assignments to names such as ``password``, access-key ids and long hex strings
are found by their patterns.  Keys and signed tokens are reported only once they
prove to be what they look like: a base64 or hex candidate is decoded, and its
nested lengths, key fields or token header must parse to the end.  Keys are also
found where their armoured text was encoded once more or written into a string.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from hirelake.llm.spans import Span, span_report

COUNTED = ["assign", "access", "hex"]
KINDS = [*COUNTED, "key", "signed_token"]

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.I | re.A)
_NAMES = ["password", "passwd", "secret", "token", "api"]
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Base64 of an opening brace begins with e and w to z.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[w-z][A-Za-z0-9_-]{8,}+)\.([A-Za-z0-9_-]{2,}+)\.[A-Za-z0-9_-]++")
#: A line break, also as strings in JSON or source code spell it.
_BREAK = re.compile(r"(?:\s|\\+[nrt])++")
#: A line of base64.  The letter of a spelled-out line break before it is not part of it.
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/])(?!(?<=\\)[nrt])|(?<=\\[nrt]))[A-Za-z0-9+/]{40,}+={0,2}")
_LAST_LINE = re.compile(r"(?:\s|\\+[nrt])++[A-Za-z0-9+/]++={0,2}")
_ARMOUR = re.compile(r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]++|\\+[nrt/])++)"
                     r"-----END (?:[A-Z]+ ){0,3}PRIVATE KEY-----")
_ESCAPE = re.compile(r"\\+(?:[nrt]|(?=/))")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}+")

_INTEGER, _BYTES, _OBJECT, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER items that fill ``data`` exactly, else None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one private key: RSA, DSA, elliptic-curve, wrapped with its algorithm, or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 8 <= len(data)
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    items = der_items(outer[0][1]) or []
    tags = [tag for tag, _ in items]
    if tags[:1] != [_INTEGER] or len(items[0][1]) != 1:
        return False
    if tags[1:3] == [_SEQUENCE, _BYTES]:
        return (der_items(items[1][1]) or [(0, b"")])[0][0] == _OBJECT
    return tags[:9] == [_INTEGER] * 9 or tags == [_INTEGER] * 6 or tags[1:2] == [_BYTES] and len(items[1][1]) in range(20, 67)


def decoded(text: str) -> bytes:
    """Base64 of either alphabet, padded or not; empty if it is none."""
    text = "".join(text.split()).rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def is_token_header(part: str) -> bool:
    """Whether the first part of a signed token names its algorithm."""
    try:
        header = json.loads(decoded(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def armoured_keys(text: str) -> list[tuple[int, int]]:
    """Places of keys between their BEGIN and END lines, whose line breaks may be spelled out."""
    return [m.span() for m in _ARMOUR.finditer(text) if is_private_key(decoded(_ESCAPE.sub("", m[1])))]


def holds_key(encoded: str) -> bool:
    """Whether base64 decodes to a private key or to text with an armoured one."""
    data = decoded(encoded)
    return is_private_key(data) or b"PRIVATE KEY-----" in data and bool(armoured_keys(data.decode("latin-1")))


def encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Places of base64 that holds a key, on one line or wrapped into lines of one width."""
    lines, i = [m.span() for m in _BASE64.finditer(text)], 0
    while i < len(lines):
        start, end = lines[i]
        i += 1
        if holds_key(text[start:end]):
            yield start, end
            continue
        width, wrapped = end - start, [text[start:end]]
        after = i
        while (after < len(lines) and lines[after][1] - lines[after][0] == width
               and _BREAK.fullmatch(text, end, lines[after][0]) and not holds_key(text[slice(*lines[after])])):
            end = lines[after][1]
            wrapped.append(text[slice(*lines[after])])
            after += 1
        last = _LAST_LINE.match(text, end)
        ends = [(end, "")] if after > i else []
        if last:
            ends.append((last.end(), _BREAK.sub("", last[0], count=1)))
        for stop, rest in ends:
            if holds_key("".join(wrapped) + rest):
                yield start, stop
                end = stop
                break
        i = after
        while i < len(lines) and lines[i][0] < end:
            i += 1


def confirmed(text: str) -> list[Span]:
    """Keys and signed tokens whose structure parses."""
    keys = armoured_keys(text)
    keys += [(a, b) for a, b in encoded_keys(text) if not any(start <= a < end for start, end in keys)]
    keys += [m.span() for m in _HEX_KEY.finditer(text)
             if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    return ([("key", *span) for span in keys]
            + [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if is_token_header(m[1])])


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    lower, base = text.lower(), []
    if any(name in lower for name in _NAMES):
        base += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    base += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    base += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return base, confirmed(text)


def secrets_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_assign, n_access, n_hex, n_added, base_sha256, spans.

    Spans are code points of the source, end exclusive.  Confirmed keys and tokens
    are counted in ``n_added``.  Null texts have none.
    """
    return span_report(docs, find_secrets, COUNTED, KINDS)
