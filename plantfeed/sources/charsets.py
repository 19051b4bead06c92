"""Strict decoding of response bodies, without inserting replacement characters."""

from __future__ import annotations

import codecs
import re
from typing import NamedTuple

_XML_ENCODING_PATTERN = re.compile(
    rb"""<\?xml\s[^>]*?\bencoding\s*=\s*["']([\w.:-]+)["']"""
)
# Feeds that declare EUC-KR actually send its superset, Windows code page 949.
_CHARSET_ALIASES = {"utf-8": "UTF-8", "euc_kr": "cp949"}


class DecodedResponse(NamedTuple):
    """A response's charset, how it was detected, and the decoded body (None if decoding failed)."""

    charset: str
    charset_source: str
    body: str | None


def decode_response(content: bytes, http_charset: str | None) -> DecodedResponse:
    """Decode using the HTTP header charset, else the XML declaration, else try UTF-8 then cp949."""
    if http_charset:
        return _decode(content, http_charset, "header")
    if encoding_match := _XML_ENCODING_PATTERN.match(content):
        return _decode(content, encoding_match[1].decode(), "declaration")
    utf8_result = _decode(content, "utf-8", "guess")
    return (
        _decode(content, "cp949", "guess") if utf8_result.body is None else utf8_result
    )


def _decode(content: bytes, charset: str, charset_source: str) -> DecodedResponse:
    try:
        charset = codecs.lookup(charset).name
        charset = _CHARSET_ALIASES.get(charset, charset)
        return DecodedResponse(charset, charset_source, content.decode(charset))
    except (LookupError, ValueError):
        return DecodedResponse(charset, charset_source, None)
