"""Finding secrets: keywords first, anchored patterns at the hits, then checksums.

One Aho-Corasick pass finds every keyword of every kind.  A kind's pattern is only
tried at the places where its keyword starts, so the cost of a text without
keywords is that one pass.  Kinds that carry a checksum are reported only when the
checksum is right.
"""

from __future__ import annotations

import base64
import binascii
import functools
import json
import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.llm.spans import Found, find_spans, in_characters, span_digest

BASE_KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
WEB_TOKEN_RUN = re.compile(rb"[A-Za-z0-9_-]+")
WEB_TOKEN = re.compile(rb"(eyJ[A-Za-z0-9_-]++)\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
PRIVATE_KEY = re.compile(rb"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END (?:[A-Z0-9]+ )*PRIVATE KEY-----)?")

# Keywords in lower case, with the kind whose pattern starts there.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "token", "gho_": "token", "ghu_": "token", "ghs_": "token",
    "ghr_": "token", "npm_": "token", "eyj": "jwt", "-----begin ": "private_key",
}
_DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_RUN = b"0" * 24
_HEX = bytes(0x30 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def checksum_holds(body: bytes, check: bytes) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` as six digits of base 62."""
    value = zlib.crc32(body)
    digits = bytearray()
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(_DIGITS[digit])
    return bytes(reversed(digits)) == check


def _header_parses(header: bytes) -> bool:
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(header + b"=" * (-len(header) % 4)))
    except (ValueError, TypeError, RecursionError, binascii.Error):
        return False


# For each kind: the pattern, and what a match must hold besides.
_TESTS = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 6),
    "access": (ACCESS, lambda m: len(m[0]) >= 20),
    "token": (CHECKED, lambda m: checksum_holds(m[1], m[2])),
    "jwt": (WEB_TOKEN, lambda m: _header_parses(m[1])),
    "private_key": (PRIVATE_KEY, lambda m: True),
}


def search(raw: bytes) -> Found:
    """All secrets of a text, in bytes: ordered by start, then by kind."""
    found: Found = []
    free = dict.fromkeys(_TESTS, 0)
    hits = sorted((end - size + 1, kind) for end, (size, kind) in _keywords().iter(raw.lower().decode("latin-1")))
    for start, kind in hits:
        if start < free[kind]:
            continue
        pattern, holds = _TESTS[kind]
        if match := pattern.match(raw, start):
            free[kind] = match.end()  # a match that fails its test still takes its characters
            if holds(match):
                found.append((kind, start, match.end(), kind in BASE_KINDS))
        elif kind == "jwt":
            free[kind] = WEB_TOKEN_RUN.match(raw, start).end()  # no later start in this run does better
    flat = raw.translate(_HEX)
    start = flat.find(_HEX_RUN)
    while start >= 0:
        end = flat.find(b" ", start)
        end = len(flat) if end < 0 else end
        found.append(("hex", start, end, True))
        start = flat.find(_HEX_RUN, end)
    order = [*BASE_KINDS, "token", "jwt", "private_key"]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of all secrets in every text (null: none).

    Base kinds: ``assign``, a value of six or more characters given to a name such as
    password or token; ``access``, an access key of twenty or more characters;
    ``hex``, a run of 24 or more lower-case hex digits.  Further kinds: ``token``
    with a right checksum, ``jwt`` with a readable header, ``private_key``.
    """
    return find_spans(documents, lambda raw: in_characters(raw, search(raw)))


def secret_spans(documents: DataFrame) -> DataFrame:
    """Counts of base kinds, a digest of the base spans and all spans, per document."""
    return span_digest(find_secrets(documents), BASE_KINDS)


def mask(text: str, spans: list) -> str:
    """Replace every span by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with each secret replaced by its kind in brackets.

    All columns are kept; ``n_chars`` follows the new text when the table has it.
    Texts without a secret, and nulls, stay as they are.
    """
    names, at = documents.columns, documents.columns.index("text")

    def run(batches):
        for batch in batches:
            texts = batch.column(at).to_pylist()
            changed = False
            for k, text in enumerate(texts):
                if text and (spans := search(raw := text.encode("utf-8", "surrogatepass"))):
                    texts[k], changed = mask(text, in_characters(raw, spans)), True
            if changed:
                batch = batch.set_column(at, names[at], pa.array(texts, batch.schema.field(at).type))
            yield batch

    out = documents.mapInArrow(run, documents.schema)
    if "n_chars" in names:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return out
