"""Finding personal data, also when it is disguised.

Identifiers are searched in the text as it stands, and again in a normalised form
where look-alike letters, foreign digits, spelled-out digits and words for "@" and
"." are replaced.  Each replacement remembers the characters that it came from, so
whatever is found in the normalised text is reported at its place in the source.
"""

from __future__ import annotations

import bisect
import functools
import re
import sys
import unicodedata

import ahocorasick
from pyspark.sql import DataFrame

from slotflow.llm.spans import Found, find_spans, in_characters, span_digest

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9]){15,}")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = bytes(set(range(256)) - set(b"0123456789"))


def luhn_holds(digits: bytes) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (sum(divmod(2 * (d - 48), 10)) for d in digits[-2::-2])
    return (sum(d - 48 for d in digits[::-2]) + sum(doubled)) % 10 == 0


def _emails(raw: bytes) -> Found:
    found, free, at = [], 0, raw.find(b"@")
    while at >= 0:
        start = at
        while start > free and raw[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(raw, at + 1) if start < at else None
        free = match.end() if match else at + 1
        if match:
            found.append(("email", start, free, True))
        at = raw.find(b"@", free)
    return found


def search(raw: bytes) -> Found:
    """Identifiers of a text as it stands, in bytes: by kind, then by start."""
    found = _emails(raw)
    found += [("ip", m.start(), m.end(), True) for m in _IP.finditer(raw)
              if all(len(part.lstrip(b"0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(b"."))]
    for match in _CARD.finditer(raw):
        digits = match[0].translate(None, _NOT_DIGITS)
        if len(digits) <= 19 and luhn_holds(digits):
            found.append(("card", match.start(), match.end(), True))
    if b"+" in raw:
        found += [("phone", m.start(), m.end(), True) for m in _PHONE.finditer(raw)
                  if 8 <= len(m[0].translate(None, _NOT_DIGITS)) <= 15]
    return found


# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХУІЈЅаеорсухіјѕԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα",
                       "ABEKMHOPCTXYIJSaeopcyxijsdhABEZHIKMNOPTYXoa", strict=True))
# Characters without width, and the soft hyphen.
INVISIBLE = "­​‌‍⁠﻿"
# Digits as words, in English, Spanish, French and German.
SPELLED = [
    "zero oh cero zéro null", "one uno un eins", "two dos deux zwei", "three tres trois drei", "four cuatro quatre vier",
    "five cinco cinq fünf", "six seis sechs", "seven siete sept sieben", "eight ocho huit acht", "nine nueve neuf neun",
]


def _one_to_one() -> dict[int, str]:
    """Replacements that keep the length: look-alikes, digits of any script, full-width forms, dashes, spaces."""
    table = {ord(a): b for a, b in LOOK_ALIKES.items()}
    table |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    for c in range(0x80, sys.maxunicode + 1):
        char = chr(c)
        kind = unicodedata.category(char)
        if kind == "Nd":
            table[c] = str(unicodedata.digit(char))
        elif kind in ("Pd", "Zs"):
            table[c] = "-" if kind == "Pd" else " "
    return table


_TABLE = _one_to_one()
_WORDS = {word: str(digit) for digit, words in enumerate(SPELLED) for word in words.split()}
_SIGNS = {"dot": ".", "punto": ".", "point": ".", "punkt": ".", "plus": "+"}
_TOKEN = "|".join(sorted([*_WORDS, *_SIGNS], key=len, reverse=True))
# Blanks before a bracket are taken from their first one only, so long runs are read once.
_OPEN, _CLOSE = r"(?:(?<!\s)\s++)?[\[({<]\s*", r"\s*[\])}>]\s*"
_DISGUISES = re.compile(
    rf"(?P<hidden>[{INVISIBLE}]+)"
    rf"|(?P<at>{_OPEN}(?:at|@|arroba){_CLOSE})|(?P<dot>{_OPEN}(?:dot|punto|point|punkt|\.){_CLOSE})"
    r"|(?<=[a-z0-9])(?P<plain>\s+at\s+)(?=[a-z0-9-]+(?:\s+dot\s+|\.)[a-z0-9-]+)"
    r"|(?<=[a-z0-9])(?P<after>\s+dot\s+)(?=[a-z])"
    rf"|(?P<spelled>(?<!\w)(?:{_TOKEN})(?:[\s,-]{{1,3}}(?:{_TOKEN}|[0-9](?![0-9]))){{6,}}(?!\w))", re.I)


def _foreign() -> re.Pattern[bytes]:
    """The first two bytes of all characters that are replaced, are spaces, or equal a Latin letter without case."""
    latin = re.compile("[a-z]", re.I)
    seconds: dict[int, set[int]] = {}
    for c in range(0x80, sys.maxunicode + 1):
        char = chr(c)
        if c in _TABLE or char in INVISIBLE or char.isspace() or latin.match(char):
            first, second = char.encode()[:2]
            seconds.setdefault(first, set()).add(second)
    return re.compile(b"|".join(b"\\x%02x[%s]" % (first, b"".join(b"\\x%02x" % x for x in sorted(follow)))
                                for first, follow in sorted(seconds.items())))


_FOREIGN = _foreign()
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f", b" " * 9)
_MARKS = bytes.maketrans(b",-[{<", b"  (((")
_PLAIN_AT = re.compile(rb" at +[a-z0-9-]+\.[a-z0-9-]")
_BRACKETED = re.compile(rb"\( *(?:at|@|arroba|dot|punto|point|punkt|\.) *[\])}>]")
# The words as lower-case bytes; lowering bytes leaves accented capitals as they are.
_RAW_WORDS = sorted({form.encode().lower() for word in [*_WORDS, *_SIGNS] for form in (word, word.upper())}, key=len, reverse=True)
_RAW_TOKEN = b"|".join(_RAW_WORDS)
_SPELLED = re.compile(rb"(?:%b)(?: {1,3}(?:%b|[0-9](?![0-9]))){6}" % (_RAW_TOKEN, _RAW_TOKEN))


@functools.cache
def _signs_of_disguise() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in _RAW_WORDS:
        found.add_word(word.decode("latin-1") + " ", ("spelled", len(word) + 1))
    for word in (" at ", " dot "):
        found.add_word(word, (word.strip(), len(word)))
    found.make_automaton()
    return found


def may_be_disguised(raw: bytes) -> bool:
    """A quick test that every text changed by :class:`Normalised` passes, and few others."""
    if not raw.isascii() and _FOREIGN.search(raw):
        return True
    spaced = raw.lower().translate(_SPACES)
    flat = spaced.translate(_MARKS)
    if _BRACKETED.search(flat):
        return True
    for end, (kind, size) in _signs_of_disguise().iter(flat.decode("latin-1")):
        start = end + 1 - size
        if kind == "dot" or (kind == "at" and _PLAIN_AT.match(spaced, start)) or (kind == "spelled" and _SPELLED.match(flat, start)):
            return True
    return False


class Normalised:
    """A text after replacement, with the way back to the source characters."""

    def __init__(self, source: str):
        parts, at, length = [], 0, 0
        self._steps: list[tuple[int, int]] = [(0, 0)]  # place in the result and in the source, where a part begins
        flat = source.translate(_TABLE)

        def put(text: str, start: int, end: int) -> None:
            nonlocal length
            if text:
                self._steps.append((length, start))
                parts.append(text)
                length += len(text)
            self._steps.append((length, end))

        for match in _DISGUISES.finditer(flat):
            put(flat[at:match.start()], at, match.start())
            if match.lastgroup == "spelled":
                for token in re.finditer(r"\w+", match[0]):
                    word = token[0].lower()
                    put(_WORDS.get(word) or _SIGNS.get(word) or word,
                        match.start() + token.start(), match.start() + token.end())
            else:
                put({"hidden": "", "at": "@", "plain": "@"}.get(match.lastgroup, "."), match.start(), match.end())
            at = match.end()
        put(flat[at:], at, len(flat))
        self.text = "".join(parts)
        self.changed = self.text != source

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Source characters behind ``[start, end)`` of the normalised text."""
        k = bisect.bisect_right(self._steps, (start, sys.maxsize)) - 1
        first = self._steps[k][1] + start - self._steps[k][0]
        k = bisect.bisect_left(self._steps, (end, -1))
        if k < len(self._steps) and self._steps[k][0] == end:
            return first, self._steps[k][1]
        return first, self._steps[k - 1][1] + end - self._steps[k - 1][0]


def search_all(raw: bytes) -> Found:
    """Identifiers in characters: those of the text as it stands, then disguised ones outside them."""
    found = in_characters(raw, search(raw))
    if may_be_disguised(raw):
        normal = Normalised(raw.decode("utf-8", "replace"))
        if normal.changed:
            hidden = normal.text.encode("utf-8", "surrogatepass")
            for kind, start, end, _ in in_characters(hidden, search(hidden)):
                start, end = normal.source_span(start, end)
                if not any(k == kind and a <= start and end <= b for k, a, b, _ in found):
                    found.append((kind, start, end, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of mail addresses, IP addresses, card and phone numbers (null text: none).

    ``base`` is true for identifiers written plainly and false for disguised ones.
    """
    return find_spans(documents, search_all)


def personal_spans(documents: DataFrame) -> DataFrame:
    """Counts of plain identifiers by kind, a digest of their spans, and all spans, per document."""
    return span_digest(find_personal_data(documents), KINDS)
