"""Document fingerprints from prefix polynomial hashes.

A text's prefix hashes, modulo two primes, give the hash of any span in constant time: two
spans are equal if their hashes are, and a binary search finds how far two texts agree.

A fingerprint keeps a few of these prefix hashes, at anchors that the text itself chooses:
places where the hash of the characters before them ends in zero bits.  Equal passages have
equal anchors wherever they stand, and any span between two anchors can still be compared.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from slotflow.llm.batches import mix, slices

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (911_382_323, 972_663_749)
BLOCK = 1 << 16
WINDOW = 8       # characters before an anchor that decide about it
MOST = 32        # anchors in a fingerprint, besides the end of the text

_ANCHOR = np.dtype([("at", "<u4"), ("level", "u1"), ("first", "<u4"), ("second", "<u4")])


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out[:count]


# Any power of a base is one of the first 65,536 times one of the 65,536 multiples of that exponent.
_FINE = [_powers(b, p, BLOCK + 1) for b, p in zip(BASES, PRIMES)]
_COARSE = [_powers(pow(b, BLOCK, p), p, BLOCK) for b, p in zip(BASES, PRIMES)]
_INVERSE = [_powers(pow(b, -1, p), p, BLOCK + 1) for b, p in zip(BASES, PRIMES)]


class PrefixHashes:
    """Prefix hashes of texts laid end to end, in code points."""

    def __init__(self, texts: Sequence[str]):
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        self.prefix = [self._prefixes(codes, k) for k in (0, 1)]

    @staticmethod
    def _prefixes(codes: np.ndarray, k: int) -> np.ndarray:
        """``h[i + 1] = h[i] * base + codes[i]``; in a block, as a sum of terms divided by powers of the base."""
        prime, out, last = np.uint64(PRIMES[k]), np.zeros(len(codes) + 1, np.uint32), np.uint64(0)
        for at in range(0, len(codes), BLOCK):
            block = codes[at:at + BLOCK].astype(np.uint64)
            n = len(block) + 1
            block = (np.cumsum(block * _INVERSE[k][1:n] % prime) + last) % prime * _FINE[k][1:n] % prime
            out[at + 1:at + n], last = block, block[-1]
        return out

    def spans(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both hashes of the spans ``[start, end)``."""
        length, out = end - start, []
        for k, (h, prime) in enumerate(zip(self.prefix, map(np.uint64, PRIMES))):
            power = _FINE[k][length % BLOCK] * _COARSE[k][length // BLOCK] % prime
            out.append((h[end] + prime - h[start] * power % prime) % prime)
        return out[0], out[1]

    def agree(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many characters from ``a`` and from ``b`` agree, up to ``most``: a binary search for all pairs at once."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            one, other = self.spans(a, a + middle), self.spans(b, b + middle)
            equal = (one[0] == other[0]) & (one[1] == other[1])
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def levels(self) -> np.ndarray:
        """For every place, the zero bits at the end of the hash of the characters before it; 255 where a text is too short."""
        total, out = int(self.starts[-1]), np.full(int(self.starts[-1]), 255, np.uint8)
        for at in range(WINDOW, total, BLOCK):
            end = np.arange(at, min(at + BLOCK, total))
            one, other = self.spans(end - WINDOW, end)
            value = mix(one << np.uint64(31) | other)
            lowest = np.maximum(value & (~value + np.uint64(1)), np.uint64(1))
            out[end] = np.log2(lowest.astype(np.float64))
        near = self.starts[:-1, None] + np.arange(WINDOW)
        out[near[near < np.minimum(self.starts[1:, None], total)]] = 255
        return out


def fingerprints(texts: Sequence[str]) -> list[str]:
    """The fingerprint of each text: its anchors with their prefix hashes; the end of the text is the last one."""
    if not texts:
        return []
    hashes = PrefixHashes(texts)
    starts, levels = hashes.starts, hashes.levels()
    place, owner, level = [], [], []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        own = levels[a:b]
        # The lowest level at which the text has few enough anchors.
        counts = np.bincount(own, minlength=256)[:64]
        least = int((np.cumsum(counts[::-1]) > MOST).sum())
        chosen = np.flatnonzero((own >= least) & (own < 255))
        place += [chosen + a, [b]]
        level += [own[chosen], [least]]
        owner.append(len(chosen) + 1)
    place, cuts = np.concatenate(place).astype(np.int64), np.cumsum([0, *owner])
    first = np.repeat(starts[:-1], owner)
    anchors = np.zeros(len(place), _ANCHOR)
    anchors["at"], anchors["level"] = place - first, np.concatenate(level)
    anchors["first"], anchors["second"] = hashes.spans(first, place)
    raw, size = anchors.tobytes(), _ANCHOR.itemsize
    return [base64.b64encode(raw[a * size:b * size]).decode() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


@dataclass
class Anchors:
    """A decoded fingerprint: places and prefix hashes, the start of the text included."""

    at: list[int]
    first: list[int]
    second: list[int]

    @staticmethod
    def read(raw: np.ndarray, level: int) -> Anchors:
        """The anchors of ``level`` or above; the end of the text always stays."""
        kept = raw["level"] >= level
        kept[-1] = True
        raw = raw[kept]
        return Anchors([0, *raw["at"].tolist()], [0, *raw["first"].tolist()], [0, *raw["second"].tolist()])

    def span(self, i: int, j: int) -> tuple[int, int, int]:
        """Length and hashes of the text between two anchors."""
        n = self.at[j] - self.at[i]
        return (n, (self.first[j] - self.first[i] * pow(BASES[0], n, PRIMES[0])) % PRIMES[0],
                (self.second[j] - self.second[i] * pow(BASES[1], n, PRIMES[1])) % PRIMES[1])


def likeness_of(one: str, other: str) -> float:
    """The share of two texts that lies in common passages, from 0 to 1, by their fingerprints.

    Each stretch between anchors that both texts have is extended over as many anchors as the texts agree
    on, found by binary search.  Two empty texts are alike; an empty text is like no other.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), _ANCHOR) for x in (one, other))
    level = int(max(a["level"][-1], b["level"][-1]))
    a, b = Anchors.read(a, level), Anchors.read(b, level)
    total = a.at[-1] + b.at[-1]
    there: dict[tuple[int, int, int], list[int]] = {}
    for j in reversed(range(len(b.at) - 1)):
        there.setdefault(b.span(j, j + 1), []).append(j)
    shared, i, after = 0, 0, -1
    free = [True] * len(b.at)
    while i < len(a.at) - 1:
        found = [j for j in there.get(a.span(i, i + 1), ()) if free[j]]
        if not found:
            i += 1
            continue
        j = after if after in found else found[-1]
        low, high = 1, min(len(a.at) - i, len(b.at) - j) - 1
        while low < high:
            middle = (low + high + 1) // 2
            if all(free[j:j + middle]) and a.span(i, i + middle) == b.span(j, j + middle):
                low = middle
            else:
                high = middle - 1
        shared += a.at[i + low] - a.at[i]
        free[j:j + low] = [False] * low
        i, after = i + low, j + low
    return 2 * shared / total if total else 1.0


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """:func:`likeness_of` for two columns of fingerprints; null if either is null."""
    return pd.Series([None if a is None or b is None else likeness_of(a, b) for a, b in zip(one, other)], dtype="float64")


def with_fingerprints(documents: DataFrame, columns: dict[str, str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep``, and the fingerprint of each text column in ``columns`` under the name given there.

    Whole texts are read, however long.  A null text has the fingerprint of an empty one, and equal texts
    have equal fingerprints.  One row is returned for each input row; other columns are left out.
    """
    schema = documents.select(*keep).schema
    kept = list(keep)
    for name in columns.values():
        schema = schema.add(name, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array([f for piece in slices([batch], c) for f in fingerprints(piece.column(c).fill_null("").to_pylist())],
                              pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], names=schema.names)

    return documents.select(*keep, *[c for c in columns if c not in keep]).mapInArrow(run, schema)


@F.pandas_udf(LongType())
def agreeing_start(one: pd.Series, other: pd.Series) -> pd.Series:
    """How many characters two columns of texts have in common from their start; null texts are empty."""
    out = []
    for k in range(0, len(one), 200):
        a, b = (column.iloc[k:k + 200].fillna("").tolist() for column in (one, other))
        hashes = PrefixHashes(a + b)
        lengths, n = np.diff(hashes.starts), len(a)
        out.append(hashes.agree(hashes.starts[:n], hashes.starts[n:-1], np.minimum(lengths[:n], lengths[n:])))
    return pd.Series(np.concatenate(out) if out else [], dtype="int64")
