"""Vectorised scans of text batches: words, pieces and their hashes.

All functions work on one flat array of characters for a whole batch, so no
Python code runs per word."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, grown by doubling."""
    table = _powers[name]
    while len(table) < size:
        table = np.concatenate([table, table * (table[-1:] * base)])
    _powers[name] = table
    return table


def mix64(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values: equal stay equal, others look independent."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``chars[start:end]`` for every span; equal spans get
    equal hashes wherever they stand."""
    up, down = _power_table("up", _BASE, len(chars) + 1), _power_table("down", _INVERSE, len(chars) + 1)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up[:len(chars)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets of each text.
    Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text, one row at least, so that
    the arrays of a scan stay small however large a batch is."""
    _, offsets = utf8(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, stop
        at = stop


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true values within each text: starts, ends, and the offsets of
    each text's runs."""
    now, before, edge = (np.zeros(len(inside) + 1, bool) for _ in range(3))
    now[:-1] = inside
    before[1:] = inside
    edge[offsets] = True
    starts = np.flatnonzero(now & (~before | edge))
    return starts, np.flatnonzero(before & (~now | edge)), np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts (runs of characters other than ASCII white space):
    byte starts, byte ends, and the offsets of each text's words."""
    return runs((data != 32) & ((data < 9) | (data > 13)), offsets)


LETTER, NUMBER, SPACE, UNSETTLED = 1, 2, 3, 4


@cache
def char_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other (0).
    Characters that only newer Unicode versions define are ``UNSETTLED``:
    libraries built on other versions may class them differently."""
    import unicodedata

    import regex

    points = np.r_[0:0xD800, 0xE000:0x110000].astype(np.uint32)
    every = points.tobytes().decode("utf-32-le")
    out = np.zeros(0x110000, np.uint8)
    for number, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            out[points[m.start():m.end()]] = number
    known = np.fromiter((unicodedata.category(c) != "Cn" for c in every), bool, len(every))
    out[points[~known & (out[points] > 0)]] = UNSETTLED
    return out


def piece_starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mark where pieces of byte-level BPE begin in the code points ``chars``;
    ``first`` marks the first character of each text.

    Pieces are runs of letters, of numbers, or of other signs, each with one
    blank before it; English contractions ('s 't 're 've 'm 'll 'd); and white
    space, whose last character before a run stands alone unless it is the
    blank that the run takes."""
    n = len(chars)
    kind = char_classes()[chars]
    starts = first.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:]) + 1
    starts[after - 1] = True
    starts[after[chars[after - 1] == 32]] = False

    def at(where: np.ndarray, ahead: int) -> np.ndarray:
        """Characters ``ahead`` of ``where`` in the same text, else 0."""
        spot = np.minimum(where + ahead, n - 1)
        inside = where + ahead < n
        for i in range(1, ahead + 1):
            inside &= ~first[np.minimum(where + i, n - 1)]
        return np.where(inside, chars[spot], 0)

    quotes = np.flatnonzero((chars == ord("'")) & starts)
    one, two = at(quotes, 1), at(quotes, 2)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    for hit, length in ((quotes[short], 2), (quotes[long], 3)):
        starts[hit + 1] = False
        stop = hit + length
        starts[stop[stop < n]] = True
    return starts
