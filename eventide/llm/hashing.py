"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

A word is a run of bytes between separators, by default ASCII white space, with
A-Z lower-cased. Its hash is a polynomial in a fixed odd multiplier, so prefix sums over the
UTF-8 bytes of many texts give all word hashes at once, without a Python loop
over words. Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a single text longer than this is hashed alone.
CHUNK_BYTES = 1 << 19
KEPT_POWERS = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values: nearby inputs get unrelated outputs."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    if fold_case:
        folded[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix64(folded + np.uint64(1))


def breaks_at(separators: bytes) -> np.ndarray:
    """Table that tells for each byte whether it separates words."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


_VALUES, _CASED_VALUES = _byte_values(True), _byte_values(False)
WHITE_SPACE = breaks_at(b" \t\n\v\f\r")
# Everything in ASCII but letters; bytes of other scripts and accents are letters.
NOT_LETTERS = breaks_at(bytes(b for b in range(128) if not chr(b).isalpha()))
# 1 for ASCII letters, 2 for digits and signs, 0 for spaces, apostrophes and all else.
_KINDS = np.array([1 if chr(b).isalpha() else 2 if 32 < b < 127 and b != 39 else 0 for b in range(128)] + [0] * 128, dtype=np.int8)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; tables of up to KEPT_POWERS are kept."""
    if n > KEPT_POWERS:
        return _power_table(base, n)
    if base not in _powers or len(_powers[base]) < n:
        _powers[base] = _power_table(base, max(n, CHUNK_BYTES))
    return _powers[base][:n]


def _power_table(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def text_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of up to ``size`` bytes, or one longer row.

    Yields (first row, end row, bytes, offsets of the rows in these bytes);
    a null text has no bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(
    data: np.ndarray,
    offsets: np.ndarray,
    breaks: np.ndarray = WHITE_SPACE,
    fold: np.ndarray | None = None,
    stem: int | None = None,
    fold_case: bool = True,
    part_signs: bool = False,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of some texts given as bytes and row offsets. ``breaks``
    says which bytes separate words; ``fold`` maps bytes to others beforehand;
    with ``stem``, only that many bytes of each word are hashed. Capital and small
    letters differ only without ``fold_case``. With ``part_signs``, words also end
    between an ASCII letter and a digit or sign, apostrophes excepted.

    Returns the hashes in text order, the offsets of each row in them, and
    where each word starts and ends in the bytes.
    """
    if fold is not None:
        data = fold[data]
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < n)]  # a word never spans two rows
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    if part_signs:
        kind = _KINDS[data]
        between = kind[1:] * kind[:-1] == 2
        opens[1:] |= between
        closes[:-1] |= between
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_VALUES if fold_case else _CASED_VALUES)[data] * _powers_of(_MULTIPLIER, n), out=sums[1:])
    until = ends if stem is None else np.minimum(ends, starts + stem)
    hashes = mix64((sums[until] - sums[starts]) * _powers_of(_INVERSE, n)[starts])
    return hashes, np.searchsorted(starts, offsets), starts, ends


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those of the same words within a text."""
    out = np.zeros(len(words), dtype=np.uint64)
    for i, word in enumerate(words):
        data = np.frombuffer(word.encode(), dtype=np.uint8)
        out[i] = mix64(np.sum(_VALUES[data] * _power_table(_MULTIPLIER, len(data)), keepdims=True))[0]
    return out


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a row; a row with fewer words, but
    at least one, has one shingle of all of them. Returns hashes and row offsets.
    """
    counts = np.diff(rows)
    short = (counts > 0) & (counts < size)
    per_row = np.where(short, 1, np.maximum(counts - size + 1, 0))
    out_rows = np.concatenate(([0], np.cumsum(per_row)))
    factors = _power_table(_INVERSE, size + 1)[1:]
    full = max(len(words) - size + 1, 0)
    runs = np.zeros(full, dtype=np.uint64)
    for i in range(size):
        runs += words[i : i + full] * factors[i]
    out = np.empty(out_rows[-1], dtype=np.uint64)
    owner = np.repeat(np.arange(len(counts)), per_row)
    at = np.arange(len(out)) - out_rows[:-1][owner] + rows[:-1][owner]
    long = ~short[owner]
    out[long] = runs[at[long]]
    for r in np.flatnonzero(short):
        part = words[rows[r] : rows[r + 1]]
        out[out_rows[r]] = np.sum(part * factors[: len(part)]) + np.uint64(len(part))
    return mix64(out), out_rows
