"""Periodic runs: stretches of words that repeat with one period, four times or more.

Repeats are found by block convolution.  For every power of two b, a text is cut into blocks of b
words, and each block is compared with all places b to 2b - 1 words later at once: the sums of squared
differences between word numbers come from one integer number-theoretic transform per block.  A run
whose period lies between b and 2b - 1 holds two neighbouring blocks that recur at that distance, so
the distances of neighbouring blocks without a difference seed the search, and comparing the words
themselves around each seed gives the exact ends.

The sums are exact modulo a prime, so no recurrence is missed, and one that only seems to be there fails
the comparison of words.  Texts are worked on in runs of bounded length; a longer text is a run of its own.

Defined results for odd input: texts that are NULL or have no words have no runs and collapse to an
empty text.  Input columns named ``runs`` or ``collapsed`` are replaced.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

REPEATS = 4                # a run spans its period at least so many times
SHORTEST = 6               # and holds at least so many words
PRIME = np.uint64(998_244_353)     # 119 * 2**23 + 1: transforms of up to 2**23 places
ROOT = 3                   # generates all residues of the prime
PLACES = 1 << 16           # places transformed together, so that they stay in the processor's cache
CHUNK = 1 << 21            # bytes of text worked on at a time
RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime (dividing by a constant is quicker than numpy's remainder)."""
    x -= x // PRIME * PRIME
    return x


@lru_cache(maxsize=64)
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 .. half - 1 of the root of unity of order 2 * half."""
    step = pow(ROOT, (int(PRIME) - 1) // (2 * half), int(PRIME))
    step = pow(step, -1, int(PRIME)) if inverse else step
    out = np.ones(half, np.uint64)
    size = 1
    while size < half:                                  # doubling: powers size .. 2 size - 1 at once
        out[size:2 * size] = _reduced(out[:size] * np.uint64(pow(step, size, int(PRIME))))
        size *= 2
    return out[:, None]


def _transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Transform the columns of ``x`` in place.

    Forwards the result comes in bit-reversed order, which the inverse takes back; the inverse leaves out
    the division by the length.
    """
    n, columns = x.shape
    halves = [1 << k for k in range(n.bit_length() - 1)]
    for half in halves if inverse else reversed(halves):
        pairs = x.reshape(n // (2 * half), 2, half, columns)
        u, v = pairs[:, 0], pairs[:, 1]
        w = _twiddles(half, inverse)
        if inverse:
            v = _reduced(v * w)
        total, gap = u + v, u - v
        np.minimum(total, total - PRIME, out=pairs[:, 0])
        np.minimum(gap, gap + PRIME, out=gap)           # unsigned numbers wrap, so the smaller one is the residue
        pairs[:, 1] = gap if inverse else _reduced(gap * w)
    return x


@lru_cache(maxsize=32)
def _negated(n: int) -> np.ndarray:
    """Where the transform at -k stands for the place of k, both in bit-reversed order."""
    order = np.zeros(1, np.int64)
    while len(order) < n:
        order = np.concatenate([2 * order, 2 * order + 1])
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    return place[-order % n]


def recurring_blocks(values: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``b`` values and the distances b .. 2b - 1 at which they recur, ordered by distance, then block.

    ``values`` are residues; their number is a multiple of ``b`` and the last two blocks are only looked at
    as places of recurrence.
    """
    rows = values.reshape(-1, b)
    squares = np.concatenate([[0], np.cumsum(_reduced(values * values))]).astype(np.uint64)
    sums = squares[b:] - squares[:-b]                   # of the squares in the b values from every place on
    scale = np.uint64(pow(2 * b, -1, int(PRIME)) * 2 % int(PRIME))
    found = []
    width = max(1, PLACES // (2 * b))
    for first in range(0, len(rows) - 2, width):
        part = rows[first:first + width + 2]
        count = len(part) - 2
        x = np.zeros((2 * b, count + 2), np.uint64)
        x[:b] = part.T
        _transform(x)
        # two neighbouring blocks side by side: the second is shifted by b, which flips the sign at odd places
        ahead = x[:, 1:-1] + x[:, 2:]
        ahead[b:] = x[b:, 1:-1] + (PRIME - x[b:, 2:])
        products = _transform(_reduced(_reduced(ahead) * x[_negated(2 * b), :count]), inverse=True)[:b]
        own = sums[first * b:(first + count) * b:b]
        later = sums[(first + 1) * b:(first + 1 + count) * b].reshape(count, b).T
        distance, block = np.nonzero(_reduced(own + later) == _reduced(products * scale))
        found.append((distance + b, block + first))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    distance, block = map(np.concatenate, zip(*found))
    order = np.lexsort((block, distance))
    return block[order], distance[order]


def _equal_stretches(words: np.ndarray, first: np.ndarray, last: np.ndarray, period: np.ndarray):
    """Start, length and period of the stretches in first .. last - 1 that equal the words a period later.

    Only stretches long enough for a run are returned.
    """
    sizes = last - first
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
    same = words[at] == words[np.minimum(at + period[owner], len(words) - 1)]
    new = np.append(True, (same[1:] != same[:-1]) | (owner[1:] != owner[:-1])) if len(same) else same
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(same)))
    p = period[owner[starts]]
    kept = same[starts] & (lengths >= np.maximum((REPEATS - 1) * p, SHORTEST - p))
    return at[starts[kept]], lengths[kept], p[kept]


def find_runs(words: np.ndarray, counts: np.ndarray, seed: int = 7) -> tuple[np.ndarray, ...]:
    """All runs in texts given as word numbers in a row: text, start in it, length and smallest period.

    Runs come ordered by text, start and period.
    """
    # every text is followed by a number of its own, so that nothing recurs across texts
    apart = np.arange(len(counts)) + (words.max() + 1 if len(words) else 0)
    joined = np.insert(words, np.cumsum(counts), apart)
    begins = np.cumsum(counts + 1) - counts - 1
    residues = np.random.default_rng(seed).integers(0, int(PRIME), int(joined.max()) + 1 if len(joined) else 0, np.uint64)
    fill = np.random.default_rng(seed + 1)
    runs = [np.zeros(0, np.int64)] * 3                  # start among all words, length, period
    b = 1
    while len(long := np.flatnonzero(counts >= max(REPEATS * b, SHORTEST))):
        sizes = counts[long] + 1
        at = np.arange(sizes.sum()) + np.repeat(begins[long] - np.cumsum(sizes) + sizes, sizes)
        values = np.append(residues[joined[at]], fill.integers(0, int(PRIME), 2 * b + -len(at) % b, np.uint64))
        block, period = recurring_blocks(values, b)
        # neighbouring blocks that recur at one distance belong together
        new = np.append(True, (np.diff(block) != 1) | (np.diff(period) != 0)) if len(block) else np.zeros(0, bool)
        head = np.flatnonzero(new)
        many, p = np.diff(np.append(head, len(block))), period[head]
        hit = many * b + 2 * (b - 1) >= np.maximum((REPEATS - 1) * p, SHORTEST - p)
        first, p, many = at[block[head[hit]] * b], p[hit], many[hit]
        # inside a known run of a smaller period, a recurrence only repeats that run
        order = np.argsort(runs[0])
        reach = np.maximum.accumulate(np.append(0, (runs[0] + runs[1])[order]))
        fresh = reach[np.searchsorted(runs[0][order], first, "right")] < first + many * b + p
        first, p, many = first[fresh], p[fresh], many[fresh]
        text = np.searchsorted(begins, first, "right") - 1
        start, length, p = _equal_stretches(joined, np.maximum(first - b, begins[text]),
                                            np.minimum(first + (many + 1) * b, (begins + counts)[text]), p)
        runs = [np.append(old, more) for old, more in zip(runs, (start, length + p, p))]
        b *= 2
    order = np.lexsort((runs[2], runs[0]))
    start, length, period = (r[order] for r in runs)
    text = np.searchsorted(begins, start, "right") - 1
    return text, start - begins[text], length, period


def _repeated(counts: np.ndarray, text, start, length, period) -> np.ndarray:
    """Which words a run holds after its first period."""
    ends = np.cumsum(counts)
    at = (ends - counts)[text] + start
    change = np.zeros(counts.sum() + 1, np.int64)
    np.add.at(change, at + period, 1)
    np.add.at(change, at + length, -1)
    return np.cumsum(change)[:-1] > 0


def _runs_of(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, list[bytes]]:
    """Columns of all runs, runs per text and the texts without their repeats."""
    split = [t.split() for t in texts]
    counts = np.array([len(s) for s in split], np.int64)
    words = pa.array([w for s in split for w in s], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    text, *columns = find_runs(words, counts)
    dropped = _repeated(counts, text, *columns)
    own = np.bincount(text, minlength=len(texts))
    first = np.cumsum(counts) - counts
    kept = [b" ".join([w for w, d in zip(s, dropped[a:a + len(s)]) if not d] if n else s) for s, a, n in zip(split, first, own)]
    return columns, own, kept


def _chunks(texts: list[bytes]):
    """Texts in runs of about ``CHUNK`` bytes."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= CHUNK or i == len(texts) - 1:
            yield texts[first:i + 1]
            first, total = i + 1, 0


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by ``runs`` and ``collapsed``.

    ``runs`` lists (start, length, period) of every run, counted in words from 0, by start and period.
    ``collapsed`` is the text with each run cut down to its first period, its words joined by one blank.
    """
    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed") and c != text]

    def find(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()]
            parts = [_runs_of(part) for part in _chunks(texts)]
            columns = [pa.array(np.concatenate([p[0][i] for p in parts] or [np.zeros(0, np.int64)])) for i in range(3)]
            own = np.concatenate([p[1] for p in parts] or [np.zeros(0, np.int64)])
            runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(own)), pa.int32()),
                                            pa.StructArray.from_arrays(columns, RUN.names))
            collapsed = pa.array([t for p in parts for t in p[2]], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], runs, collapsed], [*kept, "runs", "collapsed"])

    schema = docs.select(*kept).schema.add("runs", T.ArrayType(RUN)).add("collapsed", "string")
    return docs.select(*kept, text).mapInArrow(find, schema)
