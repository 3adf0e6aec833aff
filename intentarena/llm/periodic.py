"""Finding stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period: words that many places apart are
identical, and no neighbouring word carries the period on. Texts are read word
by word. Every earlier occurrence of the words just read keeps a diagonal
alive, named by its lag; where a diagonal ends after enough equal words, its
run is known. Only few places of usual text have earlier occurrences at all.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from intentarena.llm.tables import WORD

LEAST_WORDS = 12
# Pairs of equal places, for each word of a text, up to which diagonals are followed one by one.
DENSE = 64
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


def _repeated_places(ids: list[int], width: int) -> tuple[np.ndarray, int]:
    """Ends of stretches of ``width`` words that may occur twice, and the number of pairs of them."""
    if len(ids) <= width:
        return np.empty(0, np.int64), 0
    words = np.asarray(ids, np.uint64)
    n = len(ids) - width + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(width):
        mixed = (mixed ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    equal = np.flatnonzero(np.diff(mixed[order]) == 0)
    if not len(equal):
        return equal, 0
    counts = np.diff(np.flatnonzero(np.diff(mixed[order], prepend=~mixed[order[:1]], append=~mixed[order[-1:]]) != 0))
    return np.unique(np.concatenate([order[equal], order[equal + 1]])) + width - 1, int((counts * (counts - 1) // 2).sum())


def _by_diagonals(ids: list[int], places: list[int], width: int, least: int) -> list[tuple[int, int, int]]:
    """Runs found by following every lag at which the last ``width`` words occurred before."""
    seen: dict[tuple[int, ...], list[int]] = defaultdict(list)
    active: dict[int, int] = {}  # lag -> where its equal words begin
    runs = []

    def end(lags: list[int], at: int) -> None:
        shortest: dict[int, int] = {}
        for lag in lags:
            begin = active.pop(lag)
            if at - begin >= lag and at - begin + lag >= least:
                shortest[begin - lag] = min(lag, shortest.get(begin - lag, lag))
        runs.extend((start, at - start, lag) for start, lag in shortest.items())

    last = -1
    for at in places:
        if at != last + 1 and active:
            end(list(active), last + 1)
        before = seen[tuple(ids[at - width + 1 : at + 1])]
        lags = {at - j for j in before}
        if active and (over := active.keys() - lags):
            end(list(over), at)
        for lag in lags:
            active.setdefault(lag, at - width + 1)
        before.append(at)
        last = at
    end(list(active), last + 1)
    return runs


def _by_lyndon_roots(ids: list[int], least: int) -> list[tuple[int, int, int]]:
    """The same runs in time that hardly grows faster than the text, however often its words repeat.

    Each run holds, at some place, the longest Lyndon word that begins there,
    in the order of words or in the opposite order; its length is the period.
    """
    n = len(ids)
    sums, powers = [0], [1]
    for x in ids:
        sums.append((sums[-1] * _BASE + x + 1) % _MODULUS)
        powers.append(powers[-1] * _BASE % _MODULUS)

    def equal(i: int, j: int, size: int) -> bool:
        return (sums[i + size] - sums[i] * powers[size] - sums[j + size] + sums[j] * powers[size]) % _MODULUS == 0

    def common(i: int, j: int, most: int, side: int) -> int:
        """Equal words from places i and j on (side 1), or up to them and backwards (side -1)."""
        size, step = 0, 1
        while size < most:
            step = min(step, most - size)
            a, b = (i + size, j + size) if side > 0 else (i - size - step + 1, j - size - step + 1)
            if equal(a, b, step):
                size, step = size + step, step * 2
            elif step == 1:
                break
            else:
                most, step = size + step - 1, 1 if step <= 2 else step // 4 or 1
        return size

    runs = {}
    for sign in (1, -1):
        smaller = [n] * (n + 1)  # the next place whose suffix sorts before that of this one
        for i in range(n - 1, -1, -1):
            j = i + 1
            while j < n:
                size = common(i, j, n - j, 1)
                if j + size == n or sign * ids[j + size] < sign * ids[i + size]:
                    break
                j = smaller[j]
            smaller[i] = j
            lag = j - i
            after = common(i, j, n - j, 1)
            before = common(i - 1, j - 1, i, -1)
            if before + after >= lag and before + after + lag >= least:
                runs[i - before, before + after + lag] = lag
    return [(start, length, lag) for (start, length), lag in runs.items()]


def periodic_runs(words: list[str], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words and two periods, by start and period."""
    numbers: dict[str, int] = {}
    ids = [numbers.setdefault(w, len(numbers)) for w in words]
    # Such a run repeats at least half of its shortest length, word for word.
    width = max(1, least // 2)
    places, pairs = _repeated_places(ids, width)
    if pairs > DENSE * len(ids):
        runs = _by_lyndon_roots(ids, least)
    else:
        runs = _by_diagonals(ids, places.tolist(), width, least)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repetition(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """``words`` with only the first period of every run."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, dropped in zip(words, np.cumsum(change)) if not dropped]


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Periodic runs of every text, and the text without their repetitions.

    Words stand between ASCII white space. Returns the key, ``n_words``,
    ``runs`` (start, length and period in words, by start and period) and
    ``collapsed``: the words outside repetitions, joined by single spaces. A
    null or empty text has no words and no runs. Rows are judged one by one,
    so repeated keys and rows stay as they are; other columns are left out.
    """
    word = re.compile(WORD)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                out = []
                for value in part.column(1):
                    words = word.findall(value.as_py() or "")
                    runs = periodic_runs(words, least)
                    out.append((len(words), [dict(zip(("start", "length", "period"), r)) for r in runs], " ".join(without_repetition(words, runs))))
                columns = [pa.array([r[c] for r in out], t) for c, t in enumerate((pa.int64(), pa.list_(run), pa.string()))]
                yield pa.record_batch([part.column(0), *columns], names=["key", "n_words", "runs", "collapsed"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(key, text).mapInArrow(collapse, f"key {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("key", key)
