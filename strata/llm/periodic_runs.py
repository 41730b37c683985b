"""Finds passages in which the same words come round again and again.

A run with period p holds four neighbouring points of the grid p, 2p, 3p, ...,
and the words there are equal. Each such place is a candidate. How far a
candidate's period reaches in both directions is answered exactly by a grammar
that recompression builds over the words: runs of a symbol become one symbol,
then pairs of neighbours do, and so on. Equal passages are compressed alike, so
whole symbols are compared, and few of them on each level.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.textbytes import Block, blocks, mix, span_values, words

#: Repeats that make a run, and its least number of words.
REPEATS, LEAST_WORDS = 4, 6


class Grammar:
    """A run-length grammar of a sequence of whole numbers, whose first and last occur nowhere else.

    Level 0 is the sequence. `firsts[k]` says where on level k each symbol of
    level k + 1 starts, and `parents[k]` which one a symbol of level k is part of.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels, self.firsts, self.parents = [np.unique(symbols, return_inverse=True)[1]], [], []
        while len(self.levels[-1]) > self.levels[-1].max() + 1:
            self._compress(self._runs)
            self._compress(self._pairs)

    @staticmethod
    def _runs(symbols: np.ndarray) -> np.ndarray:
        return np.concatenate(([True], symbols[1:] != symbols[:-1]))

    def _pairs(self, symbols: np.ndarray) -> np.ndarray:
        # A symbol of the left half of the alphabet joins the next one if that is of the right half.
        left = (mix(symbols.astype(np.uint64) + np.uint64(len(self.levels) << 32)) & np.uint64(1)).astype(bool)
        return np.concatenate(([True], ~left[:-1] | left[1:]))

    def _compress(self, rule) -> None:
        symbols = self.levels[-1]
        starts = rule(symbols)
        first = np.append(np.flatnonzero(starts), len(symbols))
        # Runs are told apart by their length, pairs by their second symbol.
        length = np.diff(first)
        second = length if rule == self._runs else np.where(length > 1, symbols[first[1:] - 1] + 1, 0)
        names = np.unique(symbols[first[:-1]].astype(np.int64) << 32 | second, return_inverse=True)[1]
        self.firsts.append(first)
        self.parents.append(np.cumsum(starts) - 1)
        self.levels.append(names)

    def common(self, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """How many symbols are equal from the places `x` and `y` on, read forwards (step 1) or backwards (-1)."""
        x0, x, y = x, x.copy(), y.copy()

        def beyond(level: int, at: np.ndarray) -> np.ndarray:
            """The symbols of the parent from this one on, itself included."""
            first, parent = self.firsts[level], self.parents[level][at]
            return first[parent + 1] - at if step > 0 else at - first[parent] + 1

        def inside(level: int, at: np.ndarray) -> np.ndarray:
            """Whether the parent has symbols before this one, in reading direction."""
            first, parent = self.firsts[level], self.parents[level][at]
            return at != (first[parent] if step > 0 else first[parent + 1] - 1)

        def advance(level: int, of: np.ndarray) -> np.ndarray:
            """Pass the equal symbols at which the queries `of` stand; return the queries that passed one."""
            of = of[self.levels[level][x[of]] == self.levels[level][y[of]]]
            many = np.minimum(beyond(level, x[of]), beyond(level, y[of])) if level % 2 == 0 and level < len(self.firsts) else 1
            x[of] += step * many
            y[of] += step * many
            return of

        # Upwards, for as long as both places are where a symbol of the next level starts.
        rising, met = np.arange(len(x)), []
        for level in range(len(self.firsts)):
            stopped = []
            waiting = rising
            while len(waiting := waiting[inside(level, x[waiting]) | inside(level, y[waiting])]):
                passed = advance(level, waiting)
                stopped.append(np.setdiff1d(waiting, passed, assume_unique=True))
                waiting = passed
            met.append(np.concatenate([np.zeros(0, np.int64), *stopped]))
            rising = np.setdiff1d(rising, met[-1], assume_unique=True)
            x[rising], y[rising] = self.parents[level][x[rising]], self.parents[level][y[rising]]
        # Downwards, to the first difference.
        falling = rising
        for level in range(len(self.firsts), -1, -1):
            if level < len(self.firsts):
                first = self.firsts[level]
                for at in (x, y):
                    at[falling] = first[at[falling]] if step > 0 else first[at[falling] + 1] - 1
                falling = np.concatenate((falling, met[level]))
            passed = falling
            while len(passed):
                passed = advance(level, passed)
        return np.abs(x - x0)


def _grid_candidates(symbols: np.ndarray, text: np.ndarray, longest: int) -> np.ndarray:
    """Places on the grid of each period at which four grid points of one text in a row hold the same word.

    A row has the period and the first and last place of a streak of such places.
    """
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, longest // REPEATS + 1):
        grid = symbols[::period]
        equal = grid[1:] == grid[:-1]
        equal = np.flatnonzero(equal[:-2] & equal[1:-1] & equal[2:])
        if len(equal):
            equal = equal[text[equal * period] == text[(equal + REPEATS - 1) * period]]
        if len(equal):
            new = np.flatnonzero(np.diff(equal, prepend=-2) > 1)
            last = equal[np.append(new[1:], len(equal)) - 1]
            found.append(np.stack([np.full(len(new), period), equal[new] * period, last * period], axis=1))
    return np.concatenate(found)


def find_runs(symbols: np.ndarray, text: np.ndarray, longest: int) -> np.ndarray:
    """The runs in texts laid end to end with a symbol of its own before, between and after them.

    `text` numbers the text of each symbol, and no text is longer than `longest`.
    Returns rows of start, end and period by start.
    """
    period, at, last = _grid_candidates(symbols, text, longest).T
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # Texts without a candidate need no grammar.
    wanted = np.zeros(text[-1] + 1, bool)
    wanted[text[at]] = True
    kept = wanted[text]
    places = np.flatnonzero(kept)
    index = np.cumsum(kept)
    # The symbol after a text belongs to it; the one before the first text is new.
    grammar = Grammar(np.concatenate(([symbols.min() - 1], symbols[places])))
    runs = []
    while len(at):
        x = index[at]
        start = at - grammar.common(x - 1, x - 1 + period, -1)
        end = at + period + grammar.common(x, x + period, 1)
        runs.append(np.stack([start, end, period], axis=1))
        # Another run may begin on the same streak where this one ends.
        at = at + period * np.maximum(1, -((at + period - end) // period))
        more = at <= last
        period, at, last = period[more], at[more], last[more]
    start, end, period = np.concatenate(runs).T
    long_enough = end - start >= np.maximum(LEAST_WORDS, REPEATS * period)
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    # Multiples of a period reach just as far; the smallest is the run's.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return np.stack([start[new], end[new], period[new]], axis=1)


def _block_runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each document, its runs (rows of document, start, length, period) and which words repeat."""
    word = words(block)
    codes = span_values(block, word).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(word.counts + 1)
    symbols = np.empty(len(codes) + len(block), np.int64)
    between = np.zeros(len(symbols), bool)
    between[ends - 1] = True
    symbols[~between], symbols[between] = codes, len(codes) + np.arange(len(block))
    text = np.repeat(np.arange(len(block)), word.counts + 1)
    start, end, period = find_runs(symbols, text, int(word.counts.max(initial=0))).T
    repeated = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    doc = text[start]
    return word.counts, np.stack([doc, start - (ends - word.counts - 1)[doc], end - start, period], axis=1), np.cumsum(repeated)[:-1][~between] > 0


def _collapsed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Per text its runs, and its words without those that only repeat a run's first period."""
    for column in texts:
        bounds, runs, left = [0], [np.zeros((0, 3), np.int64)], []
        for block in blocks(column):
            counts, found, repeated = _block_runs(block)
            bounds += (bounds[-1] + np.cumsum(np.bincount(found[:, 0], minlength=len(block)))).tolist()
            runs.append(found[:, 1:])
            data, first, odd = block.data.tobytes(), np.cumsum(counts) - counts, set(found[:, 0].tolist())
            for i in range(len(block)):
                kept = data[block.bounds[i] : block.bounds[i + 1]].split()
                if i in odd:
                    kept = itertools.compress(kept, ~repeated[first[i] : first[i] + counts[i]])
                left.append(b" ".join(kept))
        fields = [pa.array(c) for c in np.concatenate(runs).T]
        spans = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, names=["start", "length", "period"]))
        yield pa.StructArray.from_arrays([spans, pa.array(left, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find every run of repeated words and write each text with one period of it.

    A run is a stretch of six words or more that repeats its first `period`
    words at least four times in all, the last time perhaps in part, and that no
    neighbouring word continues; `period` is the smallest possible. Words are
    what stands between ASCII white space.

    Returns the input with a struct column `repeats` (in place of one so named):
    `runs` (`start` and `length` in words, `period`) by start and period, and
    `collapsed`, the words outside the later periods of all runs, joined by one
    space. Null, empty and blank texts have no runs and an empty `collapsed`.
    Texts of any length are searched whole. Repeated rows give the same result,
    an empty table no rows.
    """
    found = F.arrow_udf(_collapsed, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return docs.withColumn("repeats", found(F.col(text)))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    runs = F.col("repeats.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("_longest", longest).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"), "_longest.length", (-F.col("_longest.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("repeats.collapsed", 256).alias("collapsed_sha256"),
    )
