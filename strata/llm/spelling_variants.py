"""Groups the spelling variants of a vocabulary: words that one inserted, deleted or replaced letter turns into another.

Such an edit adds one letter at most and takes one away at most, so the letter
counts of two such words differ by two at most in all. K-d trees over the
letter counts, one for each word length, find the words within reach by leaving
out every box that lies further away; then the order of the letters is compared.

The upper levels of the trees, grown on a sample of the words, deal them to
tasks. A task has the words of one box and those from outside that may be near
to one of them, so it finds all near words of the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.sampling import bounded_sample
from strata.llm.textbytes import blocks, letter_runs, span_values

#: Words in a task's box, about, and in a leaf of the tree that the task grows.
BOX_WORDS, LEAF_WORDS = 20_000, 128
#: Words that the upper levels of the trees are grown on, about.
SAMPLE = 100_000
#: Letters that a near word may have more, and may lack, by how much longer it is.
REACH = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}

#: A to Z have a count each; all other characters share six.
_COUNTS = 32

_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts, as `word` and `n`.

    Words are maximal runs of the letters A to Z, put in lower case, and of the
    characters from U+00C0 to U+00FF, which stay. Null texts have none.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block in blocks(batch.column(0)):
                runs = letter_runs(block)
                block.data = _TO_LOWER[block.data]
                values = span_values(block, runs).value_counts()
                parts.append(pa.table({"word": values.field("values"), "n": values.field("counts")}))
            if parts:
                total = pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")])
                yield from pa.table({"word": total["word"].cast(pa.binary()).cast(pa.string()), "n": total["n_sum"]}).to_batches()

    return docs.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each word length the rows of its words, and their characters as a matrix."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ():
        length = int(lengths[rows[0]])
        text = "".join(words.take(pa.array(rows)).to_pylist())
        yield length, rows, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(rows), length)


def letter_counts(chars: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word."""
    letter = np.where((chars >= 97) & (chars <= 122), chars - 97, 26 + chars % 6).astype(np.int64)
    at = letter + _COUNTS * np.arange(len(chars))[:, None]
    return np.bincount(at.ravel(), minlength=_COUNTS * len(chars)).reshape(len(chars), _COUNTS).astype(np.float32)


@dataclass
class Box:
    """A node of a K-d tree: the least and greatest counts in it, and its two halves, or else the points or the number of a leaf."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Box, Box] | None = None
    leaf: np.ndarray | int | None = None

    def reached(self, counts: np.ndarray, rows: np.ndarray, reach: tuple[int, int]) -> Iterator[tuple[np.ndarray | int, np.ndarray]]:
        """The leaves that the given rows of `counts` reach by adding and taking away so many letters, with those rows."""
        point = counts[rows]
        added = np.maximum(self.low - point, 0).sum(axis=1) <= reach[0]
        rows = rows[added & (np.maximum(point - self.high, 0).sum(axis=1) <= reach[1])]
        if not len(rows):
            return
        if self.halves is None:
            yield self.leaf, rows
        else:
            for half in self.halves:
                yield from half.reached(counts, rows, reach)


def _halved(counts: np.ndarray) -> tuple[int, float] | None:
    """The letter whose counts vary most and the count that halves the words by it; None if all are equal."""
    letter = int(np.argmax(counts.var(axis=0)))
    values = counts[:, letter]
    if values.min() == values.max():
        return None
    return letter, min(float(np.median(values)) // 1, float(values.max()) - 1)


def grow(counts: np.ndarray, size: float, rows: np.ndarray | None = None) -> Box:
    """A tree whose leaves hold the numbers of `size` points at most, if these are not all equal."""
    rows = np.arange(len(counts)) if rows is None else rows
    own = counts[rows]
    box = Box(own.min(axis=0), own.max(axis=0))
    if len(rows) > size and (cut := _halved(own)):
        below = own[:, cut[0]] <= cut[1]
        box.halves = grow(counts, size, rows[below]), grow(counts, size, rows[~below])
    else:
        box.leaf = rows
    return box


class Dealer:
    """Deals words to numbered boxes that together hold every possible word."""

    def __init__(self, sample: pa.Array, size: float):
        self.trees, self.leaves = {}, 0
        for length, _, chars in by_length(sample):
            self.trees[length] = self._grow(letter_counts(chars), size, np.full(_COUNTS, -np.inf, np.float32), np.full(_COUNTS, np.inf, np.float32))

    def _grow(self, counts: np.ndarray, size: float, low: np.ndarray, high: np.ndarray) -> Box:
        box = Box(low, high)
        if len(counts) > size and (cut := _halved(counts)):
            letter, most = cut
            below, above = high.copy(), low.copy()
            below[letter], above[letter] = most, most + 1
            left = counts[:, letter] <= most
            box.halves = self._grow(counts[left], size, low, below), self._grow(counts[~left], size, above, high)
        else:
            box.leaf, self.leaves = self.leaves, self.leaves + 1
        return box

    def deal(self, words: pa.Array) -> pa.Array:
        """The boxes of each word, its own first, then all others that may hold near words."""
        word, box, foreign = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for length, rows, chars in by_length(words):
            counts, every = letter_counts(chars), np.arange(len(rows))
            for longer, reach in {None: (0, 0), **REACH}.items():
                at = length + (longer or 0)
                # A length that the sample lacks has one box.
                tree = self.trees.get(at) or Box(np.float32(-np.inf), np.float32(np.inf), leaf=-at)
                for leaf, found in tree.reached(counts, every, reach):
                    word.append(rows[found])
                    box.append(np.full(len(found), leaf))
                    foreign.append(np.full(len(found), longer is not None))
        word, box, foreign = map(np.concatenate, (word, box, foreign))
        order = np.lexsort((box, foreign, word))
        word, box, foreign = word[order], box[order], foreign[order]
        # A word reaches its own box as well.
        first = np.searchsorted(word, word)
        wanted = ~foreign | (box != box[first])
        bounds = np.searchsorted(word[wanted], np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(box[wanted]))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of two matrices of characters differ by one edit; those of `b` are as long or longer by one."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :length], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= length


def near_words(table: pa.Table) -> pa.Table:
    """For each of a box's own words the number of near words, and the most frequent of them."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    words, own = table["word"].chunk(0), table["own"].to_numpy()
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    lengths = {length: (rows, chars, letter_counts(chars)) for length, rows, chars in by_length(words)}
    for length, (rows, chars, counts) in lengths.items():
        mine = np.flatnonzero(own[rows])
        if not len(mine):
            continue
        tree = grow(counts[mine], LEAF_WORDS)
        squares = np.square(counts).sum(axis=1)
        # Seen from the other word, this one is longer or shorter by as much.
        for longer, reach in REACH.items():
            if length - longer not in lengths:
                continue
            others, their_chars, their_counts = lengths[length - longer]
            their_squares = np.square(their_counts).sum(axis=1)
            for leaf, asking in tree.reached(their_counts, np.arange(len(others)), reach):
                leaf = mine[leaf]
                for part in np.array_split(asking, len(asking) // 20_000 + 1):
                    # Whole counts that differ by one in two places at most have a squared distance of two at most.
                    apart = their_squares[part][:, None] + squares[leaf] - 2 * (their_counts[part] @ counts[leaf].T)
                    a, b = np.nonzero(apart <= 2)
                    a, b = part[a], leaf[b]
                    pair = (their_chars[a], chars[b]) if longer >= 0 else (chars[b], their_chars[a])
                    near = one_edit_apart(*pair)
                    a, b = others[a[near]], rows[b[near]]
                    np.add.at(n_near, b, 1)
                    np.minimum.at(best, b, a)
    has = pa.array(own & (n_near > 0))
    best = pa.array(best).filter(has)
    found = table.filter(has)
    return pa.table({
        "word": found["word"], "n": found["n"], "n_near": pa.array(n_near).filter(has),
        "near": words.take(best), "near_n": table["n"].take(best),
    })


def spelling_forms(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Find for every word the much more frequent word that it is probably a slip of.

    `words` has `word` and its count `n`; words of fewer characters than
    `least_length` or with lower counts than `least_count` are left out, null
    words too, and the counts of repeated words are added up. Words are near if
    they differ by exactly one inserted, deleted or replaced character.

    Returns `word`, `n`, `n_near` (how many near words it has), `form` (the near
    word of largest `n`, of ties the first by code points, if its count is at
    least `ratio` times that of the word, else null), `form_n` (its count), and
    `root`, the last word reached by going from form to form. `ratio` must be
    greater than 1. An empty table gives no rows.
    """
    words = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= least_count).checkpoint()
    total = words.count()
    sample = pa.array([r.word for r in bounded_sample(words, SAMPLE, "word").select("word").toLocalIterator()], pa.string())
    dealer = Dealer(sample, BOX_WORDS * len(sample) / max(total, 1))

    def dealt(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield dealer.deal(batch.cast(pa.string()))

    boxes = F.arrow_udf(dealt, "array<long>")(F.col("word"))
    met = words.select("word", "n", F.posexplode(boxes).alias("at", "box")).select("word", "n", "box", (F.col("at") == 0).alias("own"))
    near = met.groupBy("box").applyInArrow(near_words, "word string, n long, n_near long, near string, near_n long").checkpoint()

    links = near.where(F.col("near_n") >= ratio * F.col("n")).select("word", F.col("near").alias("form"), F.col("near_n").alias("form_n"))
    roots = links.select("word", F.col("form").alias("root"))
    # Each pass doubles the steps taken; counts grow with every step, so there are few.
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("_moved").isEmpty():
            break
    found = words.join(near.select("word", "n_near"), "word", "left").join(links.join(roots, "word"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
