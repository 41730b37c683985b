"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left.

A line fails if it is a navigation bar, boilerplate, shouting, mostly symbols,
a repeat of an earlier line, or a fragment without closing punctuation. What is
boilerplate, the corpus itself tells: short lines that recur in many texts. A
document is rejected when its failing lines held too much of its words, or when
the whole text breaks one of the document rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.textbytes import Block, Spans, blocks, lines, mix, span_hashes, window_hashes, words

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Part of a document's words that failing lines may hold.
MAX_LOST = 0.5
#: Words up to which a recurring line, or one without closing punctuation, fails.
SHORT_LINE = 12
FRAGMENT = 4
#: Different texts that a recurring line is found in, at least.
RECURRING = 10
#: A recurring line also makes up this part of all short lines, at least, so no more than 100,000 lines recur in a corpus of any size.
RECURRING_SHARE = 1e-5

_SYMBOL, _UPPER, _LETTER, _CLOSING, _BAR = (np.zeros(256, dtype=bool) for _ in range(5))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = True
_CLOSING[list(b".!?:;\"')")] = True
_BAR[list(b"|>")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

RESULT = pa.struct([
    *[(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
    ("base_failed", pa.bool_()), ("lost_words", pa.int64()), ("kept", pa.bool_()), ("clean_text", pa.string()),
])
RESULT_DDL = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, lost_words long, kept boolean, clean_text string"


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether a key was seen earlier in the array."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def _in_spans(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return sums[ends] - sums[starts]


def _line_keys(block: Block, word: Spans, line: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Words of every line, and a hash of it without case and outer white space."""
    first = np.searchsorted(word.starts, line.starts)
    in_line = np.searchsorted(word.starts, line.ends) - first
    filled, starts, ends = in_line > 0, line.starts.copy(), line.starts.copy()
    starts[filled] = word.starts[first[filled]]
    ends[filled] = word.ends[(first + in_line - 1)[filled]]
    return in_line, span_hashes(Block(block.first, _LOWER[block.data], block.bounds), Spans(starts, ends, line.counts))


def recurring_lines(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Hashes of the short lines that recur in many different texts, in order.

    All lines of all texts are counted. Texts with the same longest line count as
    one, so that the lines of copied and slightly edited texts don't pass for boilerplate.
    """

    def short_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                line = lines(block)
                in_line, keys = _line_keys(block, words(block), line)
                # The last line of each document in order of length is its longest.
                order = np.lexsort((keys, line.ends - line.starts, line.doc))
                longest = np.repeat(keys[order[np.cumsum(line.counts)[line.counts > 0] - 1]], line.counts[line.counts > 0])
                short = (in_line > 0) & (in_line <= SHORT_LINE)
                pairs = np.unique(np.stack([keys[short], longest[short]], axis=1).view(np.int64), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["line", "longest"])

    found = docs.select(text).mapInArrow(short_lines, "line long, longest long").distinct().groupBy("line").count().checkpoint()
    total = found.agg(F.sum("count")).first()[0] or 0
    common = found.where(F.col("count") >= max(RECURRING, RECURRING_SHARE * total)).select("line").toArrow()["line"]
    return np.sort(common.to_numpy().view(np.uint64))


def _judge(block: Block, recurring: np.ndarray) -> dict[str, np.ndarray | list]:
    data, word, line = block.data, words(block), lines(block)
    n_words = word.counts
    doc_key = mix(np.arange(1, len(block) + 1, dtype=np.uint64))

    # Words in runs of three that occur at least twice in the document.
    windows, at = window_hashes(span_hashes(block, word), n_words, 3)
    windows = windows ^ doc_key[word.doc[at]]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(windows), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    repeated = np.zeros(len(word.starts), dtype=np.int64)
    for j in range(3):
        repeated[at[twice] + j] = 1
    by_doc = np.concatenate(([0], np.cumsum(n_words)))
    repeated = np.concatenate(([0], np.cumsum(repeated)))[by_doc]

    first = np.searchsorted(word.starts, line.starts)
    in_line, keys = _line_keys(block, word, line)
    filled = in_line > 0
    again = _repeats(span_hashes(block, line) ^ doc_key[line.doc]) & filled

    symbols, upper, letters, bars = (_in_spans(m[data], line.starts, line.ends) for m in (_SYMBOL, _UPPER, _LETTER, _BAR))
    last = np.zeros(len(line.starts), dtype=np.uint8)
    last[filled] = data[word.ends[(first + in_line - 1)[filled]] - 1]
    fails = filled & (
        again
        | (bars >= np.maximum(2, in_line // 8))
        | (np.isin(keys, recurring) & (in_line <= SHORT_LINE))
        | (2 * symbols > in_line)
        | ((5 * upper > 4 * letters) & (letters > 0) & (in_line >= 3))
        | (~_CLOSING[last] & (in_line <= FRAGMENT))
    )

    def per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(line.doc, values, minlength=len(block)).astype(np.int64)

    lost = per_doc(in_line * fails)
    n_repeated = np.diff(repeated)
    base_failed = (n_words < MIN_WORDS) | (n_repeated > MAX_REPEATED * n_words)
    failing = [[] for _ in range(len(block))]
    for i in np.flatnonzero(fails):
        failing[line.doc[i]].append((line.starts[i], line.ends[i]))
    return {
        "n_words": n_words,
        "word_chars": block.total(((data & 0xC0) != 0x80) & ~((data == 32) | ((data >= 9) & (data <= 13)))),
        "n_symbols": block.total(_SYMBOL[data]),
        "n_dup_lines": per_doc(again),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "lost_words": lost,
        "kept": ~base_failed & (lost <= MAX_LOST * n_words),
        "clean_text": [_without(block, i, spans) for i, spans in enumerate(failing)],
    }


def _without(block: Block, i: int, spans: list[tuple[int, int]]) -> str | None:
    """The document's text without the given lines; None if nothing goes."""
    if not spans:
        return None
    at, end, parts = block.bounds[i], block.bounds[i + 1], []
    for a, b in spans:
        parts.append(block.data[at:a].tobytes())
        at = min(b + 1, end)
    parts.append(block.data[at:end].tobytes())
    return b"".join(parts).decode()


def clean_lines(docs: DataFrame, text: str = "text", recurring: np.ndarray | None = None) -> DataFrame:
    """Judge every document by its lines, with `recurring` lines (by default, those of `docs`) as boilerplate.

    Returns the input with a struct column `rules` (in place of one so named):

    - `n_words`, `word_chars`: words between ASCII white space, and code points in them
    - `n_symbols`: characters of `#*$%&|<>`
    - `n_dup_lines`: lines with a word that equal an earlier line
    - `n_repeat_words`: words inside three-word runs that occur at least twice
    - `base_failed`: under 50 words, or more than half of them repeated in that way
    - `lost_words`: words in failing lines
    - `kept`: false if `base_failed`, or if failing lines hold over half of the words
    - `clean_text`: the text without its failing lines, with null for null

    Null text counts as empty, and empty documents are rejected. Repeated rows
    are judged alike. An empty table gives no rows.
    """
    recurring = recurring_lines(docs, text) if recurring is None else recurring

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [_judge(b, recurring).values() for b in blocks(column)]
            parts = [pa.StructArray.from_arrays([pa.array(x, f.type) for f, x in zip(RESULT, values, strict=True)], fields=list(RESULT)) for values in found]
            yield pa.concat_arrays(parts) if parts else pa.array([], RESULT)

    clean = F.coalesce(F.col("rules.clean_text"), F.col(text))
    judged = F.arrow_udf(judge, RESULT_DDL)
    return docs.withColumn("rules", judged(F.col(text))).withColumn("rules", F.col("rules").withField("clean_text", clean))


def line_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document of `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"]
    return clean_lines(docs.select("doc_id", "text")).select("doc_id", *[f"rules.{c}" for c in counts])
