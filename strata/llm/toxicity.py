"""Toxicity scores on deobfuscated text.

Writers hide words by swapping letters for look-alikes, spacing them out or
repeating them. Each such word spans a lattice of readings; a Viterbi search
picks the likeliest under a character trigram model of the whole corpus. A
doubled letter may be a disguise or the right spelling, so such a word is read
both ways. The restored words are then scored by a boosted list of words and
word beginnings.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import bounded_sample, in_fold
from strata.llm.textbytes import blocks

#: Letters that a character can stand for inside a word.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
#: Documents of each label that the word list is learned from, about.
SAMPLE = 4000
ROUNDS = 200
PREFIXES = (4, 5, 6, 7, 8)
#: Least number of sampled documents with a feature.
MIN_DOCS = 8
CACHED = 50_000

_SYMBOLS = 28
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27
_ODD_WORD = re.compile(r"[0-9@$!|+*]|(.)\1\1|\w[^\w\s]\w")
_DOUBLED = re.compile(r"(.)\1")
_SPACED = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")
_EDGES = ".,;:!?\"'()[]{}*#$%&|<>-_"
_SPLIT_LETTERS = re.compile(r"(?:\w[^\w\s])+\w")


def trigram_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of a symbol after two others, from the letters of all documents.

    Symbols are the 26 letters, one for all other letters, and one for whatever
    stands between words. The table has a fixed size for any corpus.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                s = _SYMBOL[block.data]
                total += np.bincount(s[:-2] * _SYMBOLS**2 + s[1:-1] * _SYMBOLS + s[2:], minlength=_SYMBOLS**3) if len(s) > 2 else 0
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["code", "n"])

    table = np.full(_SYMBOLS**3, 0.5)
    for row in docs.select(text).mapInArrow(counts, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        table[row.code] += row.n
    table = table.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(table / table.sum(axis=2, keepdims=True))


class Restorer:
    """Finds the likeliest reading of words that look obfuscated."""

    def __init__(self, trigrams: np.ndarray):
        self.logp = trigrams.tolist()

    @staticmethod
    def _code(char: str) -> int:
        return ord(char) - 96 if "a" <= char <= "z" else 27

    @staticmethod
    def lattice(word: str, longest: int = 2) -> list[tuple[str, ...]]:
        """For each run of a character in the word, the letters that it may stand for: one or two if it is longer than `longest`."""
        steps, i = [], 0
        while i < len(word):
            j = i
            while j < len(word) and word[j] == word[i]:
                j += 1
            letters = LOOKALIKES.get(word[i], word[i] if word[i].isalpha() else "")
            if letters:
                lengths = (1, 2) if j - i > longest else (j - i,)
                steps.append(tuple(c * n for c in letters for n in lengths))
            i = j
        return steps

    def readings(self, word: str) -> set[str]:
        """The restored word, in lower case and without punctuation at its ends; also with doubled letters taken for single ones."""
        word = word.strip(_EDGES)
        odd = _ODD_WORD.search(word)
        if not (odd or _DOUBLED.search(word)) or not any(map(str.isalpha, word)):
            return {word}
        if _SPLIT_LETTERS.fullmatch(word):
            word = word[::2]
        found = {self._likeliest(self.lattice(word)) if odd else word}
        if _DOUBLED.search(word):
            found.add(self._likeliest(self.lattice(word, 1)))
        return found

    def _likeliest(self, lattice: list[tuple[str, ...]]) -> str:
        best = {(0, 0): (0.0, "")}
        for step in lattice:
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, so_far) in best.items():
                for reading in step:
                    total, x, y = score, a, b
                    for char in reading:
                        z = self._code(char)
                        total += self.logp[x][y][z]
                        x, y = y, z
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = (total, so_far + reading)
            best = reached
        return max((score + self.logp[a][b][0], found) for (a, b), (score, found) in best.items())[1]

    def words(self, text: str) -> set[str]:
        """The distinct raw words of a text; letters that were spaced out are joined."""
        text = text.lower()
        found = set(text.split())
        # Spaced letters leave words of a single character.
        if any(len(w) == 1 for w in found):
            joined = [m.group().replace(" ", "") for m in _SPACED.finditer(text)]
            # A word of one letter may stand before the spaced one.
            found.update(joined, [w[1:] for w in joined if w[0] in "ai"])
        return found


def word_features(word: str) -> list[int]:
    """Hashes of the word itself and of its beginnings."""
    if not word:
        return []
    raw = word.encode()
    return [zlib.crc32(raw, 1), *[zlib.crc32(word[:n].encode()) for n in PREFIXES if len(word) >= n]]


def boosted_list(features: np.ndarray, counts: np.ndarray, toxic: np.ndarray, rounds: int = ROUNDS) -> tuple[float, dict[int, float]]:
    """Learn a weight for the features that mark toxic documents, by boosting.

    `features` holds the distinct features of one document after the other, and
    `counts` how many each has. Each round adds the feature that best separates
    the documents which earlier ones leave in doubt, so copies of one document
    can't crowd the list with their other words. Only signs of toxicity get a weight.
    """
    names, n = np.unique(features, return_counts=True)
    names = names[n >= MIN_DOCS]
    at = np.searchsorted(names, features).astype(np.int32)
    frequent = names[np.minimum(at, len(names) - 1)] == features if len(names) else np.zeros(len(features), bool)
    feature, doc = at[frequent], np.repeat(np.arange(len(counts), dtype=np.int32), counts)[frequent]
    by_feature = np.argsort(feature, kind="stable")
    feature, doc = feature[by_feature], doc[by_feature]
    sign = np.where(toxic, 1.0, -1.0)
    bias = 0.5 * math.log((toxic.sum() + 1) / ((~toxic).sum() + 1))
    margin, weights, least = np.full(len(toxic), bias), {}, 1 / max(len(toxic), 1)
    for _ in range(rounds if len(feature) else 0):
        doubt = np.exp(-sign * margin)
        doubt /= doubt.sum()
        good = np.bincount(feature, (doubt * toxic)[doc], len(names))
        bad = np.bincount(feature, (doubt * ~toxic)[doc], len(names))
        gain = np.sqrt(good) - np.sqrt(bad)
        best = int(np.argmax(gain))
        if gain[best] <= math.sqrt(2 * least):
            break
        step = 0.5 * math.log((good[best] + least) / (bad[best] + least))
        weights[int(names[best])] = weights.get(int(names[best]), 0.0) + step
        a, b = np.searchsorted(feature, (best, best + 1))
        margin[doc[a:b]] += step
        # The share of toxic documents among those without any sign stays honest.
        shift = 0.5 * math.log((np.exp(-margin[toxic]).sum() + 1) / (np.exp(margin[~toxic]).sum() + 1))
        margin += shift
        bias += shift
    return bias, weights


class ToxicityModel:
    """Restores the words of a text and sums the weights of the listed features in it."""

    def __init__(self, trigrams: np.ndarray, bias: float, weights: dict[int, float]):
        self.restorer, self.bias, self.weights = Restorer(trigrams), bias, weights

    def score(self, text: str, known: dict[str, tuple[int, ...]]) -> float:
        found: set[int] = set()
        for word in self.restorer.words(text):
            hits = known.get(word)
            if hits is None:
                hits = known[word] = tuple({f for r in self.restorer.readings(word) for f in word_features(r) if f in self.weights})
            if hits:
                found.update(hits)
        return 1 / (1 + math.exp(-2 * max(-20.0, min(20.0, self.bias + sum(map(self.weights.__getitem__, sorted(found)))))))


def learn_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text", id_col: str = "doc_id", sample: int = SAMPLE) -> ToxicityModel:
    """Fit on `labelled` (text and a 0/1 column `toxic`), with the character model from all of `docs`.

    About `sample` documents of each label are used.
    """
    trigrams = trigram_model(docs, text)

    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(trigrams)
        for column in texts:
            rows = []
            for value in column:
                words = {r for w in restorer.words(value.as_py() or "") for r in restorer.readings(w)}
                rows.append(np.unique(np.array([f for w in words for f in word_features(w)], np.uint32)).tobytes())
            yield pa.array(rows, pa.binary())

    found, toxic = [], []
    for label in (0, 1):
        rows = bounded_sample(labelled.where(F.col("toxic") == label), sample, id_col)
        for row in rows.select(F.arrow_udf(features, "binary")(F.col(text))).toLocalIterator():
            found.append(np.frombuffer(row[0], np.uint32))
            toxic.append(bool(label))
    counts = np.array([len(x) for x in found], np.int64)
    return ToxicityModel(trigrams, *boosted_list(np.concatenate([np.zeros(0, np.uint32), *found]), counts, np.array(toxic, bool)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add the column `toxicity`, from 0 to 1, in place of one so named.

    Null and empty texts get the score of a text without any sign; repeated
    rows are scored alike; an empty table gives no rows.
    """

    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, tuple[int, ...]] = {}
        for column in texts:
            out = []
            for value in column:
                out.append(model.score(value.as_py() or "", known))
                if len(known) > CACHED:
                    known.clear()
            yield pa.array(out, pa.float64())

    return docs.withColumn("toxicity", F.arrow_udf(scores, "double")(F.col(text)))


def labelled_documents(spark: SparkSession, sf_dir: str, docs: DataFrame, label: str, folds: int, held_out: int, sample: int = SAMPLE) -> DataFrame:
    """About `sample` documents of each value of a 0/1 column of `labels`, without the held-out fold.

    The labels are sampled before their documents are looked up, so they are few
    enough to broadcast, and no text is shuffled.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    labels = labels.where(~in_fold("doc_id", folds, held_out)).groupBy("doc_id").agg(F.max(label).alias(label))
    good, bad = (bounded_sample(labels.where(F.col(label) == value), sample, "doc_id") for value in (1, 0))
    return docs.join(F.broadcast(good.unionByName(bad)), "doc_id")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document of `documents`, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = learn_toxicity(docs, labelled_documents(spark, sf_dir, docs, "toxic", 5, 0))
    score = F.col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )
