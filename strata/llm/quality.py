"""Quality scores by co-training two classifiers, one on the text and one on the metadata.

Both views start from the labelled documents. In each round, either scores all
unlabelled ones, and the other learns from those that it is sure of. On labelled
documents kept apart, the scores of each view are then calibrated and weighed
against each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import bounded_sample, in_fold
from strata.llm.textbytes import Block, blocks, mix, span_hashes, words
from strata.llm.toxicity import labelled_documents

#: Documents that a view is fitted on, about, at most: labelled, and for each label those that the other view is sure of.
LABELLED, TOLD = 6000, 3000
ROUNDS = 5
#: Certainty from which a view hands on its label.
SURE = 0.95
METADATA = ("lang", "source", "n_chars")
_TEXT_FEATURES, _BUCKETS = 134, 64


def text_features(block: Block) -> np.ndarray:
    """What the bytes and words of each document are like: one row each."""
    n = len(block)
    lengths, word = np.maximum(np.diff(block.bounds), 1), words(block)
    doc = np.repeat(np.arange(n), np.diff(block.bounds))
    symbols = np.minimum(block.data, 128)
    shares = np.sqrt(np.bincount(doc * 129 + symbols, minlength=n * 129).reshape(n, 129) / lengths[:, None])
    hashes, of, n_words = span_hashes(block, word), word.doc, np.maximum(word.counts, 1)
    next_to_same = np.bincount(of[1:], (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1]), n) if len(of) else np.zeros(n)
    distinct = np.unique(hashes ^ mix(of.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    ends = block.data[word.ends - 1] if len(of) else np.zeros(0, np.uint8)
    symbol_end = np.bincount(of, np.isin(ends, np.frombuffer(b"!#$%&*|<>", np.uint8)), n)
    more = [next_to_same / n_words, np.bincount(of[distinct], minlength=n) / n_words / 2, symbol_end / n_words, np.log1p(word.counts) / 10, (lengths / n_words).clip(0, 50) / 50]
    return np.concatenate([shares, np.stack(more, axis=1)], axis=1)


def metadata_buckets(columns: list[pa.Array]) -> np.ndarray:
    """Hashed categories, and the size of numbers: one row for each page, one bucket for each column."""
    out = np.zeros((len(columns[0]), len(columns)), np.int32)
    for k, column in enumerate(columns):
        numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
        for i, value in enumerate(column.to_pylist()):
            if value is not None:
                out[i, k] = 1 + (int(2 * np.log2(max(value, 0) + 1)) if numeric else zlib.crc32(str(value).encode())) % (_BUCKETS - 1)
    return out


def indicators(buckets: np.ndarray) -> np.ndarray:
    """One column for each bucket of each metadata column, 1 where a page is in it."""
    n, columns = buckets.shape
    out = np.zeros((n, _BUCKETS * columns))
    out[np.arange(n)[:, None], buckets + _BUCKETS * np.arange(columns)] = 1
    return out


class Logistic:
    """Logistic regression with standardised features, fitted by Newton steps."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0):
        self.mean, self.scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3)
        x = self._standard(x)
        self.weights = np.zeros(x.shape[1])
        # Both labels count alike, so that a rare one isn't drowned.
        even = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
        keep = ridge * np.eye(x.shape[1])
        keep[-1, -1] = 1e-3
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curve = (x * (even * p * (1 - p) + 1e-6)[:, None]).T @ x + keep
            self.weights += np.linalg.solve(curve, x.T @ (even * (y - p)) - keep @ self.weights)

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([((x - self.mean) / self.scale).clip(-8, 8), np.ones((len(x), 1))], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1."""
        return np.clip(self._standard(x) @ self.weights, -20, 20)


class CoTrained:
    """The two views and the weights of their calibrated scores.

    With too few good or bad documents to learn from, every score is the share
    of good ones among the labelled, or one half if there are none.
    """

    def __init__(self, labelled: list[np.ndarray], quality: np.ndarray, exchange: Callable[[list[Logistic], int], list[tuple[np.ndarray, np.ndarray]]], rounds: int = ROUNDS):
        """`exchange` takes both views and the round, and returns features and labels for each view to learn from next."""
        apart = np.zeros(len(quality), bool)
        apart[np.argsort(quality, kind="stable")[::4]] = True
        self.constant = None
        if len(np.unique(quality[apart])) < 2 or len(np.unique(quality[~apart])) < 2:
            self.constant = float(quality.mean()) if len(quality) else 0.5
            return
        told = [(x[:0], quality[:0]) for x in labelled]
        for turn in range(rounds + 1):
            self.views = [
                Logistic(np.concatenate([x[~apart], more]), np.concatenate([quality[~apart], labels]))
                for x, (more, labels) in zip(labelled, told, strict=True)
            ]
            if turn < rounds:
                told = exchange(self.views, turn)
        both = np.stack([view.score(x[apart]) for view, x in zip(self.views, labelled, strict=True)], axis=1)
        self.calibrated = [Logistic(both[:, [v]], quality[apart]) for v in range(2)]
        self.combined = Logistic(both, quality[apart])

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Chance of good quality: by both views, by the text, and by the metadata."""
        if self.constant is not None:
            return np.full((len(text), 3), self.constant)
        both = np.stack([self.views[0].score(text), self.views[1].score(metadata)], axis=1)
        odds = [self.combined.score(both), *[c.score(both[:, [v]]) for v, c in enumerate(self.calibrated)]]
        return 1 / (1 + np.exp(-np.stack(odds, axis=1)))


def _text_features(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, _TEXT_FEATURES)), *[text_features(b) for b in blocks(texts)]])


def with_features(docs: DataFrame, text: str = "text", metadata: tuple[str, ...] = METADATA) -> DataFrame:
    """Add the struct column `features` that both views learn from, `text` and `metadata`."""

    def lists(rows: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))

    def measured(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *pages in batches:
            found = [_text_features(texts).astype(np.float32), metadata_buckets(pages)]
            yield pa.StructArray.from_arrays([lists(x) for x in found], names=["text", "metadata"])

    return docs.withColumn("features", F.arrow_udf(measured, "text array<float>, metadata array<int>")(text, *metadata))


def _matrices(text: pa.Array, metadata: pa.Array, n_metadata: int) -> list[np.ndarray]:
    """What both views read, from columns of `features`."""
    rows = [x.flatten().to_numpy(zero_copy_only=False).reshape(-1, n) for x, n in ((text, _TEXT_FEATURES), (metadata, n_metadata))]
    return [rows[0].astype(float), indicators(rows[1])]


def learn_quality(labelled: DataFrame, docs: DataFrame, text: str = "text", metadata: tuple[str, ...] = METADATA, id_col: str = "doc_id") -> CoTrained:
    """Co-train on a bounded sample of `labelled` (with a 0/1 column `quality`) and on all other `docs` as unlabelled.

    Every round scores all unlabelled documents. Of those that a view is sure of,
    the other learns from about `TOLD` for each label. No labelled document of the
    sample is among them, so none that the views are calibrated on has taught
    them anything. Rows without an id are left out.
    """

    def collected(rows: DataFrame, *more: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Features and further columns of a few rows."""
        table = rows.select("features.text", "features.metadata", *more).toArrow().combine_chunks()
        columns = [pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in table.columns]
        return _matrices(*columns[:2], len(metadata)), [np.array(c.to_pylist(), float) for c in columns[2:]]

    labelled = bounded_sample(labelled.where(F.col(id_col).isNotNull()), LABELLED, id_col)
    known, (quality,) = collected(with_features(labelled, text, metadata), "quality")
    others = docs.where(F.col(id_col).isNotNull()).join(F.broadcast(labelled.select(id_col)), id_col, "left_anti")
    others = with_features(others, text, metadata).select("features", F.xxhash64(id_col).alias("key")).checkpoint()

    def exchange(views: list[Logistic], turn: int) -> list[tuple[np.ndarray, np.ndarray]]:
        def scored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for batch in batches:
                odds = [view.score(x) for view, x in zip(views, _matrices(*batch, len(metadata)), strict=True)]
                yield pa.StructArray.from_arrays([pa.array(x) for x in odds], names=["text", "metadata"])

        odds = F.arrow_udf(scored, "text double, metadata double")("features.text", "features.metadata")
        least = float(np.log(SURE / (1 - SURE)))
        sure = {f"{view}_{label}": F.col(f"odds.{view}") * (2 * label - 1) >= least for view in ("text", "metadata") for label in (0, 1)}
        all_sure = others.withColumn("odds", odds).select("features", "key", *[is_sure.alias(name) for name, is_sure in sure.items()])
        counts = all_sure.agg(*[F.count_if(name).alias(name) for name in sure]).first()
        # A new draw in every round, in which all that a view is sure of have the same chance.
        draw = F.pmod(F.xxhash64(F.lit(turn), "key"), F.lit(1 << 40)) / F.lit(float(1 << 40))
        drawn = all_sure.select("features", *[(F.col(name) & (draw < TOLD / max(counts[name], 1))).alias(name) for name in sure])
        x, (text_0, text_1, metadata_0, metadata_1) = collected(drawn.where(" or ".join(sure)), *sure)
        by_metadata, by_text = metadata_0 + metadata_1 > 0, text_0 + text_1 > 0
        return [(x[0][by_metadata], metadata_1[by_metadata]), (x[1][by_text], text_1[by_text])]

    return CoTrained(known, quality, exchange)


def score_quality(docs: DataFrame, model: CoTrained, text: str = "text", metadata: tuple[str, ...] = METADATA) -> DataFrame:
    """Score every document by its whole text and its metadata.

    Returns the input with a struct column `quality` (in place of one so named)
    of chances from 0 to 1: `score` by both views, `text_score` and
    `metadata_score` by one. Null counts as a value of its own in the metadata
    and as empty in the text; repeated rows are scored alike; an empty table
    gives no rows.
    """

    def scored(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *pages in batches:
            found = model.score(_text_features(texts), indicators(metadata_buckets(pages)))
            yield pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(3)], names=["score", "text_score", "metadata_score"])

    udf = F.arrow_udf(scored, "score double, text_score double, metadata_score double")
    return docs.withColumn("quality", udf(text, *metadata))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document of `documents`, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", *METADATA)
    model = learn_quality(labelled_documents(spark, sf_dir, docs, "quality", 5, 0), docs)
    return score_quality(docs, model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "quality.*", (F.col("quality.score") >= 0.5).alias("kept")
    )
