"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes, forwards and backwards, and gives
every byte a probability for each language. A document's probabilities are the
means over its bytes. Training runs in numpy by backpropagation through time on
a bounded sample; scoring runs in the tasks over all windows of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import bounded_sample, in_fold
from strata.llm.textbytes import Block, blocks

WINDOW = 64
HIDDEN = 8
#: Documents of each language that the network is trained on, about.
SAMPLE = 600
STEPS = 300
BATCH = 64
#: Windows that are read side by side.
LANES = 4096


def _gate(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class ByteGRU:
    """Two gated recurrent layers over byte windows, one for each direction, with a softmax on both."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        # For each direction: input weights by byte, then recurrent weights, each for the
        # update gate, the reset gate and the candidate state.
        self.params = []
        for _ in range(2):
            self.params += [draw.normal(0, 0.3, (3, 256, hidden)).astype(np.float32), draw.normal(0, hidden**-0.5, (3, hidden, hidden)).astype(np.float32)]
        self.params += [draw.normal(0, 0.1, (len(languages), 2 * hidden)).astype(np.float32), np.zeros((len(languages), 1), np.float32)]
        self._padding()

    def _padding(self) -> None:
        """Make byte 0, which fills up short windows, set the state back to zero."""
        for tables in (self.params[0], self.params[2]):
            tables[:2, 0], tables[2, 0] = -30, 0

    def _read(self, direction: int, data: np.ndarray, states: np.ndarray, tape: list | None = None) -> None:
        """Fill in the states after each byte; `data` has a row for each position and a column for each window."""
        tables, recurrent = self.params[2 * direction : 2 * direction + 2]
        data = data.astype(np.intp)
        state = np.zeros((data.shape[1], self.hidden), np.float32)
        for t in range(len(data)) if direction == 0 else reversed(range(len(data))):
            update, reset, new = (x.take(data[t], axis=0, mode="clip") for x in tables)
            update += state @ recurrent[0]
            reset += state @ recurrent[1]
            _gate(update)
            _gate(reset)
            carried = state @ recurrent[2]
            new += reset * carried
            np.tanh(new, out=new)
            if tape is not None:
                tape.append((t, state, update, reset, carried, new))
            state = state - new
            state *= update
            state += new
            states[t] = state

    def _label(self, data: np.ndarray, tapes: tuple[list, list] | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Probability of each language at each position, and the states below."""
        h, states = self.hidden, [np.empty((*data.shape, self.hidden), np.float32) for _ in range(2)]
        for d in range(2):
            self._read(d, data, states[d], tapes and tapes[d])
        scores = sum(self.params[4][:, d * h : (d + 1) * h] @ states[d].reshape(-1, h).T for d in range(2))
        scores += self.params[5]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores.reshape(-1, *data.shape), states

    def gradients(self, data: np.ndarray, target: np.ndarray, valid: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over the valid positions, and its gradient, by backpropagation through time."""
        tapes: tuple[list, list] = ([], [])
        chances, states = self._label(data, tapes)
        weight, window = valid / valid.sum(), np.arange(len(target))
        loss = -(np.log(chances[target, :, window].T + 1e-9) * weight).sum()
        error = chances.copy()
        error[target, :, window] -= 1
        error = (error * weight).astype(np.float32).reshape(len(chances), -1)
        h, byte = self.hidden, np.eye(256, dtype=np.float32)[data.ravel()]
        grads, top = [], []
        for d in range(2):
            recurrent, weights = np.zeros_like(self.params[2 * d + 1]), self.params[2 * d + 1]
            top.append(error @ states[d].reshape(-1, h))
            below = (error.T @ self.params[4][:, d * h : (d + 1) * h]).reshape(*data.shape, h)
            inputs, back = np.zeros((3, *data.shape, h), np.float32), np.zeros_like(below[0])
            for t, before, update, reset, carried, new in reversed(tapes[d]):
                g = back + below[t]
                to_new = g * (1 - update) * (1 - new**2)
                to_reset = to_new * carried * reset * (1 - reset)
                to_update = g * (before - new) * update * (1 - update)
                inputs[:, t] = to_update, to_reset, to_new
                sent = (to_update, to_reset, to_new * reset)
                recurrent += np.stack([before.T @ x for x in sent])
                back = g * update + sum(x @ w.T for x, w in zip(sent, weights, strict=True))
            grads += [np.stack([byte.T @ x.reshape(-1, h) for x in inputs]), recurrent]
        return float(loss), [*grads, np.concatenate(top, axis=1), error.sum(axis=1, keepdims=True)]

    def train(self, texts: list[bytes], labels: list[int], steps: int = STEPS, seed: int = 6) -> None:
        """Fit to random windows of the texts, with as many of each language, by Adam."""
        draw, moments = np.random.default_rng(seed), [(np.zeros_like(p), np.zeros_like(p)) for p in self.params]
        by_language = [[t for t, k in zip(texts, labels, strict=True) if k == i and t] for i in range(len(self.languages))]
        present = [i for i, x in enumerate(by_language) if x]
        for step in range(1, steps + 1 if present else 1):
            data, valid = np.zeros((WINDOW, BATCH), np.uint8), np.zeros((WINDOW, BATCH), bool)
            target = np.array([present[i % len(present)] for i in range(BATCH)])
            for i, language in enumerate(target):
                text = by_language[language][draw.integers(len(by_language[language]))]
                at = draw.integers(max(1, len(text) - WINDOW + 1))
                part = np.frombuffer(text[at : at + WINDOW], np.uint8)
                data[: len(part), i], valid[: len(part), i] = part, True
            _, grads = self.gradients(data, target, valid)
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            for p, g, (m, v) in zip(self.params, grads, moments, strict=True):
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            self._padding()

    def predict(self, block: Block) -> np.ndarray:
        """Mean probability of each language over the bytes of each document; zeros for an empty one."""
        lengths = np.diff(block.bounds)
        windows = -(-lengths // WINDOW)
        doc = np.repeat(np.arange(len(block)), windows)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
        start, stop = block.bounds[doc] + place * WINDOW, block.bounds[doc + 1]
        total = np.zeros((len(block), len(self.languages)))
        for a in range(0, len(doc), LANES):
            at = start[a : a + LANES] + np.arange(WINDOW)[:, None]
            valid = at < stop[a : a + LANES]
            data = block.data[np.minimum(at, len(block.data) - 1)]
            data[~valid] = 0
            chances, _ = self._label(data)
            chances *= valid
            for k, sums in enumerate(chances.sum(axis=1)):
                total[:, k] += np.bincount(doc[a : a + LANES], sums, len(block))
        return total / np.maximum(lengths, 1)[:, None]


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", id_col: str = "doc_id", sample: int = SAMPLE) -> ByteGRU:
    """Train on about `sample` documents of each language in `lang`; rows without text or language are left out."""
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    languages = sorted(r[0] for r in labelled.select(lang).distinct().collect())
    texts, labels = [], []
    for i, language in enumerate(languages):
        for row in bounded_sample(labelled.where(F.col(lang) == language), sample, id_col).select(text).toLocalIterator():
            texts.append(row[0].encode())
            labels.append(i)
    model = ByteGRU(languages)
    model.train(texts, labels)
    return model


def identify_language(docs: DataFrame, model: ByteGRU, text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the input with a struct column `language` (in place of one so named):
    `lang`, a learned language or `und` where the text is null or has no letter,
    and `score`, its probability from 0 to 1 (0 for `und`). Repeated rows are
    labelled alike; an empty table gives no rows.
    """

    def labelled(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, "und"])
        for column in texts:
            found = np.concatenate([np.zeros((0, len(names) - 1)), *[model.predict(b) for b in blocks(column)]])
            best = found.argmax(axis=1) if len(names) > 1 else np.zeros(len(found), int)
            score = found[np.arange(len(found)), best] if len(names) > 1 else np.zeros(len(found))
            yield pa.StructArray.from_arrays([pa.array(names[best].tolist(), pa.string()), pa.array(np.clip(score, 0, 1), pa.float64())], names=["lang", "score"])

    found = F.arrow_udf(labelled, "lang string, score double")(F.col(text))
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    undetermined = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return docs.withColumn("language", found).withColumn("language", F.when(has_letter, F.col("language")).otherwise(undetermined))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document of `documents`, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 4, 2)
    model = learn_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )
