"""Secret scan: fixed patterns, and credential formats inferred as automata.

Credentials that the patterns find label themselves with their kind. From them
one probabilistic automaton per kind is inferred: their prefix tree, whose
states are merged wherever the characters that follow are statistically
compatible. Every other token as long as the shortest of these credentials is
then scored by how much likelier the best automaton makes it than ordinary
words do.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import bounded_sample
from strata.llm.textbytes import blocks

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]+")
LEAST = {"assign": 6, "access": 20, "hex": 24}
#: Tokens that access keys and long hex runs lie in; the automata score these, and shorter ones if they learned from such.
LONG = 20
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LONG)
KINDS = ("assign", "access", "hex", "format")
#: Labelled credentials of each kind that the formats are inferred from, about, at most.
SAMPLE = 2000
#: Confidence at which two states of the prefix tree are told apart.
ALPHA = 0.05
#: Bits a character that an inferred format must be likelier than ordinary words by, at least.
MARGIN = 1.0
#: Chance of a character that a state has not seen.
UNSEEN = 1e-3
#: Tokens whose verdict a task remembers, at most.
CACHED = 50_000

#: Characters of tokens.
CHARACTERS = string.ascii_letters + string.digits + "+/_.=-"
_CODE = np.zeros(256, np.int64)
_CODE[list(CHARACTERS.encode())] = np.arange(1, len(CHARACTERS) + 1)

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, kind, end) of the fixed patterns in order."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= LEAST["assign"]]
    for a, b in [m.span() for m in TOKEN.finditer(text)]:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, a, b) if m.end() - m.start() >= LEAST["access"]]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, a, b) if m.end() - m.start() >= LEAST["hex"]]
    spans.sort()
    return spans


class FormatAutomaton:
    """A probabilistic automaton over characters, inferred by merging states of a prefix tree."""

    def __init__(self, samples: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter] = [Counter()]
        for sample in samples:
            state = 0
            for char in sample:
                self.count[state][char] += 1
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                state = self.next[state][char]
            self.count[state][""] += 1
        # States are settled in breadth-first order: merged with a settled one, or kept.
        settled, waiting = [0], [(0, c) for c in self.next[0]]
        while waiting:
            parent, char = waiting.pop(0)
            state = self.next[parent][char]
            for other in settled:
                if self._compatible(other, state):
                    self.next[parent][char] = other
                    self._fold(other, state)
                    break
            else:
                settled.append(state)
            known = set(settled)
            waiting = [(s, c) for s in settled for c, to in self.next[s].items() if to not in known]

    def _compatible(self, a: int, b: int) -> bool:
        """Whether what follows state `a` may be distributed like what follows `b`, a state of the tree, at any depth."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.count[a].total(), self.count[b].total()
            # A state seen once differs from none by more than chance, nor do those below it.
            if not n or m <= 1:
                continue
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (n**-0.5 + m**-0.5)
            if any(abs(self.count[a][c] / n - self.count[b][c] / m) > bound for c in self.count[a].keys() | self.count[b].keys()):
                return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree of a state to another state."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.count[into] += self.count[state]
            for char, child in self.next[state].items():
                if char in self.next[into]:
                    todo.append((self.next[into][char], child))
                else:
                    self.next[into][char] = child

    def bits(self, token: str) -> float:
        """Log2 of the token's probability, per character."""
        state, total = 0, 0.0
        for char in (*token, ""):
            seen = self.count[state]
            total += math.log2((1 - UNSEEN) * seen[char] / max(seen.total(), 1) + UNSEEN / len(CHARACTERS))
            state = self.next[state].get(char, 0)
        return total / (len(token) + 1)


class Formats:
    """The inferred formats, the model of ordinary words, and the score from which a token is a secret."""

    def __init__(self, credentials: dict[str, list[str]], pairs: dict[str, int]):
        fitted = {k: [v for i, v in enumerate(sorted(x)) if i % 4] or x for k, x in credentials.items() if x}
        self.automata = [FormatAutomaton(x) for x in fitted.values()]
        firsts: Counter = Counter()
        for pair, n in pairs.items():
            firsts[pair[0]] += n
        # Every pair is counted once more than seen, so that a rare character says little.
        size = len(CHARACTERS)
        self.pairs = {
            a + b: math.log2(0.9 * (pairs.get(a + b, 0) + 1) / (firsts[a] + size) + 0.1 / size) for a in CHARACTERS for b in CHARACTERS
        }
        held_out = sorted(self.score(v) for x in credentials.values() for i, v in enumerate(sorted(x)) if i % 4 == 0)
        self.least = max(MARGIN, held_out[len(held_out) // 20] if held_out else math.inf)
        self.token = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % min([LONG, *[len(v) for x in credentials.values() for v in x]]))

    def score(self, token: str) -> float:
        """Bits a character by which the best automaton makes the token likelier than ordinary words do."""
        if not self.automata:
            return -math.inf
        ordinary = sum(self.pairs[token[i : i + 2]] for i in range(len(token) - 1)) / max(len(token) - 1, 1)
        return max(a.bits(token) for a in self.automata) - ordinary

    def spans(self, text: str, known: dict[str, bool]) -> list[Span]:
        """Spans of the fixed patterns, and of other tokens that have a credential's format; `known` remembers which have."""
        spans, added = pattern_spans(text), []
        for m in self.token.finditer(text) if self.automata else ():
            token = m.group()
            fits = known.get(token)
            if fits is None:
                if len(known) >= CACHED:
                    known.clear()
                fits = known[token] = self.score(token) >= self.least
            if fits and not any(s < m.end() and m.start() < e for s, _, e in spans):
                added.append((m.start(), 3, m.end()))
        return sorted(spans + added) if added else spans


def learn_formats(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Formats:
    """Infer formats from the credentials that the fixed patterns find in all documents.

    Up to about `sample` distinct ones of each kind are used. Ordinary words are
    known by how often one character follows another, counted over all texts outside of credentials.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kinds: list[str], values: list[str], counts: list[int]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string()), pa.array(counts, pa.int64())], names=["kind", "value", "n"])

        side, pairs = len(CHARACTERS) + 1, np.zeros((len(CHARACTERS) + 1) ** 2, np.int64)
        for batch in batches:
            found = []
            for value in batch.column(0):
                value, at = value.as_py() or "", 0
                for start, k, end in pattern_spans(value):
                    found.append((KINDS[k], ASSIGNED.match(value, start, end)[2] if k == 0 else value[start:end]))
                    # What a credential holds is no ordinary word.
                    codes = _CODE[np.frombuffer(value[max(start, at) : end].encode(), np.uint8)]
                    np.subtract.at(pairs, codes[:-1] * side + codes[1:], 1)
                    at = max(at, end)
            yield rows([k for k, _ in found], [v for _, v in found], [1] * len(found))
            for block in blocks(batch.column(0)):
                codes = _CODE[block.data]
                pairs += np.bincount(codes[:-1] * side + codes[1:], minlength=side**2)
        first, second = np.nonzero(pairs.reshape(side, side)[1:, 1:])
        counts = pairs.reshape(side, side)[first + 1, second + 1].tolist()
        yield rows(["pair"] * len(counts), [CHARACTERS[a] + CHARACTERS[b] for a, b in zip(first, second, strict=True)], counts)

    found = docs.select(text).mapInArrow(labelled, "kind string, value string, n long").groupBy("kind", "value").agg(F.sum("n").alias("n")).checkpoint()
    credentials = {k: [r.value for r in bounded_sample(found.where(F.col("kind") == k), sample, "value").collect()] for k in LEAST}
    return Formats(credentials, {r.value: r.n for r in found.where("kind = 'pair'").collect()})


def find_secrets(docs: DataFrame, text: str = "text", formats: Formats | None = None, mask: str = "[{kind}]") -> DataFrame:
    """Find secrets in every whole text.

    Returns the input with a struct column `secrets` (in place of one so named):
    `spans`, an array of (kind, start, end) in code points by start, and
    `masked`, the text with every span replaced by `mask`, or null where there is
    none. Kinds are `assign` (a value given to a password, token or key),
    `access` (an access key id), `hex` (a long hexadecimal run) and `format` (a
    token in the inferred format of such credentials). Null and empty texts have
    no spans; repeated rows are scanned alike; an empty table gives no rows.
    """
    formats = formats or learn_formats(docs, text)
    kind = pa.struct([
        ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))), ("masked", pa.string()),
    ])

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, bool] = {}
        for column in texts:
            rows = []
            for value in column:
                value = value.as_py() or ""
                spans, at, parts = formats.spans(value, known), 0, []
                for start, k, end in spans:
                    if end > at:
                        parts += [value[at : max(start, at)], mask.format(kind=KINDS[k]) if start >= at else ""]
                        at = end
                rows.append({
                    "spans": [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans],
                    "masked": "".join(parts) + value[at:] if spans else None,
                })
            yield pa.array(rows, kind)

    found = F.arrow_udf(scan, "spans array<struct<kind: string, start: long, end: long>>, masked string")
    return docs.withColumn("secrets", found(F.col(text)))


def secret_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document of `documents`: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("secrets.spans")
    base = F.filter(spans, lambda s: s["kind"] != "format")

    def joined(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.array_remove(F.transform(spans, lambda s: s["kind"] == k), False)).cast("long").alias(f"n_{k}") for k in LEAST]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"))
