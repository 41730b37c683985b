"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. A pre-token that is itself in the vocabulary
is found through a minimal perfect hash; any other is merged from its bytes,
linked in a list, with a heap that always yields the pair of lowest rank.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts were split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pre-tokens, and parts of texts, that a worker remembers: so many of the latest, and as many from before that.
CACHED = 100_000


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank on each line), by rank."""
    lines = spark.read.text(path).where("value != ''").collect()
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.value.split() for line in lines))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"the ranks in {path} have gaps or repeats")
    return [token for _, token in pairs]


class PerfectHash:
    """A minimal perfect hash over the vocabulary: every token has a slot of its own.

    Tokens are dealt to groups by one half of a hash. Groups take turns, the
    largest first, to find a seed that sends all of their tokens to free slots.
    """

    def __init__(self, tokens: list[bytes]):
        self.size, self.groups = len(tokens), len(tokens) // 3 + 1
        by_group: dict[int, list[int]] = {}
        hashes = [xxhash.xxh3_64_intdigest(t) for t in tokens]
        for i, h in enumerate(hashes):
            by_group.setdefault((h >> 32) % self.groups, []).append(i)
        self.seeds, self.ids = [0] * self.groups, [-1] * self.size
        free = set(range(self.size))
        for group, members in sorted(by_group.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:  # any free slot will do: a seed below zero names it
                slot = free.pop()
                self.seeds[group], self.ids[slot] = -slot - 1, members[0]
                continue
            turn = 1
            while True:
                seed = turn * 0x9E3779B97F4A7C15 & 0x7FFFFFFFFFFFFFFF
                slots = {self._slot(hashes[i], seed) for i in members}
                if len(slots) == len(members) and slots <= free:
                    break
                turn += 1
            self.seeds[group] = seed
            free -= slots
            for i in members:
                self.ids[self._slot(hashes[i], seed)] = i

    def _slot(self, h: int, seed: int) -> int:
        return (h ^ seed) % self.size

    def candidate(self, token: bytes) -> int:
        """The only id that the token can have."""
        h = xxhash.xxh3_64_intdigest(token)
        seed = self.seeds[(h >> 32) % self.groups]
        return self.ids[-seed - 1 if seed < 0 else (h ^ seed) % self.size]


class ByteBPE:
    """Encodes and decodes texts with the merges implied by a ranked vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.ranks = tokens, {t: i for i, t in enumerate(tokens)}
        self.hash, self.split = PerfectHash(tokens), regex.compile(pattern)
        self.lengths = np.array([len(t) for t in tokens])

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is no token: join the pair of lowest rank, leftmost first, while one is known."""
        n, rank_of, push, pop = len(piece), self.ranks.get, heapq.heappush, heapq.heappop
        end, before = list(range(1, n + 1)), list(range(-1, n))
        # A pair is one number: its rank, then where it starts and where it stops.
        bits = n.bit_length()
        low, twice = (1 << bits) - 1, 2 * bits
        heap = [rank << twice | i << bits | i + 2 for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            pair = pop(heap)
            i, stop = pair >> bits & low, pair & low
            middle = end[i]
            # Either part may have grown or gone since the pair was queued.
            if middle < 0 or middle >= stop or end[middle] != stop:
                continue
            end[i], end[middle] = stop, -1
            if stop < n:
                before[stop] = i
                if (rank := rank_of(piece[i : end[stop]])) is not None:
                    push(heap, rank << twice | i << bits | end[stop])
            if i and (rank := rank_of(piece[before[i] : stop])) is not None:
                push(heap, rank << twice | before[i] << bits | stop)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def encode_piece(self, piece: bytes) -> list[int]:
        token = self.hash.candidate(piece)
        return [token] if self.tokens[token] == piece else self.merge(piece)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Memory(dict):
    """What :meth:`find` gives for each key; forgets keys that were not asked for in a while."""

    def __init__(self):
        self.older = {}

    def __missing__(self, key: str):
        found = self[key] = self.older[key] if key in self.older else self.find(key)
        return found

    def trim(self) -> None:
        if len(self) > CACHED:
            self.older = dict(self)
            self.clear()

    def forget(self) -> None:
        self.older = {}
        self.clear()


class _Pieces(_Memory):
    """Pre-tokens with their ids as little-endian 32-bit integers, encoded at first sight."""

    def __init__(self, bpe: ByteBPE):
        super().__init__()
        self.bpe = bpe

    def find(self, piece: str) -> bytes:
        ids = self.bpe.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)


class _Packer(_Memory):
    """Packs the ids of texts; remembers what stands between two single spaces.

    No pre-token reaches across a space between two characters that are no white
    space, so a text can be cut before every such space.
    """

    def __init__(self, bpe: ByteBPE):
        super().__init__()
        self.split, self.pieces = bpe.split.findall, _Pieces(bpe)
        # The usual pattern takes a space and the letters after it as one pre-token.
        self.words = bpe.split.pattern == SPLIT_PATTERN

    def find(self, part: str) -> bytes | None:
        if self.words and part.isalpha():
            return self.pieces.find(" " + part)
        if self.words and part[:-1].isalpha() and part[-1] in ".,":
            return self[part[:-1]] + self.pieces[part[-1]]
        if part != "" and not part[0].isspace() and not part[-1].isspace():
            return self._whole(" " + part)
        return None

    def _whole(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def pack(self, text: str) -> bytes:
        self.trim()
        self.pieces.trim()
        first, *parts = text.split(" ")
        packed = list(map(self.__getitem__, parts))
        if first == "" or first[-1].isspace() or None in packed:
            return self._whole(text)
        return self._whole(first) + b"".join(packed)

    def forget(self) -> None:
        super().forget()
        self.pieces.forget()


#: A worker's packers by vocabulary and pattern. Its later tasks use them again, but what they remember of texts
#: goes with each task, since Spark keeps more workers than it has tasks to run.
_packers: dict[tuple[str, str], _Packer] = {}


def _packer(tokens: list[bytes], pattern: str) -> _Packer:
    key = hashlib.sha256(b"\0".join(tokens)).hexdigest(), pattern
    if key not in _packers:
        _packers[key] = _Packer(ByteBPE(tokens, pattern))
    return _packers[key]


def _encoder(tokens: list[bytes], pattern: str, digests: bool):
    """An Arrow function from texts to packed ids, or to digests of ids and of the decoded bytes."""

    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = _packer(tokens, pattern)
        pack, decode = packer.pack, packer.pieces.bpe.decode
        for column in texts:
            rows = []
            for text in column:
                packed = pack(text.as_py() or "")
                if digests:
                    decoded = decode(np.frombuffer(packed, "<u4").tolist())
                    rows.append((len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                else:
                    rows.append(np.frombuffer(packed, "<i4"))
            if digests:
                n, ids, decoded = zip(*rows) if rows else ((), (), ())
                yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], names=["n_tokens", "ids_sha256", "decoded_sha256"])
            else:
                yield pa.array(rows, pa.list_(pa.int32()))
        packer.forget()

    return encoded


def encode(docs: DataFrame, vocabulary: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the column `token_ids` (array of int) with the ids of every whole text.

    `vocabulary` is the path of a rank file. Special tokens are ordinary text.
    Null and empty texts have no ids; repeated rows are encoded alike; a column
    named `token_ids` is replaced; an empty table gives no rows.
    """
    udf = F.arrow_udf(_encoder(read_ranks(docs.sparkSession, vocabulary), pattern, digests=False), "array<int>")
    return docs.withColumn("token_ids", udf(F.col(text)))


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """Add the column `decoded` (binary) with the bytes that the ids stand for; null has none."""
    tokens = read_ranks(docs.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        return pa.array([b"".join(map(tokens.__getitem__, x.as_py() or ())) for x in column], pa.binary())

    return docs.withColumn("decoded", decoded(F.col(ids)))


def digest(docs: DataFrame, vocabulary: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the struct column `tokens` with `n_tokens`, and SHA-256 digests of the packed ids and of the bytes decoded from them.

    Two corpora are encoded alike if their digests agree, without storing either's ids.
    """
    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    udf = F.arrow_udf(_encoder(read_ranks(docs.sparkSession, vocabulary), pattern, digests=True), kind)
    return docs.withColumn("tokens", udf(F.col(text)))


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary in the local folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), name)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digests of the tokens of every document of `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return digest(docs, vocabulary_path()).select("doc_id", "tokens.*")
