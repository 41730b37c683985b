"""How texts are handed to Python, and what stays there."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from strata.llm import byte_bpe
from strata.llm.textbytes import pass_few_texts


def test_long_texts_are_passed_a_few_at_a_time(spark):
    def batch_bytes(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([column.nbytes] * len(column), pa.int64())

    session = spark.newSession()
    pass_few_texts(session)
    docs = session.range(0, 900, 1, 1).select(F.repeat(F.lit("palavra "), 2000).alias("text"))
    sizes = docs.select(F.arrow_udf(batch_bytes, "long")("text").alias("size")).agg(F.count("size"), F.max("size")).first()
    assert sizes[0] == 900 and sizes[1] < 5_000_000


def test_a_limit_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
    pass_few_texts(session)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1m"


def test_encoded_texts_are_forgotten_after_a_task():
    tokens = [bytes([i]) for i in range(256)] + [b" a", b"bc"]
    encode = byte_bpe._encoder(tokens, byte_bpe.SPLIT_PATTERN, digests=False)
    texts = pa.array(["bc abc a", None, "a a bc"])
    first, again = ([x.to_pylist() for x in encode(iter([texts]))] for _ in range(2))
    assert first == again == [[[257, 256, 257, 256], [], [97, 256, 32, 257]]]
    packer = byte_bpe._packer(tokens, byte_bpe.SPLIT_PATTERN)
    assert not (packer or packer.older or packer.pieces or packer.pieces.older)
