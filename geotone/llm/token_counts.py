"""Token counts that remember which texts were counted before.

A count depends only on the text and on the tokenizer, so it is stored under the
digests of both. Counting a corpus then takes three steps: join the texts' digests
to the stored counts, encode each missing text once however often it occurs, and
append those counts to the cache. A second run over the same texts encodes nothing;
another tokenizer, or another version of its library, has counts of its own.

Cache files lie in ``<cache>/<tokenizer digest>/<run>``. Runs only ever add files, and a
run that stops halfway leaves whole files or none, so runs may share a cache.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "digest binary, n_tokens long"
#: Missing texts are picked out by a broadcast of their 32-byte digests up to this number.
MOST_SHIPPED = 250_000


def library_of(path: str) -> str:
    """Which library reads a tokenizer file: ``tokenizers`` for .json, ``sentencepiece`` for .model."""
    libraries = {".json": "tokenizers", ".model": "sentencepiece"}
    ending = os.path.splitext(path)[1]
    if ending not in libraries:
        raise ValueError(f"no library for tokenizer file {path}")
    return libraries[ending]


def token_counter(library: str, data: bytes) -> Callable[[str], int]:
    """A function that counts one text's tokens, without added special tokens or truncation."""
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=data)
        return lambda text: len(pieces.encode(text))
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every count of one tokenizer in the cache, each digest once."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(f"{folder}/start")
    return spark.read.schema(CACHE_SCHEMA).parquet(f"{folder}/*").dropDuplicates(["digest"])


def encode_texts(texts: DataFrame, library: str, data: bytes) -> DataFrame:
    """``digest, n_tokens`` for rows of ``digest, text``."""
    shared = texts.sparkSession.sparkContext.broadcast(data)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(library, shared.value)
        for batch in batches:
            counts = [count(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.mapInArrow(encode, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, cache: str, tokenizer_path: str, text_col: str = "text",
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """``docs`` without its text, with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``cache`` is a folder that all executors reach. ``normalise`` may bring texts together
    that the tokenizer can't tell apart, such as ``F.lower`` for one that ignores case; texts
    are digested and encoded in that form. NULL counts as the empty text, with 0 tokens.
    Repeated rows keep their own rows; an empty table gives an empty one. Existing
    columns called ``n_bytes`` or ``n_tokens`` are replaced.
    """
    spark, library = docs.sparkSession, library_of(tokenizer_path)
    with open(tokenizer_path, "rb") as file:
        data = file.read()
    folder = f"{cache}/{hashlib.sha256(f'{library} {version(library)} '.encode() + data).hexdigest()}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(normalise(text), 256)).alias("digest")
    others = [c for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens")]
    # Digests are read several times below, the texts that they stand for only once more.
    keyed = docs.select(digest, F.struct(*others, F.octet_length(text).cast("long").alias("n_bytes")).alias("row")).checkpoint()

    missing = keyed.select("digest").distinct().join(stored_counts(spark, folder), "digest", "left_anti").checkpoint()
    texts = docs.select(digest, normalise(text).alias("text"))
    few = missing.count() <= MOST_SHIPPED
    if few:
        texts = texts.join(F.broadcast(missing), "digest", "left_semi")
    # Copies meet within each task first, so a text that fills a third of the table is shuffled once per task.
    texts = texts.groupBy("digest").agg(F.any_value("text").alias("text"))
    if not few:
        texts = texts.join(missing, "digest", "left_semi")
    encode_texts(texts, library, data).write.parquet(f"{folder}/{uuid.uuid4().hex}")
    return keyed.join(stored_counts(spark, folder), "digest").select("row.*", "n_tokens")
