"""Token counts of texts, kept in a cache so that no text is ever encoded twice.

The cache is a Parquet folder of (tokenizer digest, content digest, n_tokens). A run looks
the digests of its distinct texts up there, encodes only those that are missing, and appends
their counts. Texts whose counts are stored stay where they are.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.filters import likely_rows
from touchline.llm.texts import as_bytes, chunks
from touchline.llm.word_bpe import tokenizer_of, tokenizer_path
from touchline.session import fresh_store, staged
from touchline.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 1024
CACHE = "tokenizer string, content binary, n_tokens bigint"

# How byte-level tokenizers split a text before merging bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def by_tokenizers(content: bytes, texts: list[str]) -> list[int]:
    tokenizer = tokenizer_of(content.decode())
    return list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)))


@lru_cache(maxsize=2)
def counter(content: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, for the content of a tokenizer file.

    Plain byte-level BPE files run on tiktoken, which gives the same tokens several times
    faster; its ranks are the ids of the vocabulary. Texts that it can't split, such as a
    million blanks in a row, and other JSON files run on tokenizers, and all else on
    sentencepiece.
    """
    if not content.startswith(b"{"):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: list(map(len, model.encode(texts, num_threads=1)))
    spec = json.loads(content)
    splits = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    before, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
    if (spec["model"]["type"] == "BPE" and not spec["normalizer"] and splits.items() <= before.items()
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
        special, letters = {t["content"]: t["id"] for t in added}, byte_letters()
        ranks = {bytes(letters[c] for c in piece): i
                 for piece, i in spec["model"]["vocab"].items() if piece not in special}
        encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks,
                                     special_tokens=special)

        def count(text: str) -> int:
            try:
                return len(encoding.encode(text, allowed_special="all"))
            except ValueError:  # its pattern matcher ran out of stack
                return by_tokenizers(content, [text])[0]

        return lambda texts: list(map(count, texts))
    return lambda texts: by_tokenizers(content, texts)


def count_tokens(docs: DataFrame, cache_dir: str, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text).

    Counts are those of the library for the tokenizer file, without added special tokens;
    special strings inside a text count as the library takes them by default. Texts that
    are missing in the cache folder ``cache_dir`` are encoded once each and appended.

    A null text counts as the empty one, 0 tokens; a null doc_id stays null; repeated rows
    each get their count; other columns are not read; an empty table gives an empty result.
    """
    with open(tokenizer or tokenizer_path(TOKENIZER), "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([], CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache_dir)

    def stored() -> DataFrame:
        """The counts of this tokenizer; two runs at once may have appended the same text."""
        cache = spark.read.schema(CACHE).parquet(cache_dir)
        return cache.where(F.col("tokenizer") == version).groupBy("content").agg(
            F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(content)
        for part, texts in chunks(batches):
            yield pa.RecordBatch.from_pydict({
                "content": part.column("content"),
                "n_tokens": pa.array(count([t.decode() for t in texts]), pa.int64())})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), as_bytes().alias("text")) \
        .withColumn("content", F.unhex(F.sha2("text", 256)))
    keys = staged(rows.select("doc_id", "content",
                              F.octet_length("text").cast("bigint").alias("n_bytes")),
                  "content_digests")
    missing = staged(keys.select("content").distinct().join(stored(), "content", "left_anti"),
                     "missing_counts")
    # the cache is asked with digests; only texts that it lacks are moved
    texts = likely_rows(rows.select("content", "text"), missing, ["content"]) \
        .dropDuplicates(["content"]).join(missing, "content", "left_semi")
    texts.mapInArrow(encode, "content binary, n_tokens bigint") \
        .select(F.lit(version).alias("tokenizer"), "content", "n_tokens") \
        .write.mode("append").partitionBy("tokenizer").parquet(cache_dir)
    counts = staged(keys.select("content").distinct().join(stored(), "content"), "token_counts")
    return keys.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str,
                          cache_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1,024 tokens.

    Without ``cache_dir`` the run starts a cache of its own.
    """
    cache_dir = cache_dir or fresh_store(spark, "token_cache")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
