"""Encoding and decoding with a BPE tokenizer that splits texts at white space.

Such a tokenizer gives a word the same ids wherever it stands, so each distinct word needs
encoding only once. Spark splits and counts all words; the most frequent ones are encoded
in a job of their own and form the word table. Every text then takes its ids from the table
by the position of its words. The table has a fixed size, so it can go to every task, as
sorted hashes that take a fifth of a dictionary's memory. Words beyond it are so rare that
most stand only once in the corpus; they are encoded where they stand. Decoding looks up the
piece of each id.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.texts import as_bytes, chunks, offsets, sums
from touchline.session import staged
from touchline.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
# Most words in the table, and most bytes of one: about 20 MB in a worker.
TABLE_WORDS = 1 << 19
TABLE_WORD_BYTES = 64
STEPS_PER_DOUBLING = 8

ENCODED = "doc_id bigint, ids binary"
DECODED = f"{ENCODED}, text string"


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def tokenizer_of(content: str) -> Tokenizer:
    """The tokenizer of a JSON file's content, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words end to end, and the number of ids of each word."""
    found = [e.ids for e in tokenizer.encode_batch_fast([w.decode() for w in words],
                                                        add_special_tokens=False)]
    ids = np.fromiter((i for e in found for i in e), dtype=np.uint32)
    return ids, np.fromiter(map(len, found), dtype=np.int64, count=len(found))


class WordTable(NamedTuple):
    """Words with their ids, in the order of the words' hashes."""

    hashes: np.ndarray
    words: bytes
    word_starts: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the table; -1 for words that it doesn't have."""
        if not len(self.hashes):
            return np.full(len(words), -1)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        at[self.hashes[at] != hashes] = -1
        for i in np.flatnonzero(at >= 0):  # two words can share a hash
            if self.words[self.word_starts[at[i]]:self.word_starts[at[i] + 1]] != words[i]:
                at[i] = -1
        return at


def in_hash_order(words: list[bytes], ids: list[bytes]) -> WordTable:
    """The table of these words; of words that share a hash it keeps one."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes, order = np.unique(hashes, return_index=True)
    words, ids = [words[i] for i in order], [ids[i] for i in order]
    return WordTable(hashes, b"".join(words), offsets([len(w) for w in words]),
                     np.frombuffer(b"".join(ids), np.uint32),
                     np.array([len(i) // 4 for i in ids], dtype=np.int64))


def word_counts(docs: DataFrame) -> DataFrame:
    words = docs.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_table(docs: DataFrame, content: str, most: int = TABLE_WORDS) -> WordTable:
    """The most frequent words: all those above a count that at most ``most`` reach."""
    step = F.floor(F.log2("n") * STEPS_PER_DOUBLING).cast("int")
    counted = staged(word_counts(docs).where(
        (F.col("n") > 1) & (F.octet_length("word") <= TABLE_WORD_BYTES))
        .select("word", step.alias("step")), "word_counts")
    reached, least = 0, 0
    steps = counted.groupBy("step").agg(F.count(F.lit(1)).alias("words")).collect()  # under 500
    for row in sorted(steps, reverse=True):
        reached += row.words
        if reached > most:
            least = row.step + 1
            break

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = encode_words(tokenizer_of(content), batch.column("word").to_pylist())
            starts = offsets(sizes)
            yield pa.RecordBatch.from_pydict({
                "word": batch.column("word"),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, starts[1:])],
                                pa.binary())})

    frequent = counted.where(F.col("step") >= least).select(F.col("word").cast("binary"))
    table = frequent.mapInArrow(encode, "word binary, ids binary").toArrow()
    return in_hash_order(*(c.to_pylist() for c in table.columns))


def read_tokenizer(path: str | None) -> str:
    with open(path or tokenizer_path(), encoding="utf-8") as file:
        return file.read()


def encoder(docs: DataFrame, content: str, table_words: int):
    """A function for ``mapInArrow`` that turns (doc_id, text) into (doc_id, ids)."""
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, content, table_words))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value
        for part, texts in chunks(batches):
            words = [t.split() for t in texts]
            first = offsets([len(w) for w in words])
            own: dict[bytes, int] = {}  # the distinct words of this part, numbered
            number = np.fromiter((own.setdefault(w, len(own)) for ws in words for w in ws),
                                 dtype=np.int64, count=int(first[-1]))
            distinct = list(own)
            place = known.find(distinct)
            rare = np.flatnonzero(place < 0)
            place[rare] = len(known.sizes) + np.arange(len(rare))
            more, more_sizes = encode_words(tokenizer_of(content), [distinct[i] for i in rare])
            all_ids = np.concatenate((known.ids, more))
            all_sizes = np.concatenate((known.sizes, more_sizes))
            at = place[number]
            lengths = all_sizes[at]
            into = offsets(lengths)
            source = np.repeat(offsets(all_sizes)[at] - into[:-1], lengths) + np.arange(into[-1])
            out = all_ids[source].astype("<u4").tobytes()
            ends = offsets(sums(lengths, first)) * 4
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "ids": pa.array([out[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})

    return encode


def decoder(content: str):
    """A function for ``mapInArrow`` that adds the text to (doc_id, ids)."""
    if json.loads(content)["decoder"] is not None:
        raise ValueError("This tokenizer has a decoder; its pieces can't be joined one by one.")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = tokenizer_of(content)
        pieces = np.array([reader.id_to_token(i) for i in range(reader.get_vocab_size())], object)
        for part, ids in chunks(batches, "ids"):
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "ids": part.column("ids"),
                "text": pa.array([" ".join(pieces[np.frombuffer(i, "<u4")]) for i in ids],
                                 pa.string())})

    return decode


def with_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), as_bytes().alias("text"))


def encode_texts(docs: DataFrame, tokenizer: str | None = None,
                 table_words: int = TABLE_WORDS) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text).

    ``ids`` holds little-endian unsigned 32-bit integers, as the tokenizer of the JSON file
    ``tokenizer`` gives them for the whole text without added special tokens. A null or empty
    text has no ids; a null doc_id stays null; repeated rows are encoded alike; other columns
    are not read; an empty table gives an empty result.
    """
    encode = encoder(docs, read_tokenizer(tokenizer), table_words)
    return with_bytes(docs).mapInArrow(encode, ENCODED)


def decode_texts(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids, text) for rows of :func:`encode_texts`.

    A tokenizer without a decoder, the only kind accepted, puts a blank between pieces.
    """
    decode = decoder(read_tokenizer(tokenizer))
    return encoded.select("doc_id", "ids").mapInArrow(decode, DECODED)


def document_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded: number of ids, and digests of ids and text."""
    docs, content = read_table(spark, tables_dir, "documents"), read_tokenizer(None)
    encode, decode = encoder(docs, content, TABLE_WORDS), decoder(content)
    both = with_bytes(docs).mapInArrow(lambda batches: decode(encode(batches)), DECODED)
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
