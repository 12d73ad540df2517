"""Packing of tokenised documents into training sequences of one length.

Every task encodes its documents and fills its own sequences, so nothing is
shuffled.  Whole sequences are cut off long documents; what remains waits in a pool.
For each sequence a subset-sum over the lengths in the pool, kept as the bits of one
integer, finds the set of remainders that leaves the least room, and is traced back
to how many of each length to take.  Room that no set can fill takes the beginning of
another remainder.  The last tokens of a task go into shorter sequences, whose
lengths are powers of two, so no sequence needs padding.

Defined results: a null or empty text is a document of the end token alone; repeated
rows are packed each; an empty table gives an empty result; other columns are left
out.  The same rows read in the same order give the same sequences again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridflow.llm.bpe import SPACE
from gridflow.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
LENGTH = 4096
END_ID = 2
# Tokens that wait for a fitting sequence, in sequences.
POOL = 64
# Words whose ids a Python worker remembers, in under 200 MB.
KNOWN_WORDS = 800_000
# Bytes of token ids in one batch of results.
BATCH_BYTES = 8_000_000

# Characters that Python's split takes for white space, but the tokenizer doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Marks that the tokenizer takes apart from the letter before them.
MARKS = ".,;:!?"


def closest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take, so that their sum comes as close to
    ``room`` as any set does without passing it."""
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        steps.append((length, reached))
        left, some = min(counts[length], room // length), 1
        while left:
            some = min(some, left)
            reached |= (reached << length * some) & ((2 << room) - 1)
            left, some = left - some, some * 2
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Pool:
    """Pieces (document, start, ids) that wait for a sequence, by their length."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[tuple]] = defaultdict(list)
        self.tokens = 0

    def add(self, doc: tuple, start: int, ids: np.ndarray) -> None:
        if len(ids):
            self.pieces[len(ids)].append((doc, start, ids))
            self.tokens += len(ids)

    def take(self, length: int) -> tuple:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
        self.tokens -= length
        return piece

    def sequence(self, room: int) -> Iterator[tuple]:
        """Pieces of ``room`` tokens together; the pool must hold as many."""
        longest = max((n for n in self.pieces if n <= room), default=0)
        if longest:
            yield self.take(longest)
            room -= longest
        for length, n in closest({n: len(p) for n, p in self.pieces.items()}, room).items():
            for _ in range(n):
                yield self.take(length)
                room -= length
        if room:
            doc, start, ids = self.take(max(self.pieces))
            self.add(doc, start + room, ids[room:])
            yield doc, start, ids[:room]


def sequences(documents: Iterable[tuple[tuple, np.ndarray]], length: int = LENGTH) -> Iterator[list[tuple]]:
    """Sequences as lists of pieces (document, start, ids), from (document, ids)."""
    pool = Pool()
    for doc, ids in documents:
        whole = len(ids) // length * length
        for start in range(0, whole, length):
            yield [(doc, start, ids[start:start + length])]
        pool.add(doc, whole, ids[whole:])
        while pool.tokens > POOL * length:
            yield list(pool.sequence(length))
    while pool.tokens:
        yield list(pool.sequence(min(length, 1 << pool.tokens.bit_length() - 1)))


class Encoder:
    """Token ids of texts.  No token crosses white space, case does not count, and
    marks after a letter stand alone, so each distinct word is encoded once, without
    the marks at its end.  Plain words go to the tokenizer's merges directly, as its
    normalisation and its split leave them whole."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.split = re.compile(f"[{SPACE}]+").split

    def words(self, text: str) -> list[str]:
        return self.split(text) if any(c in text for c in SEPARATORS) else text.split()

    def ids(self, word: str) -> list[int]:
        if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
            word = word.lower()
            return [t.id for t in self.merge(word if word.isascii() else self.bytes(word)[0][0])]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def part(self, word: str) -> bytes:
        if word not in self.parts:
            self.parts[word] = array("I", self.ids(word)).tobytes()
        return self.parts[word]

    def learn(self, words: Iterable[str]) -> None:
        """Remember the ids of new words."""
        for word in words:
            bare = word.rstrip(MARKS)
            bare = bare if bare[-1:].isalpha() else word
            self.known[word] = self.part(bare) + self.part(word[len(bare):]) if len(bare) < len(word) else self.part(bare)

    def __call__(self, texts: list[str | None], end: int) -> Iterator[np.ndarray]:
        texts = [self.words(t or "") for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
            self.parts.clear()
        self.learn(set(chain.from_iterable(texts)).difference(self.known))
        last = np.array([end], "<u4").tobytes()
        for words in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)) + last, "<u4")


@lru_cache(maxsize=2)
def _encoder(file: str) -> Encoder:
    """One encoder for each tokenizer and Python worker."""
    return Encoder(file)


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's file, from ``folder`` or $TOKENIZER_DIR.  It is read where
    the job is built and travels with the tasks (under 5 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: the key, ``start`` (ids of its document before it),
    ``token_ids`` (binary: little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset``, its place in that sequence.  Every document ends
    with the id ``end``."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField(key, docs.schema["key"].dataType), T.StructField("start", T.LongType()),
        T.StructField("token_ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(sent.value)
        kind = pa.null()

        def documents() -> Iterator[tuple[tuple, np.ndarray]]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("key").type
                for at in range(0, batch.num_rows, 256):
                    some = batch.slice(at, 256)
                    for name, ids in zip(some["key"].to_pylist(), encode(some["text"].to_pylist(), end)):
                        yield (name, len(ids)), ids

        def table(rows: list[tuple]) -> pa.RecordBatch:
            types = (kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema.names)

        first = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        size = 0
        for n, pieces in enumerate(sequences(documents(), length), first):
            offset = 0
            for (name, tokens), start, ids in pieces:
                rows.append((name, start, ids.tobytes(), tokens, n, offset))
                offset += len(ids)
            size += 4 * offset
            if size > BATCH_BYTES:
                yield table(rows)
                rows, size = [], 0
        if rows:
            yield table(rows)

    return docs.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document in its sequence, with a digest of its ids."""
    return pack(read_table(spark, sf_dir, "documents"), read_tokenizer()).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
