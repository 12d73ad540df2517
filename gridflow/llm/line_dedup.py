"""Removal of passages that repeat across documents.

From every line the shortest passage of enough words that begins there, and the
shortest that ends there, get a rolling hash over their line hashes.  Any longer
passage is covered by such short ones, and they depend on content alone, so text put
in before a passage doesn't shift them.  A passage stays in the first document that
has the whole of it and is removed from all others, once the bytes behind equal
hashes have been compared.

Defined results: null and empty texts stay as they are; a text of which nothing
is left becomes empty; equal rows (same key, same text) count as one document
and are treated alike; text repeated only within a document stays; a column that
has the name of an output column is replaced.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import ensure_checkpoint_dir
from gridflow.llm.columns import without
from gridflow.sources.tables import read_table

LEAST_WORDS = 50
# Factor of the rolling hash, modulo 2**64, and its inverse.
FACTOR = 0x9E3779B97F4A7C17
INVERSE = pow(FACTOR, -1, 1 << 64)


def _passages(hashes: np.ndarray, words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, number of lines and hash of the shortest passages of enough
    words that begin or end at each line."""
    n, total = len(words), np.concatenate([[0], np.cumsum(words)])
    end = np.searchsorted(total, total[:-1] + least_words)
    start = np.searchsorted(total, total[1:] - least_words, "right") - 1
    begins, ends = np.flatnonzero(end <= n), np.flatnonzero(start >= 0)
    both = np.unique(np.concatenate([begins * (n + 1) + end[begins], start[ends] * (n + 1) + ends + 1]))
    a, b = both // (n + 1), both % (n + 1)
    power = lambda x: np.cumprod(np.array([1] + [x] * n, np.uint64), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes.astype(np.int64).view(np.uint64) * power(INVERSE)[:n], dtype=np.uint64)])
    return a, b - a, ((sums[b] - sums[a]) * power(FACTOR)[a]).view(np.int64)


def _shared_windows(docs: DataFrame, least_words: int) -> DataFrame:
    """For each document (``at``) its passages whose hash another one has too:
    ``shared``, an array of (pos, span, hash, first)."""
    def cut(hashes: pd.Series, words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_passages(h, w, least_words) for h, w in zip(hashes, words)], columns=["pos", "span", "hash"])

    lines = F.split("text", "\n")
    word_count = lambda line: F.size(F.filter(F.split(line, r"(?U)[\s\x1c-\x1f]+"), lambda word: word != ""))
    found = F.pandas_udf(cut, "pos array<int>, span array<int>, hash array<bigint>")(F.transform(lines, lambda line: F.xxhash64(line)), F.transform(lines, word_count))
    windows = (
        docs.where("text IS NOT NULL").select("key", "at", found.alias("w"))
        .select("key", "at", F.explode(F.arrays_zip("w.pos", "w.span", "w.hash")).alias("w")).select("key", "at", "w.pos", "w.span", "w.hash")
    )
    owner = F.struct(F.col("key").isNull().alias("unnamed"), "key", "at")
    several = windows.groupBy("hash").agg(F.min(owner).alias("least"), F.max(owner).alias("most")).where("least.at <> most.at")
    return (
        windows.join(several.select("hash", F.col("least.at").alias("owner")), "hash")
        .groupBy("at").agg(F.collect_list(F.struct("pos", "span", "hash", (F.col("at") == F.col("owner")).alias("first"))).alias("shared"))
    )


def _proven(shared: DataFrame, passages: DataFrame) -> DataFrame:
    """``repeats``, the place and length of the passages to remove from each document
    (``at``): those of ``shared`` that another has first, but for hashes that stand for
    different ``passages`` (hash, text)."""
    # each text is sent once for a hash, and only hashes are counted
    differ = passages.distinct().groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    later = shared.select("at", F.inline("shared")).where("NOT first")
    return later.join(differ, "hash", "left_anti").groupBy("at").agg(F.collect_list(F.struct("pos", "span")).alias("repeats"))


def _remove(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    """Texts without the lines of their repeated passages, and those lines' numbers."""
    kept, gone = [], []
    for text, passages in zip(texts, repeats):
        removed: list[int] = []
        if text is not None and passages is not None:
            lines = text.split("\n")
            inside = np.zeros(len(lines), bool)
            for p in passages:
                inside[p["pos"]:p["pos"] + p["span"]] = True
            removed = np.flatnonzero(inside).tolist()
            text = "\n".join(line for line, out in zip(lines, inside) if not out)
        kept.append(text)
        gone.append(removed)
    return pd.DataFrame({"text": kept, "removed_lines": gone})


def drop_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the passages that an earlier one has, and
    ``removed_lines``, the numbers (from 0) of the lines taken out of each."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = without(docs, "removed_lines")
    at = F.xxhash64(F.col(key), F.col(text))
    shared = _shared_windows(docs.select(F.col(key).alias("key"), at.alias("at"), F.col(text).alias("text")), least_words).checkpoint()

    # Texts are shuffled once: the comparison of passages and their removal read the
    # same columns in the same order, so that Spark reuses the exchange.
    texts = docs.select(at.alias("at"), F.col(text).alias("text")).groupBy("at").agg(F.first("text").alias("text"))
    lines = F.split("text", "\n")
    passages = texts.join(shared, "at").select(F.explode(
        F.transform("shared", lambda w: F.struct(w["hash"].alias("hash"), F.array_join(F.slice(lines, w["pos"] + 1, w["span"]), "\n").alias("text")))).alias("w")).select("w.*")
    # the other columns join before Python runs, as its output would be shuffled again
    rest = docs.select(at.alias("of"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("rest"))
    remove = F.pandas_udf(_remove, "text string, removed_lines array<int>")
    edited = texts.join(_proven(shared, passages), "at", "left").join(rest, F.col("at") == F.col("of")).select("rest", remove("text", "repeats").alias("edited"))
    return edited.select(*[F.col("edited.text").alias(c) if c == text else F.col("rest")[c].alias(c) for c in docs.columns], "edited.removed_lines")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier
    document has."""
    return drop_repeated_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
