"""Language identification by error-correcting output codes.

Every learned language has a codeword.  For each bit of the code a binary
classifier over hashed byte trigrams tells the languages whose bit is 1 from
the others; its weights are smoothed log-ratios of trigram shares, which follow
from one table of trigram counts by language.  A text gets a margin from each
classifier, and the codeword with the least loss against all margins, weighted
by how well each classifier separates the languages, names the language.  Texts
whose best codewords lie close together are flagged as ambiguous.

Defined results: a null text and one without any letter are ``und`` with score
0 and not ambiguous; with nothing to learn from, every text is ``und``; repeated
rows get the same answer; columns named like the output are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm.columns import without
from gridflow.llm.folds import held_out
from gridflow.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 15
# Letters and bytes above ASCII stand for themselves, all else for a space.
LETTERS = np.array([b if chr(b).isalpha() or b > 127 else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """languages: learned values; code: a row of -1 and 1 for each language;
    weights: a row of trigram weights for each bit; trust: of each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the lower-cased texts, end to end, and where each
    text's own begin.  A space at both ends gives every text at least one."""
    raw = [b"  " + t.lower().encode() + b" " for t in texts]
    b = LETTERS[np.frombuffer(b"".join(raw) + b"  ", np.uint8)]
    hashed = ((b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) & 0xFFFFFFFF) >> 17
    sizes = np.array([len(r) for r in raw])
    return hashed.astype(np.int64), np.cumsum(sizes) - sizes


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of n languages.  Up to 5 languages take every
    way to part them in two; more take 12 log2(n) pseudorandom ones."""
    if n <= 5:
        bits = [[(c >> k) & 1 for k in range(n)] for c in range(1, 2 ** max(n - 1, 1))]
        return 2 * np.array(bits).T.reshape(n, -1) - 1
    r = np.random.default_rng(n)
    columns = [r.permutation(np.arange(n) % 2) for _ in range(int(12 * np.log2(n)))]
    return 2 * np.array(columns).T - 1


def learn(docs: DataFrame, label: str = "lang", text: str = "text", key: str = "doc_id", most_docs: int = 30_000) -> LanguageModel:
    """Fit the model to labelled documents.  About ``most_docs`` of them are
    used, picked by a hash of their key: more change the trigram shares little.
    The driver receives one count for each language and trigram bucket."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")).where("text IS NOT NULL AND label IS NOT NULL")
    share = most_docs / max(most_docs, docs.count())
    docs = docs.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            for name, texts in frame.groupby("label")["text"]:
                for i in range(0, len(texts), 500):
                    seen = np.bincount(trigrams(texts.iloc[i:i + 500].tolist())[0], minlength=BUCKETS)
                    total[name] = total.get(name, 0) + seen
        for name, seen in total.items():
            at = np.flatnonzero(seen)
            yield pd.DataFrame({"label": name, "bucket": at, "n": seen[at]})

    counts = docs.mapInPandas(count, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["label"].unique())
    n = np.zeros((len(languages), BUCKETS))
    n[np.searchsorted(languages, counts["label"].to_numpy(str)) if len(counts) else [], counts["bucket"]] = counts["n"]
    shares = (n + 0.1) / (n + 0.1).sum(axis=1, keepdims=True)
    if len(languages) < 2:
        return LanguageModel(languages, np.ones((len(languages), 0)), np.zeros((0, BUCKETS)), np.zeros(0))
    code = codewords(len(languages))
    weights = np.array([np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in code.T])
    expected = (shares @ weights.T) * code  # each language's mean margin, positive on the right side
    trust = np.maximum(expected.min(axis=0), 1e-6)
    return LanguageModel(languages, code, weights / trust[:, None], trust / trust.sum())


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", ambiguous_below: float = 0.4) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the best codeword's share against all
    others, 0 to 1) and ``ambiguous`` (that share is under the bound)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = without(docs, "lang_pred", "score", "ambiguous")

    def judge(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        m = sent.value
        grams, starts = trigrams(texts)
        sizes = np.diff([*starts, len(grams)])
        margins = np.array([np.add.reduceat(w[grams], starts) / sizes for w in m.weights]).reshape(-1, len(texts)).T
        losses = np.log1p(np.exp(-4 * np.clip(margins, -3, 3)[:, None, :] * m.code)) @ m.trust
        odds = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)))
        return losses.argmin(axis=1), odds.max(axis=1) / odds.sum(axis=1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([*sent.value.languages, UNKNOWN], object)
        for frame in frames:
            for i in range(0, len(frame), 500):
                part = frame.iloc[i:i + 500]
                readable = np.array([t is not None and len(names) > 1 and any(map(str.isalpha, t)) for t in part[text]], bool)
                best, score = np.full(len(part), len(names) - 1), np.zeros(len(part))
                if readable.any():
                    best[readable], score[readable] = judge(part[text][readable].tolist())
                yield part.assign(lang_pred=names[best], score=score, ambiguous=readable & (score < ambiguous_below))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(run, f"{columns}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents
    outside the held-out third."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = learn(docs.where(~held_out("doc_id")))
    return identify(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model).drop("text")
