"""Document quality by a regularised quadratic discriminant.

One pass over the whole texts turns each document into a short vector of
transformed statistics, which is checkpointed; all later steps read only these
vectors.  Each class has its own mean and its own covariance, shrunk towards
the pooled one and towards its diagonal.  The score compares the two Gaussian
log-densities, whose Mahalanobis terms use Cholesky factors computed once.

Defined results: a null text is scored like an empty one; documents labelled
both ways teach nothing; where a class has no examples, the score is the share
of the other's labels, smoothed; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import ensure_checkpoint_dir
from gridflow.llm.columns import without
from gridflow.llm.folds import held_out
from gridflow.sources.tables import read_table

LOWER, UPPER, DIGIT, SPACE, STOP, OTHER = range(6)


def _kind(b: int) -> int:
    c = chr(b)
    return (LOWER if b > 127 or c.islower() else UPPER if c.isupper() else DIGIT if c.isdigit()
            else SPACE if c.isspace() else STOP if c in ".,;:'\"?-" else OTHER)


KINDS = np.array([_kind(b) for b in range(256)], np.uint8)


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text.  Shares go through a square root,
    counts through a logarithm, which brings them closer to normal."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    kinds = np.bincount(KINDS[np.frombuffer(text.encode(), np.uint8)], minlength=6)
    visible = max(int(kinds.sum() - kinds[SPACE]), 1)
    distinct = len(set(words))
    shares = [
        kinds[UPPER] / visible, kinds[DIGIT] / visible, kinds[STOP] / visible, kinds[OTHER] / visible,
        sum(map(eq, words, words[1:])) / n,          # words said twice in a row
        1 - len(set(lines)) / len(lines),            # repeated lines
        sum(map(str.isupper, words)) / n,            # words in capitals
        sum(not w[-1].isalnum() for w in words) / n,  # words that end in a sign
    ]
    return [
        float(np.log1p(len(words))),
        float(np.log(visible / n)),
        float(np.log1p(distinct) / np.log1p(n)),
        float(np.log1p(n / len(lines))),
        *np.sqrt(shares).tolist(),
    ]


SIZE = len(statistics(""))


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1) the mean, the inverse Cholesky factor of its covariance
    and the constant of its log-density; ``share`` is class 1's of the labels."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray
    share: float


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text of every document by its ``statistics``."""
    docs = without(docs, "statistics") if text != "statistics" else docs
    rest = [f for f in docs.schema if f.name != text]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[[f.name for f in rest]].assign(statistics=[statistics(t) for t in frame[text]])

    return docs.mapInPandas(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "statistics array<double>"]))


def learn(measured: DataFrame, label: str = "quality", shrink: float = 0.1) -> QualityModel:
    """Fit both classes to measured rows with a 0/1 label.  Each task sends its
    sums, added up by Spark; the driver gets one row for each class and term."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, 1 + SIZE, 1 + SIZE))
        for frame in frames:
            for k in (0, 1):
                if len(own := frame["statistics"][frame["label"] == k]):
                    x = np.column_stack([np.ones(len(own)), np.stack(own.to_numpy())])
                    sums[k] += x.T @ x
        at = np.flatnonzero(sums)
        yield pd.DataFrame({"at": at, "value": sums.ravel()[at]})

    rows = measured.select("statistics", F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    got = rows.mapInPandas(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros(2 * (1 + SIZE) ** 2)
    sums[got["at"]] = got["value"]
    sums = sums.reshape(2, 1 + SIZE, 1 + SIZE)
    n = sums[:, 0, 0]
    share = float((n[1] + 1) / (n.sum() + 2))
    if n.min() < 2:
        return QualityModel(np.zeros((0, SIZE)), np.zeros((0, SIZE, SIZE)), np.zeros(0), share)
    means = sums[:, 0, 1:] / n[:, None]
    own = sums[:, 1:, 1:] / n[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(n / n.sum(), own, axes=1)
    factors, constants = [], []
    for k in (0, 1):
        s = (1 - shrink) * own[k] + shrink * (pooled + np.diag(np.diag(pooled))) / 2 + 1e-6 * np.eye(SIZE)
        factor = np.linalg.cholesky(s)
        factors.append(np.linalg.inv(factor))
        constants.append(np.log(n[k] / n.sum()) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(factors), np.array(constants), share)


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``statistics`` by ``score`` (0 to 1, higher: class 1 likelier)
    and ``predicted`` (1 from 0.5 on)."""
    measured = without(measured, "score", "predicted")
    rest = [f for f in measured.schema if f.name != "statistics"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            p = np.full(len(frame), model.share)
            if len(model.means) and len(frame):
                x = np.stack(frame["statistics"].to_numpy())
                density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(model.means, model.factors, model.constants)]
                p = 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700) / SIZE))
            yield frame[[f.name for f in rest]].assign(score=p, predicted=(p >= 0.5).astype("int32"))

    return measured.mapInPandas(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "score double, predicted int"]))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled documents
    outside the held-out third."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    measured = measure(docs).checkpoint()
    labels = (
        read_table(spark, sf_dir, "labels").where(F.col("quality").isin(0, 1) & ~held_out("doc_id"))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    )
    model = learn(measured.join(labels, "doc_id"))
    return score(measured.withColumn("held_out", held_out("doc_id")), model)
