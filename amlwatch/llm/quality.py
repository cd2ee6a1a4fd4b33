"""Document quality by histogram gradient-boosted trees over text statistics.

Trees are grown on a bounded sample of labelled rows and flattened into arrays.
Scoring walks all trees for a whole batch of documents at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.llm.language import held_out
from amlwatch.llm.tables import read

THRESHOLD = 0.3


def _class(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


CLASSES = np.stack(
    [
        _class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _class(b"0123456789"),
        _class(b"#*$%&|<>{}[]=_~^\\/@+"),
        _class(b"!?"),
        _class(b".,;:"),
        np.arange(256) >= 0x80,
        _class(b"\n"),
    ],
    axis=1,
).astype(float)


def statistics(text: str | None) -> list[float]:
    """Shares of character classes, and how long, varied and repetitive words and lines are."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * (len(CLASSES[0]) + 8)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ CLASSES / len(raw)
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        *shares.tolist(),
        float(np.log1p(len(words))),
        len(raw) / len(words),
        len(counts) / len(words),
        max(counts.values()) / len(words),
        pairs / max(1, len(words) - 1),
        len(set(lines)) / len(lines),
        len(words) / len(lines),
        sum(n for w, n in counts.items() if len(w) <= 3) / len(words),
    ]


@dataclass
class Trees:
    """Complete binary trees as arrays: row t holds tree t, node n has children 2n+1 and 2n+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Boosted trees for 0/1 labels ``y``; without both labels, a constant score."""
    share = float(np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999))
    inner = (1 << depth) - 1
    grown = Trees(float(np.log(share / (1 - share))), *(np.zeros((0, n), t) for n, t in ((inner, np.int64), (inner, float), (inner + 1, float))))
    if len(np.unique(y)) < 2:
        return grown
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)], axis=1)
    score, built = np.full(len(y), grown.base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f, e in enumerate(edges):
                cell = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, curve))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain[:, len(e) :] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best[better], cut[better] = gain[np.arange(width), at][better], at[better]
                feature[first : first + width][better] = f
                threshold[first : first + width][better] = e[at[better]] if len(e) else np.inf
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node - first])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        score += value[leaf]
        built.append((feature, threshold, value))
    return Trees(grown.base, *(np.stack(part) for part in zip(*built, strict=True)))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Trees from the texts of ``docs`` and the 0/1 column quality of ``labels``, joined on doc_id.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of the
    id.  Null labels are left out; without any label every score is 0.5.
    """
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, max_rows / max(1, labels.count()))
    point = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 20)) / float(1 << 20)
    sample = F.broadcast(labels.where(point < share))  # bounded by max_rows

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "quality", of("text").alias("x")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"]))
    return grow(np.array([r["x"] for r in rows]), np.array([r["quality"] for r in rows], float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality from the whole text.

    Null and wordless texts score like a text whose statistics are all zero.
    An input column named score is replaced.
    """

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.predict(np.array([statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    # Spark would otherwise repeat the work for a filter on its result.
    return docs.withColumn("score", judge.asNondeterministic()("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the rows is held out of learning."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    trees = learn_quality(docs, read(spark, tables_dir, "labels").where(~held_out(5, 0)))
    return score_quality(docs, trees).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
