"""Ranked lexical search for a set of queries over all documents.

Each task turns its documents into postings, block by block, and works through
a query's terms from the rarest to the most frequent.  Once the terms left
cannot lift a new document to the k-th best partial score, no accumulator is
created any more, and the remaining terms only update those that exist.  Scores
are exact, so the best of every task give the best of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amlwatch.llm.decontamination import words_of
from amlwatch.llm.tables import read

#: Queries are answered in blocks with so many different terms, which every task holds.
MAX_TERMS = 200_000
DOCUMENTS, WORDS = -1, -2  # in place of a term number


class Postings:
    """Where the terms of ``vocabulary`` occur in ``texts``, ordered by term."""

    def __init__(self, texts: pd.Series, vocabulary: dict[bytes, int]) -> None:
        get = vocabulary.get
        self.lengths, found = np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts):
            words = words_of(text)
            self.lengths[i] = len(words)
            ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
            found.append(ids[ids >= 0] * len(texts) + i)
        keys, self.times = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
        self.term, self.document = np.divmod(keys, max(1, len(texts)))


def statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> dict[int, int]:
    """Documents holding each term, with the number of documents that have words and of all words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, documents, words = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            found = Postings(batch["text"], vocabulary)
            holding += np.bincount(found.term, minlength=len(vocabulary))
            documents, words = documents + int((found.lengths > 0).sum()), words + int(found.lengths.sum())
        terms = np.flatnonzero(holding)
        yield pd.DataFrame({"term": [DOCUMENTS, WORDS, *terms], "n": [documents, words, *holding[terms]]})

    counted = docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in counted.collect()}


def accumulate(terms: list[int], starts: np.ndarray, document: np.ndarray, gain: np.ndarray, most: np.ndarray, rows: int, k: int, least: int) -> np.ndarray:
    """The score of every document of a block that can be among the best ``k``.

    ``terms`` come rarest first, ``most`` is each term's highest gain in the
    block, and ``least`` is the k-th best score of earlier blocks.
    """
    total = np.zeros(rows, np.int64)
    creating = True
    for term, bound in zip(terms, most[terms][::-1].cumsum()[::-1].tolist(), strict=True):
        if creating:
            kth = int(np.partition(total, -k)[-k]) if rows >= k else 0
            creating = bound >= max(kth, least)
        here = slice(starts[term], starts[term + 1])
        where, gains = document[here], gain[here]
        if not creating:
            known = total[where] > 0
            where, gains = where[known], gains[known]
        total[where] += gains
    return total


def _search(docs: DataFrame, queries: list[set[bytes]], k: int) -> DataFrame:
    """(query, missing, doc_id, score): the best ``k`` documents of every task for each query number."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    known = statistics(docs, vocabulary)
    documents, words = known.get(DOCUMENTS, 0), known.get(WORDS, 0)
    holding = [known.get(term, 0) for term in range(len(vocabulary))]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding], np.int64)
    rarest_first = [sorted((vocabulary[t] for t in query), key=lambda t: (holding[t], t)) for query in queries]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [np.zeros((3, 0), np.int64)] * len(queries)
        for batch in batches:
            found = Postings(batch["text"], vocabulary)
            if not len(found.term):
                continue
            # Python's integers cannot overflow, whatever the size of the corpus.
            length = np.array([10 + 90 * n * documents // words for n in found.lengths.tolist()], np.int64)
            gain = weight[found.term] * (10**9 * found.times // (1000 * found.times + 8 * length[found.document]))
            starts = np.searchsorted(found.term, np.arange(len(vocabulary) + 1))
            filled = np.flatnonzero(np.diff(starts))
            most = np.zeros(len(vocabulary), np.int64)
            most[filled] = np.maximum.reduceat(gain, starts[filled])
            ids = np.stack([batch["missing"].to_numpy(np.int64), batch["doc_id"].to_numpy(np.int64)])
            for query, terms in enumerate(rarest_first):
                earlier = best[query]
                least = int(earlier[0, -1]) if earlier.shape[1] == k else 1
                total = accumulate(terms, starts, found.document, gain, most, len(batch), k, least)
                new = np.flatnonzero(total >= least)
                if len(new):
                    both = np.concatenate([earlier, np.vstack([total[new], ids[:, new]])], axis=1)
                    best[query] = both[:, np.lexsort((both[2], both[1], -both[0]))[:k]]
        for query, (score, missing, doc_id) in enumerate(best):
            yield pd.DataFrame({"query": query, "missing": missing, "doc_id": doc_id, "score": score})

    rows = docs.select(F.col("doc_id").isNull().cast("int").alias("missing"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(scan, "query int, missing int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, max_terms: int = MAX_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents with a positive score for each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Terms count once
    for each query, and rows with the same item_id are one query.  Null and
    wordless texts match nothing.  Equal scores go by ascending doc_id, those
    without an id last, and repeated rows are ranked each.  Queries are read in
    blocks of about ``max_terms`` different terms, and each block scans all documents.
    """
    spark, item = docs.sparkSession, queries.schema["item_id"].dataType
    schema = f"query int, item_id {item.simpleString()}"

    def answer(block: list[tuple[object, set[bytes]]]) -> DataFrame:
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], schema)
        return _search(docs, [terms for _, terms in block], k).join(names, "query").drop("query")

    found = spark.createDataFrame([], f"missing int, doc_id long, score long, item_id {item.simpleString()}")
    block: list[tuple[object, set[bytes]]] = []
    for row in queries.groupBy("item_id").agg(F.collect_list("text").alias("texts")).toLocalIterator():
        block.append((row["item_id"], {w for text in row["texts"] for w in words_of(text)}))
        if sum(len(terms) for _, terms in block) >= max_terms:
            found, block = found.union(answer(block)), []
    if block:
        found = found.union(answer(block))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "missing", "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.when(F.col("missing") == 0, F.col("doc_id")).alias("doc_id"), "score")


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
