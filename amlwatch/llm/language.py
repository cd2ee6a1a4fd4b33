"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams by rank.  A document
gets the language whose profile its own most frequent n-grams are least out of
place in.  Profiles are learned from a bounded sample of labelled rows for each
language; every document is scored on its whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amlwatch.llm.tables import read

PROFILE_SIZE = 400
UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
CHUNK = 1 << 20


def _count(piece: str) -> tuple[np.ndarray, np.ndarray]:
    letters = np.frombuffer(f" {NOT_LETTERS.sub(' ', piece.lower()).strip()} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    pairs = letters[:-1] << 21 | letters[1:]
    triples = pairs[:-1] << 21 | letters[2:]
    inner = letters[1:-1] != 32
    return np.unique(np.concatenate((letters[1:-1][inner], pairs, triples[inner])), return_counts=True)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 letters as packed code points, and their counts.

    Long texts are counted piece by piece, to bound memory.
    """
    parts = [_count(text[i : i + CHUNK]) for i in range(0, max(1, len(text)), CHUNK)]
    if len(parts) == 1:
        return parts[0]
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def learn_profiles(
    labelled: DataFrame, rows_per_language: int = 2000, size: int = PROFILE_SIZE, max_languages: int = 1000
) -> dict[str, list[int]]:
    """Each language's n-grams by rank, from (doc_id, text, lang) rows.

    Null texts and languages are left out.  About ``rows_per_language`` rows of
    each language are taken by a hash of the id.  More than ``max_languages``
    distinct labels raise an error, because the profiles are sent to every task.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    totals = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(totals) > max_languages:
        raise ValueError(f"more than {max_languages} language labels")
    if not totals:
        return {}
    share = F.create_map(*[F.lit(x) for r in totals for x in (r["lang"], min(1.0, rows_per_language / r["count"]))])
    point = F.pmod(F.xxhash64("doc_id", F.lit("profile")), F.lit(1 << 20)) / float(1 << 20)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                keys, counts = ngrams("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": keys, "n": counts})

    grams = labelled.where(point < share[F.col("lang")]).select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.select("lang", "rank", "gram").collect()):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, one minus the mean relative displacement.

    Texts that are null or hold no letter get ``und`` and score 0, as does
    everything when there are no profiles.  Equal distances go to the
    alphabetically first language.  Input columns of these names are replaced.
    """
    langs = sorted(profiles)
    vocabulary = np.unique(np.array([g for lang in langs for g in profiles[lang]], np.int64))
    ranks = np.full((len(langs), len(vocabulary) + 1), size, np.int64)
    for i, lang in enumerate(langs):
        ranks[i, np.searchsorted(vocabulary, profiles[lang])] = np.arange(len(profiles[lang]))

    def best(text: str | None) -> tuple[str, float]:
        keys, counts = ngrams(text or "")
        own = keys[np.argsort(-counts, kind="stable")[:size]]
        if not langs or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        at = np.searchsorted(vocabulary, own)
        at[vocabulary[np.minimum(at, len(vocabulary) - 1)] != own] = len(vocabulary)
        known = ranks[:, at]
        distance = np.where(known == size, size, np.abs(known - np.arange(len(own)))).sum(axis=1)
        i = int(distance.argmin())
        return langs[i], 1.0 - float(distance[i]) / (size * len(own))

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(t) for t in texts], columns=["lang_pred", "score"])

    # Spark would otherwise repeat the work for a filter on its result.
    judged = docs.drop("lang_pred", "score").withColumn("_judged", judge.asNondeterministic()("text"))
    return judged.withColumns({"lang_pred": F.col("_judged.lang_pred"), "score": F.col("_judged.score")}).drop("_judged")


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the rows is held out of learning."""
    docs = read(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out(3, 1)))
    rows = docs.select("doc_id", "text", held_out(3, 1).alias("held_out"))
    return identify_language(rows, profiles).select("doc_id", "held_out", "lang_pred", "score")
