"""Ranked search and exact deduplication against plain Python versions, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from amlwatch.llm import exact, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranking(docs, queries, k):
    terms = [(i, TERM.findall((text or "").translate(LOWER))) for i, text in docs]
    n, total = sum(bool(words) for _, words in terms), sum(len(words) for _, words in terms)
    holding = Counter(w for _, words in terms for w in set(words))
    for item, text in queries:
        scores = []
        for i, words in terms:
            counts, m = Counter(words), 10 + 90 * len(words) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
                for w in set(TERM.findall((text or "").translate(LOWER))) & counts.keys()
            )
            if score:
                scores.append((-score, i is None, i or 0))
        for rank, (score, missing, i) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, None if missing else i, -score


def test_ranking_equals_brute_force(spark):
    rng = random.Random(3)
    # Made-up texts of frequent and rare words, with copies that tie.
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 300}"
    docs = [(i, " ".join(word() for _ in range(rng.randint(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[i % 7][1].upper()) for i in range(60)] + [(None, docs[0][1]), (5000, None), (5001, ""), (5002, "?!"), (3, docs[3][1])]
    queries = [(i, " ".join(word() for _ in range(rng.randint(1, 12)))) for i in range(30)] + [(90, None), (91, "unheard"), (None, "w1 W2")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    items = spark.createDataFrame(queries, "item_id long, text string")
    want = Counter(ranking(docs, queries, 4))
    for max_terms in (search.MAX_TERMS, 20):
        assert Counter(tuple(r) for r in search.search(table, items, 4, max_terms).collect()) == want
    assert search.search(table.limit(0), items).count() == 0
    assert search.search(table, items.limit(0)).count() == 0


def marked(spark, folder, checkpoint, digest=exact.sha256):
    groups = exact.take_in(spark, folder, checkpoint, digest)
    return [tuple(r)[:4] for r in exact.mark_duplicates(spark.read.parquet(folder), groups, digest).collect()]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    return Counter((i, max((j for j in ids if j is not None), default=None), len(ids)) for ids in groups.values() for i in ids)


def test_duplicates_across_restarts_and_shared_digests(spark, workdir):
    # Made-up texts: copies in other case, nulls, an umlaut that keeps its case, repeated rows and a missing id.
    first = [(1, "Rain fell"), (2, "rain FELL"), (3, None), (4, ""), (5, "Über"), (6, "über"), (6, "über"), (None, "alone")]
    second = [(9, "RAIN fell"), (8, "new"), (0, "")]
    for name, digest in (("long", exact.sha256), ("short", lambda text: (F.length(text) % 2).cast("string"))):
        folder, checkpoint = f"{workdir}/{name}", f"{workdir}/{name}-state"
        seen = []
        for rows in (first, second):
            spark.createDataFrame(rows, "doc_id long, text string").repartition(2).write.mode("append").parquet(folder)
            seen += rows
            found = marked(spark, folder, checkpoint, digest)
            assert Counter(r[:3] for r in found) == expected(seen)
            assert sum(r[3] for r in found) == len({(text or "").translate(LOWER) for _, text in seen})
            assert all(r[0] == r[1] for r in found if r[3])
