"""Near-duplicate detection by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments of 21 or 22 bits.  The perfect
binary Golay code assigns each 23-bit word to one codeword; a word and its
one-bit neighbours fall to six codewords at most.  If two fingerprints differ in
at most three bits, then either one segment is equal and another differs in at
most one bit, or all three differ in one bit each.  One side of the join
therefore offers each segment with the codeword of each other one, and the
three codewords; the other side does so for all one-bit neighbours too.  Keys
have 33 bits or more, so that few fingerprints meet by chance even in a very
large corpus.  The bit distance is then verified in the join itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.functions.materialize import checkpointed
from amlwatch.llm.tables import read

GENERATOR = 0b110001110101  # generator polynomial of the binary Golay code [23, 12, 7]
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
SHINGLE = 3
MAX_DISTANCE = 3


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Parity of each 12-bit message, and the error pattern of each syndrome."""
    parity = np.array([_remainder(m << 11) for m in range(1 << 12)], np.int64)
    errors = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[_remainder(pattern)] = pattern
    return parity, errors


PARITY, ERRORS = _decoder()


def codeword(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ ERRORS[PARITY[words >> 11] ^ (words & 0x7FF)]) >> 11


def _segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    bits = fingerprints.astype(np.int64).view(np.uint64)
    return [(bits >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]


#: The exact segment and the codeword of each key; the key of three codewords comes after these.
PAIRS = tuple(permutations(range(3), 2))


def home_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Seven keys for each fingerprint."""
    words = _segments(fingerprints)
    own = [codeword(s) for s in words]
    keys = [k << 40 | words[i] << 12 | own[j] for k, (i, j) in enumerate(PAIRS)]
    return np.stack([*keys, len(PAIRS) << 40 | own[0] << 24 | own[1] << 12 | own[2]], axis=1)


def near_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys under which all fingerprints within three bits are at home."""
    words, near = _segments(fingerprints), []
    for segment, (_, width) in zip(words, SEGMENTS, strict=True):
        flips = np.array([0, *(1 << b for b in range(width))], np.int64)
        found = np.sort(codeword(segment[:, None] ^ flips), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        near.append(-np.sort(-found, axis=1)[:, :6])
    rows, keys = [], []
    for k, (i, j) in enumerate(PAIRS):
        row, x = np.nonzero(near[j] >= 0)
        rows.append(row)
        keys.append(k << 40 | words[i][row] << 12 | near[j][row, x])
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    row, x, y, z = np.nonzero((a >= 0) & (b >= 0) & (c >= 0))
    rows.append(row)
    keys.append(len(PAIRS) << 40 | near[0][row, x] << 24 | near[1][row, y] << 12 | near[2][row, z])
    return np.concatenate(rows), np.concatenate(keys)


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of word shingles, as a signed integer; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts, ends, strict=False)], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with the long column ``fingerprint``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of("text"))


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, of node ids whose fingerprints differ in at most three bits.

    Takes one row (node, fingerprint) for each distinct fingerprint.
    """

    def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            keys = home_keys(x["fingerprint"].to_numpy())
            of = np.repeat(np.arange(len(x)), keys.shape[1])
            yield pd.DataFrame({"key": keys.ravel(), "b": x["node"].to_numpy()[of], "fb": x["fingerprint"].to_numpy()[of]})

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            rows, keys = near_keys(x["fingerprint"].to_numpy())
            yield pd.DataFrame({"key": keys, "a": x["node"].to_numpy()[rows], "fa": x["fingerprint"].to_numpy()[rows]})

    homes = fingerprints.mapInPandas(home, "key long, b long, fb long")
    nears = fingerprints.mapInPandas(near, "key long, a long, fa long")
    close = (F.col("a") > F.col("b")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= MAX_DISTANCE)
    return nears.join(homes, "key").where(close).select("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node reachable.

    Each round links every node to the smallest node near it, first from the
    side of the larger and then of the smaller neighbours, until nothing moves.
    """
    edges = checkpointed(edges.select("a", "b"))
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lower.select("a", "m"))
        edges = checkpointed(small.where("a > b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row; component_id is the smallest linked doc_id.

    Null and wordless texts have fingerprint 0 and are linked like any other.
    Equal fingerprints are one node, so exact copies never form pairs.  Rows
    without an id keep a null component unless they share a fingerprint.
    """
    prints = checkpointed(fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = components(links(nodes.where("node IS NOT NULL")))
    named = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return near_duplicates(read(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
