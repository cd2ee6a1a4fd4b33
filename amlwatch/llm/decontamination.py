"""Benchmark decontamination by a broadcast set of word windows.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower
case.  Every window of ten successive benchmark words is looked up in the
documents; an item with fewer words is one window.  Rolling hashes find
candidate places and the words themselves confirm them.  Benchmarks that are too
large for every task to hold are scanned in parts.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.functions.materialize import checkpointed
from amlwatch.llm.tables import read

WINDOW = 10
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")  # as written, A-Z included
_KEEP = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of benchmark text that a task holds at once.
PART_BYTES = 16 << 20
MARKS = "struct<n_words: long, n_hit: long, item_ids: array<string>, bits: binary>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_KEEP).split()


def same_words(a: np.ndarray, at: np.ndarray, b: np.ndarray, there: np.ndarray, length: int) -> np.ndarray:
    """Whether the windows of ``a`` at some places equal those of ``b`` at others, pair by pair."""
    same = np.ones(len(at), bool)
    for j in range(length):
        same &= a[at + j] == b[there + j]
    return same


def rolling(ids: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` ids."""
    n = len(ids) - length + 1
    hashes = np.zeros(max(n, 0), np.uint64)
    for i in range(length if n > 0 else 0):
        hashes = hashes * _FACTOR + ids[i : i + n]
    return hashes


class Windows:
    """The benchmark's windows, ready for lookup.

    The texts are held once, as word numbers.  For each window length there are
    sorted hashes of the distinct windows, a place where each of them stands, and
    the items it occurs in.  That takes about 30 bytes for each benchmark word.
    """

    def __init__(self, items: list[tuple[int, str | None]], window: int = WINDOW) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        texts = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], np.uint32) for _, text in items]
        self.words = np.concatenate([*texts, np.zeros(0, np.uint32)])
        starts = np.cumsum([0, *map(len, texts)])
        by_length = defaultdict(list)
        for owner, text in enumerate(texts):
            if len(text):
                by_length[min(window, len(text))].append(owner)
        self.tables = {length: self._table(length, owners, starts) for length, owners in by_length.items()}

    def _table(self, length: int, owners: list[int], starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hash and place of each distinct window, and where its items start in a list of owners."""
        spans = [np.arange(starts[owner], starts[owner + 1] - length + 1) for owner in owners]
        places, owner = np.concatenate(spans), np.repeat(owners, [len(span) for span in spans])
        hashes = rolling(self.words, length)[places]
        order = np.lexsort((owner, hashes))
        hashes, places, owner = hashes[order], places[order], owner[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | ~same_words(self.words, places[1:], self.words, places[:-1], length))
        kept = new | np.append(True, owner[1:] != owner[:-1])  # an item may repeat a window
        first = np.flatnonzero(new[kept])
        return hashes[new], places[new].astype(np.uint32), np.append(first, kept.sum()).astype(np.uint32), owner[kept].astype(np.uint32)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie in an occurring window, and the items whose windows occur."""
        get = self.vocabulary.get
        ids = np.fromiter((get(w, 0) for w in words), np.uint32, len(words))
        hit, owners = np.zeros(len(words), bool), set()
        for length, (known, places, first, owner) in self.tables.items():
            hashes = rolling(ids, length)
            at = np.searchsorted(known, hashes)
            here = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == hashes)
            at = at[here]
            while len(here):
                same = same_words(self.words, places[at], ids, here, length)
                for j in range(length):
                    hit[here[same] + j] = True
                for window in np.unique(at[same]).tolist():
                    owners.update(owner[first[window] : first[window + 1]].tolist())
                at = at + 1  # other windows with the same hash
                more = known[np.minimum(at, len(known) - 1)] == hashes[here]
                more &= at < len(known)
                here, at = here[more], at[more]
        return hit, {self.items[owner] for owner in owners}


def without(text: str, hit: np.ndarray) -> str:
    """``text`` without its hit words and what stands between successive ones."""
    spans = [m.span() for m in WORD.finditer(text)]
    kept, at, i = [], 0, 0
    while i < len(spans):
        if hit[i]:
            kept.append(text[at : spans[i][0]])
            while i + 1 < len(spans) and hit[i + 1]:
                i += 1
            at = spans[i][1]
        i += 1
    return "".join([*kept, text[at:]])


def remove_hits(text: str, windows: Windows) -> str:
    """``text`` without its hit words, repeated until no window occurs across the gaps."""
    while True:
        hit, _ = windows.find(words_of(text))
        if not hit.any():
            return text
        text = without(text, hit)


def find_contamination(docs: DataFrame, windows: Windows, clean: bool = False) -> DataFrame:
    """``docs`` with n_words, n_hit and item_ids, sorted as strings; with ``clean``, also clean_text.

    Null and wordless texts have no words and no hits.  Input columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    fields = "n_words long, n_hit long, item_ids array<string>, clean_text string"

    @F.pandas_udf(fields)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            words = words_of(text)
            hit, items = shared.value.find(words)
            cleaned = remove_hits(text, shared.value) if clean and items else text if clean else None
            found.append((len(words), int(hit.sum()), sorted(map(str, items)), cleaned))
        return pd.DataFrame(found, columns=["n_words", "n_hit", "item_ids", "clean_text"])

    names = ["n_words", "n_hit", "item_ids", *["clean_text"] * clean]
    # Spark would otherwise repeat the work for a filter on its result.
    return docs.drop(*names).withColumn("_scan", scan.asNondeterministic()("text")).withColumns({n: F.col(f"_scan.{n}") for n in names}).drop("_scan")


def _mark(docs: DataFrame, text: str, marks: str, windows: Windows) -> DataFrame:
    """``docs`` with the hits of more windows added to the column ``marks``."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    @F.pandas_udf(MARKS)
    def scan(texts: pd.Series, bits: pd.Series, items: pd.Series) -> pd.DataFrame:
        found = []
        for text, earlier, known in zip(texts, bits, items, strict=True):
            words = words_of(text)
            hit, more = shared.value.find(words)
            if earlier is not None:
                hit |= np.unpackbits(np.frombuffer(earlier, np.uint8), count=len(words)).astype(bool)
            known = set() if known is None else set(known)
            found.append((len(words), int(hit.sum()), sorted(known.union(map(str, more))), np.packbits(hit).tobytes()))
        return pd.DataFrame(found, columns=["n_words", "n_hit", "item_ids", "bits"])

    return docs.withColumn(marks, scan.asNondeterministic()(text, f"{marks}.bits", f"{marks}.item_ids"))


def _cut(texts: pd.Series, bits: pd.Series) -> pd.Series:
    """Texts without the words that are marked as hit."""
    marked = [np.unpackbits(np.frombuffer(b, np.uint8)) for b in bits]
    return pd.Series([without(text, hit) if hit.any() else text for text, hit in zip(texts, marked, strict=True)], dtype=object)


def scan_benchmark(docs: DataFrame, benchmark: DataFrame, clean: bool = False, part_bytes: int = PART_BYTES) -> DataFrame:
    """What ``find_contamination`` gives for the windows of all (item_id, text) rows of ``benchmark``.

    Tasks hold at most about ``part_bytes`` of benchmark text, or its longest
    item.  A larger benchmark is scanned in parts, one after another; each part
    adds its hits to those of the earlier ones, so the result is the same.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // part_bytes) or 1
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))

    def windows(part: int) -> Windows:
        return Windows([(r["item_id"], r["text"]) for r in benchmark.where(part_of == part).select("item_id", "text").collect()])

    if parts == 1:
        return find_contamination(docs, windows(0), clean)

    def marked(rows: DataFrame, text: str, marks: str) -> DataFrame:
        rows = rows.withColumn(marks, F.lit(None).cast(MARKS))
        for part in range(parts):  # written in between, so that no worker holds two parts
            rows = checkpointed(_mark(rows, text, marks, windows(part)))
        return rows

    names = ["n_words", "n_hit", "item_ids"]
    found = marked(docs.drop(*names, *["clean_text"] * clean), "text", "_marks")
    if clean:
        cut_hits = F.pandas_udf(_cut, "string")
        found = found.withColumns({"clean_text": F.col("text"), "_left": F.col("_marks")})
        while not found.where("_left.n_hit > 0").isEmpty():  # until no window occurs across the gaps
            hit = F.col("_left.n_hit") > 0
            cut = F.when(hit, cut_hits(F.when(hit, F.col("clean_text")).otherwise(""), F.col("_left.bits"))).otherwise(F.col("clean_text"))
            found = found.withColumns({"clean_text": cut, "_again": F.when(hit, cut)})
            found = marked(found.drop("_left"), "_again", "_left").drop("_again")
        found = found.drop("_left")
    return found.withColumns({n: F.col(f"_marks.{n}") for n in names}).drop("_marks")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_benchmark(docs, read(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
