"""Packing documents into fixed-length token sequences with few gaps.

Documents are tokenised once; only lengths and checksums are kept.  Pieces are
dealt by hash into groups of bounded size.  Each group is packed best-fit and
then improved by local search: pieces move or change places between underfull
sequences whenever that raises the sum of squared fills, until the emptiest
sequence dissolves or nothing improves.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from amlwatch.functions.materialize import checkpointed
from amlwatch.llm.tables import read

CAPACITY = 4096
END_OF_DOCUMENT = 1
GROUP_PIECES = 20_000
TEXTS_AT_ONCE = 1000
#: Letters that normalisation leaves as they are come before this one.
FIRST_MARK = "\u0300"


class WordEncoder:
    """Token ids as little-endian 32-bit bytes, remembering the words in use.

    For tokenizers that drop white space and case and split words from
    punctuation.  Words then encode independently, and those made of letters
    need neither normalising nor splitting, which takes most of the time.  Of
    the words met before, about ``remember`` to twice as many are kept: those
    met again outlive the others.
    """

    def __init__(self, path: str, remember: int = 150_000) -> None:
        self.tokenizer, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.ends = np.array([self.tokenizer.id_to_token(i).endswith("</w>") for i in range(self.tokenizer.get_vocab_size())])
        self.remember = remember
        self.known: dict[str, bytes] = {"": b""}
        self.earlier: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        plain = {word: word.lower() for word in words if word.isalpha()}
        if plain and max("".join(plain.values())) >= FIRST_MARK:
            plain = {word: low for word, low in plain.items() if max(low) < FIRST_MARK}
        listed = list(plain.values())
        found = self.letters.encode_batch_fast([" ".join(listed[i : i + 1000]) for i in range(0, len(listed), 1000)], add_special_tokens=False)
        ids = np.array([i for part in found for i in part.ids], "<u4")
        raw, start = ids.tobytes(), 0
        for word, end in zip(plain, (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), strict=True):
            self.known[word], start = raw[start:end], end
        others = list(words - plain.keys())
        for word, part in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = np.array(part.ids, "<u4").tobytes()

    def _recall(self, words: set[str]) -> set[str]:
        """The words never met, or forgotten."""
        missing = words - self.known.keys()
        again = missing & self.earlier.keys()
        self.known.update((word, self.earlier[word]) for word in again)
        return missing - again

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > self.remember:
            self.earlier, self.known = self.known, {"": b""}
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = self._recall(set().union(*split, {""}))
        ended = {word: stem for word in new if (stem := word.rstrip(".,;:!?")) != word and stem[-1:].isalpha()}
        self._learn(self._recall(set(ended.values()) | {word[len(stem) :] for word, stem in ended.items()}) | new - ended.keys())
        for word, stem in ended.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem) :]]
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for each document, its end token included.

    Null and empty texts are one piece that holds the end token alone.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b[i : i + TEXTS_AT_ONCE] for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            rows = []
            texts = [text or "" for text in batch["text"]]
            for doc_id, encoded in zip(batch["doc_id"], encoder(tokenizer_path).encode(texts), strict=True):
                ids = encoded + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")

def best_fit(lengths: list[int], capacity: int) -> np.ndarray:
    """The bin of each piece: longest first, each goes where it leaves the least room."""
    where = np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []
    bins = 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            free, where[i] = room.pop(at)
        else:
            free, where[i] = capacity, bins
            bins += 1
        if free > lengths[i]:
            insort(room, (free - lengths[i], int(where[i])))
    return where


def exchange(gifts: np.ndarray, returns: np.ndarray, room: np.ndarray) -> tuple[int, int] | None:
    """Which gift to give for which return, so that the most tokens move and fit; None if none can.

    ``room`` is the free room of each return's bin.
    """
    order = np.argsort(room + returns, kind="stable")
    reach = (room + returns)[order]
    # The smallest return among all bins that a gift of a given size fits into.
    least = np.minimum.accumulate(returns[order][::-1])[::-1]
    at = np.searchsorted(reach, gifts)
    moved = np.where(at < len(reach), gifts - least[np.minimum(at, len(reach) - 1)], 0)
    best = int(moved.argmax())
    if moved[best] <= 0:
        return None
    return best, int(order[at[best] + int(returns[order][at[best] :].argmin())])


def improve(where: np.ndarray, lengths: list[int], capacity: int) -> np.ndarray:
    """Fewer bins by local search between all underfull ones, until nothing improves.

    The emptiest bins give one or two pieces to fuller ones, for one piece or
    none in return.  Every such step raises the sum of squared fills.  The
    search ends early at a number of bins that no packing can go below.
    """
    sizes = np.array(lengths, np.int64)
    fill = np.bincount(where, sizes).astype(np.int64)
    least = max(-(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum()))
    improved = True
    while improved:
        improved = False
        for donor in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[donor] < capacity and (fill > 0).sum() > least:
                takers = (fill >= fill[donor]) & (fill < capacity)
                takers[donor] = False
                bins, there = np.flatnonzero(takers), np.flatnonzero(takers[where])
                if not len(bins):
                    break
                own = np.flatnonzero(where == donor)
                a, b = np.triu_indices(len(own))  # a piece with itself stands for that piece alone
                gifts = sizes[own[a]] + np.where(a == b, 0, sizes[own[b]])
                targets = np.concatenate([bins, where[there]])
                found = exchange(gifts, np.concatenate([np.zeros(len(bins), np.int64), sizes[there]]), capacity - fill[targets])
                if not found:
                    break
                gift, back = found
                if back >= len(bins):
                    where[there[back - len(bins)]] = donor
                where[[own[a[gift]], own[b[gift]]]] = targets[back]
                fill = np.bincount(where, sizes, len(fill)).astype(np.int64)
                improved = True
    return where


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset; no sequence holds more than ``capacity`` tokens.

    Takes rows with length from 1 to ``capacity``.  Repeated rows are packed
    like others; an empty table stays empty.
    """
    pieces = checkpointed(pieces.drop("sequence_id", "offset"))
    groups = -(-pieces.count() // group_pieces) or 1

    def place(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].tolist()
        where = improve(best_fit(lengths, capacity), lengths, capacity)
        rows = rows.drop(columns="_group").assign(sequence_id=key[0] << 32 | where)
        return rows.assign(offset=rows.groupby("sequence_id")["length"].cumsum() - rows["length"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"

    # Dealt by row number, so that rows with the same id are spread as well.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(place, schema)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return pack(token_pieces(read(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir)))
