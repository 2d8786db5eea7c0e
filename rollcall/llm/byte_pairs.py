"""Encode texts with byte-level byte-pair merges and decode them again.

A word's symbols form a doubly linked list; a heap holds the possible merges
by rank. The best merge is taken first; entries whose symbols have changed in
the meantime are stale and skipped. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.batches import slices
from rollcall.llm.packing import read_tokenizer
from rollcall.sources.tables import read_table

# The published split pattern of byte-level vocabularies: contractions, letters,
# digits and other signs with a leading space, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_WORDS = 500_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in printable}
    for b in range(256):
        letters.setdefault(b, chr(256 + b - sum(p < b for p in printable)))
    return [letters[b] for b in range(256)]


class BytePairs(dict):
    """Ids of text segments under one vocabulary; the dictionary remembers those seen before."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        letters = byte_letters()
        self.single = [vocabulary[c] for c in letters]
        # A pair of ids in one number leads to its rank and merged id in one number.
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left] << 32 | vocabulary[right]] = \
                rank << 32 | vocabulary[left + right]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") \
            if self.added else None
        byte = {c: b for b, c in enumerate(letters)}
        strings = {i: bytes(map(byte.__getitem__, s)) for s, i in vocabulary.items()
                   if s not in self.added}
        strings |= {i: s.encode() for s, i in self.added.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        symbols = list(map(self.single.__getitem__, word))
        n = len(symbols)
        find = self.merges.get
        # An entry is rank, merged id and place in one number, so that equal pairs go left to right.
        heap = [m * n + i for i in range(n - 1) if (m := find(symbols[i] << 32 | symbols[i + 1]))]
        if not heap:
            return symbols
        heapify(heap)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        symbols.append(-1)
        while heap:
            m, i = divmod(heappop(heap), n)
            j = after[i]
            if symbols[i] < 0 or symbols[j] < 0 or find(symbols[i] << 32 | symbols[j]) != m:
                continue
            merged = symbols[i] = m & 0xFFFFFFFF
            symbols[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if m := find(merged << 32 | symbols[k]):
                    heappush(heap, m * n + i)
            h = before[i]
            if h >= 0 and (m := find(symbols[h] << 32 | merged)):
                heappush(heap, m * n + h)
        return [s for s in symbols if s >= 0]

    def split(self, text: str) -> list[int]:
        """Ids of any text, special tokens included."""
        ids = []
        for k, part in enumerate(self.special.split(text) if self.special else [text]):
            if k % 2:
                ids.append(self.added[part])
            else:
                for word in WORDS.findall(part):
                    ids += self.merge(word.encode())
        return ids

    def __missing__(self, segment: str) -> bytes | None:
        """Segments follow a space; a NUL in front says that this one follows a line break instead.

        None marks white space that a neighbouring segment could change.
        """
        if len(segment) > 2 and segment[-1] in ".," and segment[-2].isalpha():
            ids = self[segment[:-1]]
            if ids is not None:
                ids += self["\0" + segment[-1]]
            self[segment] = ids
            return ids
        text = segment[1:] if segment[:1] == "\0" else " " + segment
        if segment == "\n":
            text = segment
        elif not text.strip() or text[-1].isspace() or text[text[0] == " ":][:1].isspace() \
                or "\0" in text:
            self[segment] = None
            return None
        self[segment] = ids = array("i", self.split(text)).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
        if text:
            # Words never reach across a single space or line break between them.
            segments = ("\0" + text.replace("\n", " \n \0")).split(" ")
            parts = list(map(self.__getitem__, segments))
            if None not in parts:
                return np.frombuffer(b"".join(parts), np.int32)
        return np.array(self.split(text), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _byte_pairs(tokenizer_json: str) -> BytePairs:
    return BytePairs(tokenizer_json)


def encode_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its token ``ids`` and the text ``decoded`` from them.

    Whole texts are encoded; a null text counts as empty and has no ids.
    Repeated rows are encoded like any other row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(shared.value)
        for part in slices(batches, "text", 1 << 20):
            ids = [pairs.encode(t.as_py() or "") for t in part.column("text")]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.record_batch({
                "doc_id": part.column("doc_id").cast(pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(
                    np.concatenate(ids), pa.int32())),
                "decoded": pa.array([pairs.decode(x.tolist()) for x in ids], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        code, "doc_id long, ids array<int>, decoded string")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    coded = encode_decode(read_table(spark, root, "documents"), read_tokenizer("byte_bpe_50k.json"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
