"""Pack documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces of power-of-two lengths, the longest
first: as many pieces of the full sequence length as fit, then the binary
digits of the rest. Every piece is a sequence of its own, so no sequence
crosses documents and none needs padding; batches are drawn from the bucket
of one length. Nothing is shuffled.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm.batches import slices
from rollcall.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
KNOWN_WORDS = 400_000

PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, offset long")


class WordTokens(dict):
    """Token ids of words, as little-endian unsigned 32-bit bytes, worked out once per word.

    For tokenizers that lower-case and never join text across white space.
    At most ``KNOWN_WORDS`` words are remembered between texts.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Control characters that only Python takes for white space, and letters
        # whose lower case depends on their neighbours.
        self.unusual = ["\x1c", "\x1d", "\x1e", "\x1f", "Σ", *added]

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ".," and word[-2].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha():
            ids = self._ids(self.tokenizer.model.tokenize(word))
        else:
            ids = b"".join(self._ids(self.tokenizer.model.tokenize(part))
                           for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word))
        self[word] = ids
        return ids

    @staticmethod
    def _ids(tokens) -> bytes:
        return b"".join(t.id.to_bytes(4, "little") for t in tokens)

    def encode(self, text: str) -> bytes:
        if not text.isascii() and not unicodedata.is_normalized("NFC", text) \
                or any(x in text for x in self.unusual):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join(i.to_bytes(4, "little") for i in ids)
        if len(self) > KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def _word_tokens(tokenizer_json: str) -> WordTokens:
    return WordTokens(tokenizer_json)


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths that add up to ``tokens``: full sequences, then falling powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_json: str, longest: int = SEQUENCE_TOKENS,
         end_id: int = END_ID) -> DataFrame:
    """Training sequences of ``docs`` (``doc_id``, ``text``), one row per piece.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers,
    ``length`` is the bucket to batch by. A null or empty text is the end id
    alone; rows that repeat a document are packed again under sequence ids of
    their own. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the sequence length must be a power of two, not {longest}")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(shared.value)
        for part in slices(batches, "text"):
            ids, starts, lengths, tokens, totals = [], [], [], [], []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                data = words.encode(text.as_py() or "") + end
                at = 0
                for length in piece_lengths(len(data) // 4, longest):
                    ids.append(doc_id)
                    starts.append(at)
                    lengths.append(length)
                    tokens.append(data[4 * at:4 * (at + length)])
                    totals.append(len(data) // 4)
                    at += length
            yield pa.record_batch({
                "doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "tokens": pa.array(tokens, pa.binary()),
                "doc_tokens": pa.array(totals, pa.int64())})

    schema = PIECES[:PIECES.index(", sequence_id")]
    return (docs.select("doc_id", "text").mapInArrow(cut, schema)
            .withColumns({"sequence_id": F.monotonically_increasing_id(),
                          "offset": F.lit(0).cast("long")}))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with a checksum of its token ids, for loaders to verify."""
    pieces = pack(read_table(spark, root, "documents"), read_tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
