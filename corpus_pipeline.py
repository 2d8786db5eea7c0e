"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, and is written to
the shared folder before the next one reads it, so a lost executor never sends
the run back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.boilerplate import remove_boilerplate
from rollcall.llm.near_copies import remove_near_copies
from rollcall.llm.packing import pack, read_tokenizer
from rollcall.llm.passages import remove_repeated_passages
from rollcall.llm.quality import poor_labels, remove_poor
from rollcall.llm.tables import stored
from rollcall.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return remove_poor(docs, poor_labels(spark, sf_dir))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites share."""
    return remove_boilerplate(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return remove_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has too."""
    return remove_repeated_passages(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and cut them into training sequences."""
    return pack(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_near_copies),
    ("passage deduplication", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
