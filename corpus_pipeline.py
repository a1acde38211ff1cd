"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps, with their columns;
the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.llm.exact_copies import drop_exact_copies
from brook.llm.frames import freeze, tucked, untucked
from brook.llm.jobs import fitted_lexicon, word_tokenizer
from brook.llm.mixing import in_mixed_order, mixed_documents, plan_mix
from brook.llm.packing import pack_documents
from brook.llm.similar_texts import drop_similar
from brook.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, learned from ``labels``, lets pass."""
    return drop_toxic(docs, fitted_lexicon(spark, tables_dir))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return drop_similar(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Whole documents as often as the mix of their sources takes them, in random order."""
    rows = tucked(docs, "text", "doc_id", source="source")
    mixed = mixed_documents(plan_mix(rows, doc_id="id"), doc_id="id", whole=True)
    return in_mixed_order(mixed).select(*untucked(docs.columns, "text"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of 4096 tokens."""
    return pack_documents(docs, word_tokenizer(), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written to the shared checkpoint folder before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = freeze(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
