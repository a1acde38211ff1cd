"""Jobs that apply the operators of this package to a folder of tables.

Each takes ``(spark, tables_dir)`` and returns one row per document, page, piece or neighbour, with
identifiers and digests in place of texts.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm import archive, byte_pairs, exact_copies, language_model, mixing, neighbours, packing, secret_scan, similar_texts, toxicity
from brook.session import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources, weighted 5, 2 and 1 in turn, takes from each document, and the shard of each copy."""
    plan = mixing.plan_mix(_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", F.col("draws.shard").alias("shards"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the equal one that stays, which is that with the largest identifier."""
    marked = exact_copies.mark_exact_copies(_table(spark, tables_dir, "documents"), keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, and how many of them look live."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2("base_spans", 256).alias("base_sha256"),
        "spans",
        "n_live",
        "n_example",
    )


def fitted_lexicon(spark: SparkSession, tables_dir: str) -> toxicity.Lexicon:
    """The toxicity lexicon learned from the labelled documents that aren't held out."""
    labels = _table(spark, tables_dir, "labels").select(F.col("doc_id").alias("_id"), F.col("toxic").alias("_label"))
    docs = _table(spark, tables_dir, "documents").where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 0)
    labelled = docs.join(labels, F.col("doc_id") == F.col("_id"))
    return toxicity.fit_lexicon(labelled, label="_label")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document; a fifth of them is held out from learning."""
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), fitted_lexicon(spark, tables_dir))
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs, directly or through others, and the number of direct links."""
    return similar_texts.similar_groups(_table(spark, tables_dir, "documents"), size=3, least=(90, 100)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model learned from six sevenths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    return language_model.score_texts(docs, "held_out")


def word_tokenizer() -> str:
    """The tokenizer file that sequences are packed with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, with a checksum of their token ids."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), word_tokenizer(), end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number and a digest of each document's byte-pair ids, and a digest of the text that they give back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = _table(spark, tables_dir, "documents").select("doc_id", byte_pairs.token_ids(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.text_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages archived as WARC records, as the archive gives them back."""
    pages = _table(spark, tables_dir, "pages")
    folder = run_folder(spark, "llm-archive")
    index = archive.write_archive(pages, folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    kind = pages.schema["page_id"].dataType
    return archive.read_archive(index, folder).select(
        F.col("page_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
