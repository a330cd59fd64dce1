"""The operators applied to whole tables with production settings, one function of (spark, data_dir) each."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.llm.decontaminate import find_benchmark_items
from ballotmap.llm.embedding_dedup import link_vectors
from ballotmap.llm.fill_middle import fill_in_middle, restored_text
from ballotmap.llm.inner_products import top_inner_products
from ballotmap.llm.language_id import held_out, predict_languages
from ballotmap.llm.mixing import planned_copies
from ballotmap.llm.ngram_join import linked_groups
from ballotmap.llm.pseudonyms import pseudonymise
from ballotmap.llm.ranked_search import rank_documents
from ballotmap.llm.sharding import assign_shards
from ballotmap.llm.token_counts import token_counts
from ballotmap.llm.token_ids import read_token_ids, write_token_ids
from ballotmap.llm.warc import read_archives, write_archives
from ballotmap.session import scratch_path
from ballotmap.sources.tables import read_table


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read them back and return where each document lies."""
    manifest = write_token_ids(read_table(spark, data_dir, "documents"), _vocabulary(), scratch_path(spark, "token-ids"))
    return read_token_ids(spark, manifest, with_ids=False)


def benchmark_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def linked_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingles agree to 85 per cent."""
    return linked_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)


def pseudonyms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their personal values replaced.

    The key is the session's setting spark.ballotmap.pseudonymKey. Without it each run draws a new one,
    so that pseudonyms agree within the run only.
    """
    key = spark.conf.get("spark.ballotmap.pseudonymKey", None) or secrets.token_hex()
    return pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def linked_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine of at least 0.9."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return predict_languages(read_table(spark, data_dir, "documents")).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    return token_counts(read_table(spark, data_dir, "documents"), _vocabulary())


def page_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives hold."""
    manifest = write_archives(read_table(spark, data_dir, "pages"), scratch_path(spark, "archives"))
    return read_archives(manifest, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return assign_shards(rows, 16).select("*", F.lit(None).cast("int").alias("grown_shard"))


def mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture takes of each document."""
    planned = planned_copies(read_table(spark, data_dir, "documents"), keep=("doc_id",))
    return planned.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training, restore them, and return both checksums."""
    arranged = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return arranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )


def ranked_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner product for every fiftieth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(embeddings, embeddings.where("vec_id % 50 = 0"))
