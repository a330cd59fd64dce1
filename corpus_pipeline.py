"""Preparing a training corpus: the stages in their order, and a function that runs them all.

Each stage takes (spark, docs, data_dir), works on every row that the one before it kept, and returns
documents with the same columns; the last one adds the shard and the place in it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.llm.decontaminate import remove_contaminated
from ballotmap.llm.language_id import UNKNOWN, held_out, identify, learn_prototypes
from ballotmap.llm.mixing import mix_sources
from ballotmap.llm.ngram_join import linked_groups
from ballotmap.llm.sharding import assign_shards
from ballotmap.session import materialize, scratch_path
from ballotmap.sources.tables import read_table

SHARDS = 16
#: A text of at least so many characters is in no known language if its cosine with all profiles is lower.
#: Shorter ones have too few letters to tell.
JUDGED_FROM, LEAST_SCORE = 200, 0.1


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language can be recognised, and fills in missing languages.

    Dropped are texts that are null, have no letter, or are long and resemble no known language. A document without
    ``lang`` gets the language recognised; given ones stay. If no document has a label to learn from, only texts
    that are null or have no letter are dropped. Each row is judged by its own text.
    """
    languages, prototypes = learn_prototypes(docs.where(~held_out()))
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs.select(F.struct(*docs.columns).alias("doc"), "text"), languages, prototypes)
    found = found.where((F.col("lang_pred") != UNKNOWN) & ((F.col("score") >= LEAST_SCORE) | (F.length("text") < JUDGED_FROM)))
    return found.select(*(F.coalesce("doc.lang", "lang_pred").alias(c) if c == "lang" else f"doc.`{c}`" for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest doc_id.

    Rows are told apart by their place in the files that ``docs`` is read from, not by doc_id. So copies without
    doc_id or under the same one are found, and a text stays that merely shares its doc_id with a duplicate. Null
    texts and texts without words belong to no group and all stay. Rows that do not come from files
    are written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = materialize(docs, "documents")
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    groups = linked_groups(docs.select(row.alias("doc_id"), "text")).where("n_shingles > 0").select(F.col("doc_id").alias("row"), "component_id")
    ids = docs.select(row.alias("row"), F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", row.alias("row")).alias("rank"))
    # Only rows of groups with several members have to be ranked.
    shared = groups.where("row != component_id").select("component_id").distinct()
    members = materialize(groups.join(shared, "component_id", "left_semi").join(ids, "row"), "members")
    first = members.groupBy("component_id").agg(F.min("rank").alias("first"))
    gone = materialize(members.join(first, "component_id").where("rank != first").select(F.col("row").alias("gone")), "gone")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"))
    return rows.join(gone, F.col("row") == F.col("gone"), "left_anti").select("doc.*")


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose text contains a benchmark item; null texts stay. Each row is judged by its own text."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its target weight.

    Documents without source are a source of their own. Null texts have no words and count by their number.
    """
    return mix_sources(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds shard and slot to every row, whatever it holds; the sizes of any two shards differ by one at most."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", no_benchmark_items),
    ("mixture", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
