"""Turn raw documents into packed training sequences.

Each stage takes what the one before it kept, is written to the shared folder and read back, so
a lost executor costs at most the running stage:

1. drop toxic documents,
2. keep one document of each group of near copies,
3. cut long passages that already occurred earlier,
4. drop documents that contain a benchmark's test items,
5. tokenize and pack what is left into sequences of fixed length.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontaminate import find_items
from orderlake.llm.ngram_join import ngram_components
from orderlake.llm.packing import pack
from orderlake.llm.scratch import Scratch
from orderlake.llm.suffix_dedup import remove_repeats
from orderlake.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labels, scores below one half."""
    weights = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, weights).where("score < 0.5").select(docs.columns)


def _keep_one_row(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, whatever the ids."""
    numbered = Scratch(spark, "near-copies").save(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    linked = ngram_components(numbered.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("hash"), "_row")
    first = linked.join(numbered.select("_row", order.alias("order")), "_row").groupBy("component_id").agg(F.min("order").alias("first"))
    return numbered.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group linked by 5-word shingles at 80 % similarity.

    Rows that repeat an id, or have none, count as documents of their own.  Of a group's rows with
    the smallest id, the one whose text has the smallest hash stays; a row without an id stays only
    if its group has no id at all.
    """
    if not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return _keep_one_row(spark, docs)
    copies = ngram_components(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 100 bytes or more that occur earlier.

    Where a cut splits a character, the rest of that character goes too.  ``n_chars``, if there is
    such a column, follows the text; all other columns stay, whatever their names.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = remove_repeats(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others")))
    whole = F.expr("replace(make_valid_utf8(cast(kept as string)), '�', '')")
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")))

    def column(name: str) -> Column:
        kept = F.col(name if name in ("doc_id", "text") else f"others.`{name}`")
        shorter = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(kept) if name == "n_chars" else kept
        return shorter.cast(docs.schema[name].dataType).alias(name)

    return cut.select(*map(column, docs.columns))


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no test item."""
    return find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("size(matches) = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, each with its tokens and its place in a sequence of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaked),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
