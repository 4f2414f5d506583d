"""Token counts by source, language and tokenizer version, maintained by signed changes.

Totals only ever add up: an inserted document adds its tokens, a deleted one subtracts them, and
a revised count does both.  Each batch of changes is aggregated to a few rows and committed as
one file, so it counts wholly or not at all.  A batch that is committed again, after a crash or
by mistake, is ignored: of several commits the first one counts.

Null texts count no tokens; null sources and languages form groups of their own.  Changes of an
unknown kind, or without a count, change nothing.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.packing import WordTokens
from orderlake.llm.scratch import Scratch
from orderlake.llm.textscan import slices

LOADS = 4
GROUP = ["source", "lang", "tokenizer"]
DELTA = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the file's name) and ``tokens`` of every whole text."""
    name = os.path.basename(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokens(tokenizer_file)
        for batch in batches:
            for rows in slices(batch, "text"):
                _, bounds = tokenizer.encode(rows.column("text"))
                counted = rows.drop_columns(["text"]).append_column("tokenizer", pa.array([name] * rows.num_rows))
                yield counted.append_column("tokens", pa.array(np.diff(bounds).astype(np.int64)))

    columns = documents.select("doc_id", "source", "lang", "text")
    return columns.mapInArrow(run, columns.drop("text").schema.add("tokenizer", "string").add("tokens", "long"))


class TokenTotals:
    """Totals kept below ``root`` as one small delta per committed batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch of changes: ``change`` (insert, delete or revise), the group, ``tokens`` and, for a revision, ``previous_tokens``."""
        signed = changes.select(
            *GROUP,
            F.expr("case change when 'insert' then 1L when 'delete' then -1L else 0L end").alias("documents"),
            F.expr("case change when 'insert' then tokens when 'delete' then -tokens when 'revise' then tokens - previous_tokens end").alias("tokens"),
        ).where("tokens is not null")
        delta = signed.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        delta.withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(attempt)).repartition(1).write.mode("append").parquet(self.root)

    def totals(self) -> DataFrame:
        """Documents and tokens of each group over all committed batches."""
        deltas = self.spark.read.schema(DELTA).parquet(self.root)
        counted = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        sums = deltas.join(counted, ["batch", "attempt"], "left_semi").groupBy(*GROUP)
        return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")


def deliveries(counted: DataFrame) -> list[tuple[str, DataFrame]]:
    """Batches of changes, in order, after which the totals equal those of ``counted``.

    The documents come in ``LOADS`` batches, one of them delivered twice.  One document in eight
    first counts half its tokens and is revised; another eighth is deleted and inserted again.
    """
    dealt = F.pmod(F.xxhash64("doc_id"), F.lit(8 * LOADS))
    load, kind = dealt % LOADS, F.floor(dealt / LOADS)
    half = F.floor(F.col("tokens") / 2)

    def changes(change: str, rows: Column, tokens: Column, previous: Column) -> DataFrame:
        return counted.where(rows).select(*GROUP, F.lit(change).alias("change"), tokens.alias("tokens"), previous.cast("long").alias("previous_tokens"))

    none = F.lit(None)
    loads = [(f"load {i}", changes("insert", load == i, F.when(kind == 0, half).otherwise(F.col("tokens")), none)) for i in range(LOADS)]
    revised = ("revisions", changes("revise", kind == 0, F.col("tokens"), half))
    deleted = ("deletions", changes("delete", kind == 1, F.col("tokens"), none))
    restored = ("restorations", changes("insert", kind == 1, F.col("tokens"), none))
    return [*loads, loads[1], revised, deleted, restored]


def run_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents, kept through several loads, revisions and deletions."""
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    scratch = Scratch(spark, "token-totals")
    totals = TokenTotals(spark, f"{scratch.root}/deltas")
    for batch, changes in deliveries(scratch.save(counted, "counted")):
        totals.commit(batch, changes)
    return totals.totals()
