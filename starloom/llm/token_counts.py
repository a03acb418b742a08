"""Token totals by source, language and tokenizer, kept current by signed changes.

A batch of changes has each document's count before and after: an insert has only the latter, a
delete only the former, and a revised count, language or tokenizer both.  It adds up to signed
differences of the totals, so a batch costs what it changes, whatever is stored already.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import run_dir
from . import arrays, bpe

MULTILINGUAL_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
GROUP = ("source", "lang", "tokenizer")
DIFFERENCES = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, rank_path: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` without the text, but with its number of tokens; 0 for a null or empty one."""
    ranks = docs.sparkSession.sparkContext.broadcast(bpe.read_ranks(rank_path))

    def make(column: pa.Array) -> list[pa.Array]:
        encoder = bpe.encoder_of(ranks.value)
        counts = [np.diff(encoder.encode(texts)[1]) for texts in arrays.slices(column, bpe.BATCH_BYTES)]
        return [pa.array(np.concatenate(counts) if counts else [], pa.int64())]

    return arrays.with_columns(docs, text, StructType([StructField(into, LongType(), False)]), make, keep_text=False)


class TokenTotals:
    """Totals in a folder, as one small table of differences for each committed batch.

    A batch's files appear under its name only once they are complete, and a name that is there is
    not applied again: a batch can be sent again after any failure.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _committed(self, batch: str) -> bool:
        try:
            # A batch without changes has one row with zeros, so that its commit can be seen.
            return self.spark.read.schema(DIFFERENCES).parquet(f"{self.root}/batch={batch}").limit(1).count() > 0
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def commit(self, batch: str, before: DataFrame | None = None, after: DataFrame | None = None) -> bool:
        """Apply one batch; False if it was applied already.

        ``before`` and ``after`` have a row for each changed document, with source, lang, tokenizer
        and tokens; more columns are ignored.  Null groups are groups, null counts count as 0.
        """
        if not batch.replace("-", "").replace("_", "").isalnum():
            raise ValueError("a batch is named by letters, digits, - and _")
        if self._committed(batch):
            return False
        signed = [f.select(*GROUP, F.lit(sign).cast("long").alias("documents"), (F.coalesce("tokens", F.lit(0)) * sign).cast("long").alias("tokens"))
                  for f, sign in ((before, -1), (after, 1)) if f is not None]
        signed.append(self.spark.range(1).select(*[F.lit(None).cast("string").alias(c) for c in GROUP], F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("tokens")))
        changes = signed[0]
        for more in signed[1:]:
            changes = changes.unionByName(more)
        # One file for a table of a row per group: the committer moves it into place as a whole.
        changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).repartition(1).write.mode("overwrite").parquet(f"{self.root}/batch={batch}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each group that has documents; none before the first batch."""
        try:
            stored = self.spark.read.schema(DIFFERENCES).parquet(self.root)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], DIFFERENCES)
        return stored.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0")


def corpus_token_totals(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Totals of the corpus after three batches of changes.

    All documents come in, counted with the first vocabulary; documents in other languages than
    English are then counted anew with the multilingual one; and documents labelled toxic go.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    name, multilingual = (f.removesuffix(".tiktoken") for f in (bpe.RANK_FILE, MULTILINGUAL_RANK_FILE))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    store = run_dir(spark, "token-counts")
    first = count_tokens(docs, os.path.join(folder, bpe.RANK_FILE)).withColumn("tokenizer", F.lit(name))
    first.write.parquet(f"{store}/first")
    other = docs.where("lang <> 'en'")
    count_tokens(other, os.path.join(folder, MULTILINGUAL_RANK_FILE)).withColumn("tokenizer", F.lit(multilingual)).write.parquet(f"{store}/second")
    first, second = spark.read.parquet(f"{store}/first"), spark.read.parquet(f"{store}/second")
    totals = TokenTotals(spark, f"{store}/totals")
    totals.commit("load", after=first)
    totals.commit("recount", before=first.where("lang <> 'en'"), after=second)
    current = first.where("lang = 'en' or lang is null").unionByName(second)
    toxic = spark.read.parquet(f"{sf_dir}/labels.parquet").where("toxic = 1").select("doc_id").distinct()
    totals.commit("withdraw", before=current.join(toxic, "doc_id", "left_semi"))
    return totals.totals()
