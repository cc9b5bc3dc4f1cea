"""From crawled documents to token ids, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and works on all that its predecessor kept. ``docs`` has
the columns of the ``documents`` table; labels and benchmark items come from ``source_dir``. Between
stages the documents are written as Parquet, so a lost executor repeats a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanwise.llm import bpe, toxicity
from loanwise.llm.decontamination import with_leaks
from loanwise.llm.jobs import documents
from loanwise.llm.passages import remove_repeated_passages
from loanwise.llm.similar_sets import similar_groups
from loanwise.llm.storage import stored, work_folder
from loanwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    weights = toxicity.train(docs, read_table(spark, source_dir, "labels"))
    return toxicity.score(docs, weights).where("score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, once. Documents without
    words belong to no group and stay."""
    groups = similar_groups(docs)
    own = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("row_key"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = groups.groupBy(own.alias("group")).agg(F.min_by("row_key", order).alias("__row")).select("__row")
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(kept.hint("merge"), "__row", "left_semi")
    once = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    return keyed.withColumn("__copy", once).where("__copy = 1").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs).withColumnRenamed("kept_text", "text")
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that have no benchmark item."""
    return with_leaks(docs, read_table(spark, source_dir, "benchmark")).where(F.size("leaks") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, bpe.read_ranks()).select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table in ``source_dir``."""
    work, docs = work_folder(spark, "corpus"), documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"{work}/{name}")
    return docs
