"""The operators applied to whole tables: each job is a function ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.llm import bpe, language, quality_model, quality_rules, sharding, token_counts, toxicity
from loanwise.llm.collocations import collocations
from loanwise.llm.decontamination import with_leaks
from loanwise.llm.passages import remove_repeated_passages
from loanwise.llm.similar_sets import similar_groups
from loanwise.llm.url_filter import Rule, judge_urls
from loanwise.sources.tables import read_table

URL_RULES = (
    Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"),
)
SHARDS = 8
#: Tokens that a model can read at once.
CONTEXT_TOKENS = 4096


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def _words_digest(text: Column) -> Column:
    """SHA-256 of a text's words joined by one space."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.trim(spaced), 256)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many words an earlier document already has in passages of 50 words or more,
    and a digest of the words that stay."""
    cut = remove_repeated_passages(documents(spark, source_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", _words_digest(F.col("kept_text")).alias("kept_sha256"))


def token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the number of its byte-level BPE tokens and digests of the ids and of the text that
    decoding them gives."""
    encoded = bpe.encode(documents(spark, source_dir).select("doc_id", "text"), bpe.read_ranks(), decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the counts behind the quality rules, whether the two basic rules reject it, and whether
    it passes all rules."""
    judged = quality_rules.judge_quality(documents(spark, source_dir).select("doc_id", "text"), measures=True)
    failed = (F.col("n_words") < quality_rules.MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *quality_rules.MEASURES, failed.alias("base_failed"), "kept")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, source_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language.held_out(F.col("doc_id"), 4, 2))
    pieces = language.vocabulary(bpe.read_tokens(bpe.read_ranks()))
    model = language.learn(docs.where(~F.col("held_out")), pieces)
    return language.predict(docs.drop("lang"), model)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document among eight, its place there, and its shard once a ninth is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, source_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = sharding.even_tree(SHARDS)
    rows = sharding.with_shard(sharding.with_shard(rows, tree), sharding.grown(tree), to="grown_shard")
    return sharding.with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_groups(documents(spark, source_dir)).select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document that has a benchmark item, with the item, its place and the number of edits."""
    found = with_leaks(documents(spark, source_dir).select("doc_id", "text"), read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    docs = documents(spark, source_dir).select("doc_id", "text").withColumn("held_out", language.held_out(F.col("doc_id"), 5, 0))
    labels = read_table(spark, source_dir, "labels").where(~language.held_out(F.col("doc_id"), 5, 0))
    weights = toxicity.train(docs, labels)
    scored = toxicity.score(docs, weights)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labelled ones."""
    docs = documents(spark, source_dir).withColumn("held_out", language.held_out(F.col("doc_id"), 5, 0))
    model = quality_model.train(docs.where(~F.col("held_out")), read_table(spark, source_dir, "labels"))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).alias("kept"))


def token_counts_by_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bytes and tokens of every document, and whether it is too long for a context of 4,096 tokens."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = documents(spark, source_dir).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count("text", token_counts.read_model()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def phrases_by_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(documents(spark, source_dir))
