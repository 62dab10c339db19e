"""Corpus jobs ``(spark, tables_dir) -> DataFrame`` with their production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import (exact, likelihood, main_text, mixing, neighbours, periodic, pieces, repeats, sharding, simhash,
                           toxicity, urls)
from feedpulse.session import table_path

URL_RULES = [
    urls.UrlRule("block", "net"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
]

#: Target shares of tokens: no source may dominate, and rare topics are kept whole.
SOURCE_SHARES = {f"src{i}": 0.05 for i in range(20)}
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
TOPIC_SHARES = {"general": 0.97, "licences": 0.02, "accounts": 0.01}
TOPIC_WORDS = {
    "licences": r"\b(?:licen[cs]ed?|copyright|warranty|rights reserved)\b",
    "accounts": r"\b(?:passwords?|tokens?|keys?|login|e?-?mail|phone|call|contact)\b",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles and its
    group of documents linked by fingerprints at most three bits apart."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, radius=3)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shuffled shards whose row counts differ by
    one at most. Places belong to rows, so copies of a text may be apart."""
    placed = sharding.document_shards(table(spark, tables_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the longest URL rule that fits it."""
    return urls.judge_urls(table(spark, tables_dir, "pages"), URL_RULES, default="allow")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, equal texts being those
    that differ in white space alone."""
    return exact.exact_duplicates(table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth vector."""
    return neighbours.nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, notices and comments."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.main_texts(pages, keep=["url"]).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from four fifths of the labels; the rest are for measuring it."""
    return toxicity.train(docs, labels, ~is_held_out())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, and whether its label was ``held_out`` from training."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity_model(docs, table(spark, tables_dir, "labels"))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def is_held_out() -> Column:
    """A fifth of the documents, by a hash of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def mixture(docs: DataFrame, keep: list[str]) -> DataFrame:
    return mixing.mixed(docs, keep, SOURCE_SHARES, LANGUAGE_SHARES, TOPIC_SHARES, TOPIC_WORDS)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance to enter a corpus with the target shares of
    sources, languages and topics, and whether it does."""
    return mixture(table(spark, tables_dir, "documents"), ["doc_id"]).select(
        "row.doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    coded = pieces.encoded(table(spark, tables_dir, "documents"), pieces.PieceModel(), verify=True)
    return coded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "restored")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pseudo-log-likelihood under a network trained on all documents."""
    return likelihood.pseudo_likelihoods(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier one has."""
    kept = repeats.without_repeats(table(spark, tables_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs of words: their number, the one with the most periods
    (of equal ones the first, then the shortest period), and digests of all runs and of the
    text in which each run is cut to its first period."""
    found = periodic.periodic_runs(docs)
    best = F.aggregate("runs", F.col("runs")[0], lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (found.withColumn("best", F.when(F.size("runs") > 0, best))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
