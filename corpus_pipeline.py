"""From raw documents to token ids: the corpus pipeline.

Each stage takes what the one before has kept. Stages are written as tables below
the shared checkpoint folder, so a lost executor never sends the work back by more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import exact, jobs, pieces, simhash, toxicity
from feedpulse.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(docs, jobs.table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample with the target shares of sources, languages and topics."""
    return jobs.mixture(docs, docs.columns).where("sampled").select("row.*")


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's source, language and SentencePiece ids."""
    packed = docs.select(F.struct("doc_id", "source", "lang").alias("row"), "text")
    coded = pieces.encoded(packed, pieces.PieceModel(), "row")
    return coded.select("row.*", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token table of the documents in ``tables_dir``."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
