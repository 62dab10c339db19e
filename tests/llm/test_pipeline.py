"""The corpus pipeline as a chain, on a table with odd rows and an awkward column name."""

import corpus_pipeline
from pyspark.sql import functions as F
from tests.conftest import tables


def test_pipeline_with_odd_rows(spark, scratch):
    docs = spark.read.parquet(tables("sf0.001/documents.parquet")).withColumn("meta.origin", F.lit("web"))
    odd = docs.where("doc_id < 4").withColumn("doc_id", F.col("doc_id") + 900_000)  # later copies, which go
    empty = odd.limit(1).withColumns({"text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")})
    docs.unionByName(odd).unionByName(docs.where("doc_id = 1")).unionByName(
        empty.withColumn("doc_id", F.lit(910_000).cast(docs.schema["doc_id"].dataType))
    ).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(tables("sf0.001/labels.parquet")).write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert len(rows) > 50 and all(len(r.token_ids) == r.n_tokens for r in rows)
    assert not [r.doc_id for r in rows if 900_000 <= r.doc_id < 910_000]
