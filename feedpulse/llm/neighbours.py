"""Nearest vectors by cosine, from one small-world graph per shard.

A search takes hardly longer in a large graph than in a small one, so shards grow
with the table (by the square root of its rows) as far as a task's memory allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.hnsw import Graph
from feedpulse.session import materialized

#: There are as many shards as the root of how often the table holds this many vectors.
SHARD_VECTORS = 4_096
#: Components that a shard holds at most on average (eight bytes each).
SHARD_COMPONENTS = 1 << 24
#: Queries handed over at a time, and such that one task searches on average.
QUERY_BLOCK = 256
TASK_QUERIES = 16_384
#: Width of a search, for each doubling of the vectors in a graph.
WIDTH_PER_LEVEL = 12


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return np.asarray(lists.flatten(), dtype=np.float64).reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _graphs(classes: DataFrame, shards: int) -> DataFrame:
    """One row per shard and vector length: the ids of each vector, the vectors, and
    the graph in flat arrays. Each shard is built by one task."""
    placed = (classes.select("size", "shard", "ids", "vector").repartitionById(shards, "shard")
              .sortWithinPartitions("size", F.xxhash64("vector")))

    def work(batches):
        batches = list(batches)
        rows = pa.Table.from_batches(batches).combine_chunks() if batches else {}
        for size in np.unique(rows["size"]) if len(rows) else ():
            first, end = np.searchsorted(rows["size"], [size, size + 1])
            _, shard, ids, vectors = (column.chunk(0).slice(first, end - first) for column in rows.columns)
            matrix = _matrix(vectors)
            graph = Graph(_unit(matrix)).arrays()
            yield pa.RecordBatch.from_arrays(
                [pa.array([size], pa.int32()), shard[:1], pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64()))),
                 pa.array([matrix.tobytes()]), pa.array([graph["entry"]], pa.int32()), pa.array([graph["levels"]]),
                 pa.array([graph["links"]])], ["size", "shard", "ids", "vectors", "entry", "levels", "links"])

    return placed.mapInArrow(work, "size int, shard int, ids array<array<long>>, vectors binary, entry int, "
                                   "levels binary, links binary")


def _found(graphs: DataFrame, blocks: DataFrame, shards: int, lanes: int) -> DataFrame:
    """Per query and shard, the nearest distinct vectors with their ids and exact cosine.

    A shard's queries are divided among ``lanes`` tasks. Each reads the graph once,
    ahead of the blocks of queries that it searches for."""
    columns = ["size", "shard", "lane", "block", "ids", "vectors", "entry", "levels", "links", "k", "rows"]
    every = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")
    stream = (graphs.select("*", every).withColumn("block", F.lit(-1).cast("long"))
              .unionByName(blocks.withColumn("lane", (F.col("block") % lanes).cast("int")).select(
                  "*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")), allowMissingColumns=True)
              .select(*columns).repartitionById(shards * lanes, (F.col("shard") * lanes + F.col("lane")).cast("int"))
              .sortWithinPartitions("size", "block"))

    def work(batches):
        loaded = None
        for batch in batches:
            for row in range(batch.num_rows):
                size, _, _, block, ids, vectors, entry, levels, links, k, rows = (c[row] for c in batch.columns)
                if block.as_py() < 0:
                    matrix = np.frombuffer(vectors.as_py()).reshape(-1, size.as_py())
                    loaded = size, matrix, ids.values, Graph.load(_unit(matrix), entry.as_py(), levels.as_py(), links.as_py())
                elif loaded and loaded[0] == size:
                    yield _searched(*loaded[1:], rows.values, k.as_py())

    return stream.mapInArrow(work, "query_id long, ids array<long>, score double")


def _searched(matrix: np.ndarray, ids: pa.ListArray, graph: Graph, queries: pa.StructArray, k: int) -> pa.RecordBatch:
    """What one graph holds near each of the queries."""
    width = int(WIDTH_PER_LEVEL * np.log2(len(matrix) + 1)) + k
    asked, of, places, scores = _matrix(queries.field("vector")), [], [], []
    for query_id, query, unit in zip(queries.field("query_id").to_pylist(), asked, _unit(asked)):
        near = graph.nearest(unit, k + 1, width)
        lengths = np.sqrt((matrix[near] ** 2).sum(axis=1)) * np.sqrt((query**2).sum())
        of += [query_id] * len(near)
        places += near
        scores += ((matrix[near] * query).sum(axis=1) / lengths).tolist()
    return pa.RecordBatch.from_arrays(
        [pa.array(of, pa.int64()), ids.take(pa.array(places, pa.int64())), pa.array(scores, pa.float64())],
        ["query_id", "ids", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row that ``is_query`` picks: columns
    ``query_id``, ``rank`` from 1, the id and ``score``, the cosine in double
    precision. Ties go to the smaller id.

    Every usable vector is indexed. Equal vectors share one node that lists their
    ``k + 1`` smallest ids; others with that vector would come later in any
    answer. Null and zero vectors, and those with null or non-finite components,
    take no part, nor do rows without an id. Vectors are compared with those of
    their own length. An id that repeats never answers for itself. An empty table
    gives an empty one; other columns are not read.
    """
    part = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    same = Window.partitionBy("vector").orderBy("id")
    classes = materialized(part.select("id", "vector").withColumn("place", F.row_number().over(same))
                           .where(F.col("place") <= k + 1).groupBy("vector")
                           .agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    classes = classes.withColumn("size", F.size("vector"))
    held = classes.agg(F.count(F.lit(1)).alias("vectors"), F.coalesce(F.sum("size"), F.lit(0)).alias("components")).first()
    shards = max(1, round((held.vectors / SHARD_VECTORS) ** 0.5), -(-held.components // SHARD_COMPONENTS))
    graphs = materialized(_graphs(classes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")),
                                  shards), "graphs")

    queries = part.where("asks").select(F.col("id").alias("query_id"), "vector").distinct()
    asked = queries.count()
    block = F.pmod(F.xxhash64("query_id", "vector"), F.lit(-(-asked // QUERY_BLOCK) or 1))
    blocks = (queries.groupBy(F.size("vector").alias("size"), block.alias("block"))
              .agg(F.collect_list(F.struct("query_id", "vector")).alias("rows")).withColumn("k", F.lit(k)))
    found = _found(graphs, blocks, shards, -(-asked // TASK_QUERIES) or 1).select("query_id", F.explode("ids").alias("id"), "score").where("id != query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
