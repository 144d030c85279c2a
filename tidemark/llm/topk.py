"""Exact search for the largest inner products.

Candidates are stored by descending length.  All vectors are rotated so that
the directions with most energy come first (the eigenvectors of the second
moment matrix, which are the right singular vectors of the data).  The leading
part of a product is then close to the whole, and the Cauchy-Schwarz inequality
bounds the rest by the lengths of the remainders.  Only candidates whose bound
reaches a query's current tenth best are scored exactly, in integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import stored

TOP = 10
SCALE = 1024
#: Candidates per stored block and queries per group; both fit in a task's memory.
BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048
STEP_ROWS = 2_048


def integer_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """(row, id, vector) with components floor(scale * x), x as double; ``row`` tells rows with equal ids apart.

    Vectors that are NULL, empty, or hold NULL or non-finite components are
    left out, and so are rows without an id, which no result could name.
    """
    x = F.transform(F.col(vector_col).cast("array<double>"), lambda v: v * F.lit(float(scale)))
    finite = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (table.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
            .select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                    F.transform(x, lambda v: F.floor(v).cast("long")).alias("vector")))


def rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal matrix whose first columns carry most of the vectors' energy.

    Each task reduces its rows to one ``size`` x ``size`` matrix; their sum is
    all that reaches the driver.
    """
    def moments(batches):
        total = np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch.column(0), size).astype(np.float64)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size)), pa.array(total.ravel())], names=["cell", "value"])

    sums = vectors.select("vector").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    energy = np.zeros(size * size)
    for cell, value in sums.collect():
        energy[cell] = value
    return np.linalg.eigh(energy.reshape(size, size))[1][:, ::-1].copy()


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def search_block(queries: np.ndarray, query_rows: np.ndarray, floors: np.ndarray, vectors: np.ndarray, rows: np.ndarray,
                 ids: np.ndarray, turn: np.ndarray, top: int = TOP) -> list[tuple[int, int, int]]:
    """(position of the query, vector id, score) of the best candidates of a block that reach each query's floor.

    ``vectors`` come by descending length; ``rows`` and ``query_rows`` are row
    numbers, by which a query leaves itself out.  Ties go to smaller ids.
    """
    lead = max(1, turn.shape[1] // 4)
    turned_q, turned = queries @ turn, vectors @ turn
    rest_q, rest = (np.linalg.norm(m[:, lead:], axis=1) for m in (turned_q, turned))
    length_q, length = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    best_scores = [np.zeros(0, np.int64)] * len(queries)
    best_ids = [np.zeros(0, np.int64)] * len(queries)
    floors = floors.astype(np.float64).copy()
    active = np.arange(len(queries))
    for start in range(0, len(vectors), STEP_ROWS):
        part = slice(start, start + STEP_ROWS)
        slack = 1e-9 * length_q * length[start] + 1e-6
        active = active[(length_q * length[start] + slack)[active] >= floors[active]]
        if not len(active):
            break
        bound = turned_q[active, :lead] @ turned[part, :lead].T + np.outer(rest_q[active], rest[part])
        reach = bound + slack[active, None] >= floors[active, None]
        for at, wanted in zip(active.tolist(), reach):
            near = np.flatnonzero(wanted) + start
            near = near[rows[near] != query_rows[at]]
            if not len(near):
                continue
            scores = np.concatenate([best_scores[at], vectors[near] @ queries[at]])
            found = np.concatenate([best_ids[at], ids[near]])
            order = np.lexsort((found, -scores))[:top]
            best_scores[at], best_ids[at] = scores[order], found[order]
            if len(order) == top:
                floors[at] = max(floors[at], float(scores[order[-1]]))
    return [(at, int(i), int(s)) for at, (found, scores) in enumerate(zip(best_ids, best_scores))
            for i, s in zip(found, scores)]


def top_products(table: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                 top: int = TOP, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``top`` largest integer inner products with the other rows.

    ``is_query`` is a condition on ``id``.  Rows that repeat an id are
    candidates and queries of their own, so a repeated query id has its ranks
    once for each row.  Vectors of another length than most have no inner
    product with them and meet only their own kind.  An empty table gives no
    rows.
    """
    spark = table.sparkSession
    vectors = stored(integer_vectors(table, id_col, vector_col, scale), "vectors")
    sizes = [row[0] for row in vectors.select(F.size("vector")).distinct().collect()]
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    result = None
    for size in sorted(sizes):
        found = _top_of_size(vectors.where(F.size("vector") == size), is_query, size, top)
        result = found if result is None else result.unionByName(found)
    return empty if result is None else result


def _top_of_size(vectors: DataFrame, is_query: Column, size: int, top: int) -> DataFrame:
    turn = rotation(vectors, size)
    length = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    blocks = vectors.count() // BLOCK_ROWS + 1
    ranked = stored(vectors.withColumn("length", length)
                    .repartitionByRange(blocks, F.col("length").desc(), F.col("id"), F.col("row"))
                    .sortWithinPartitions(F.col("length").desc(), "id")
                    .withColumn("block", F.spark_partition_id()), "ranked")
    asked = ranked.where(is_query).select(F.col("row").alias("asker"), F.col("id").alias("query"),
                                          F.col("vector").alias("wanted"), F.sqrt("length").alias("reach"))
    groups = asked.count() // QUERY_ROWS + 1
    asked = asked.withColumn("part", F.pmod(F.xxhash64("asker"), F.lit(groups)).cast("int"))
    names = ["asker", "query_id", "vec_id", "score"]

    def run(key, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 4, names=names)
        right = right.sort_by([("length", "descending"), ("id", "ascending")])
        askers = left["asker"].to_numpy()
        found = search_block(
            _matrix(left["wanted"].combine_chunks(), size), askers, left["floor"].to_numpy(),
            _matrix(right["vector"].combine_chunks(), size), right["row"].to_numpy(), right["id"].to_numpy(), turn, top)
        at, ids, scores = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table([askers[at], left["query"].to_numpy()[at], ids, scores], names=names)

    def search(queries: DataFrame) -> DataFrame:
        """``queries`` with a floor and the block to search, against the candidates of that block.

        A block is copied only to the groups of queries that still need it.
        """
        needed = queries.select(F.col("place").alias("block"), F.col("part").alias("group")).distinct()
        return (queries.groupBy("place", "part").cogroup(ranked.join(needed, "block").groupBy("block", "group"))
                .applyInArrow(run, ", ".join(f"{name} long" for name in names)))

    first, last = ranked.agg(F.min("block"), F.max("block")).first()
    none = F.lit(float("-inf"))
    opening = stored(search(asked.withColumn("floor", none).withColumn("place", F.lit(first))), "opening")
    floors = (opening.groupBy("asker").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("known"))
              .where(F.col("n") == top).select("asker", "known"))
    longest = ranked.groupBy(F.col("block").alias("b")).agg(F.sqrt(F.max("length")).alias("longest"))
    later = (asked.join(floors, "asker", "left")
             .withColumn("floor", F.coalesce("known", none))
             .withColumn("place", F.explode(F.sequence(F.lit(first), F.lit(last)))).where(F.col("place") != first)
             .join(longest, F.col("place") == F.col("b"))
             .where(F.col("reach") * F.col("longest") * (1 + 1e-9) + 1e-6 >= F.col("floor"))
             .select("asker", "query", "wanted", "part", "floor", "place"))
    best = F.expr("row_number() over (partition by asker order by score desc, vec_id)")
    return (opening.unionByName(search(later)).withColumn("rank", best).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
