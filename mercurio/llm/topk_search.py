"""Exact search for the vectors with the largest inner products, by branch and bound over columns.

Vectors are packed into blocks that hold one dimension after the other.  A query adds up its products a
few dimensions at a time over a whole block.  What the remaining dimensions can still add is bounded by
the product of the remaining lengths of both vectors, so every candidate that can no longer reach the
query's ten best is dropped, and the next dimensions are read for the survivors only.  The bound holds
for every vector: nothing is approximated.

Query blocks and candidate blocks meet through a join on a group number.  Each candidate block belongs
to one group and each query block is sent to all of them, so the work is spread evenly and a task holds
one pair of blocks and the best results of a bounded number of query blocks.

Scores are integers: components are multiplied by 1024 and rounded down before the product is taken.

Edge cases: rows with a NULL id or vector, or with a component that is NULL or not finite, take no part.
Vectors of different lengths are compared as if the shorter one ended in zeros.  Equal scores rank by
id.  A repeated row is another row: each copy may be found, and each copy that is a query is answered.
An empty table, or one without queries, gives no rows.  Scores beyond 64 bits count as the limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK_ROWS = 4096
#: Dimensions that are added up between two looks at the bound.
STEP = 16
#: Query blocks whose best results a task keeps while it reads on.
HELD_BLOCKS = 64
_EXACT = 2.0**53
_PACKED = "first long, rows binary, ids binary, dims int, columns binary"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of (row, id, vector) in vertical layout: all first components, then all second ones, ..."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            vectors = part.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            columns = np.zeros((int(sizes.max()), len(vectors)))
            inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            columns[inside, np.repeat(np.arange(len(vectors)), sizes)] = vectors.flatten().to_numpy()
            rows, ids = part.column("row").to_numpy(), part.column("id").to_numpy()
            yield pa.RecordBatch.from_pydict({
                "first": [int(rows[0])], "rows": [rows.tobytes()], "ids": [ids.tobytes()], "dims": pa.array([len(columns)], pa.int32()),
                "columns": [columns.tobytes()]})


def _scaled(columns: np.ndarray) -> np.ndarray:
    """Components times SCALE, rounded down; as whole numbers of any size where floats would round."""
    if np.abs(columns).max(initial=0) * SCALE < 2**31:
        return np.floor(columns * SCALE)
    whole = [int(x) * SCALE if abs(x) >= _EXACT else math.floor(x * SCALE) for x in columns.ravel().tolist()]
    return np.array(whole, object).reshape(columns.shape)


def _tail_lengths(columns: np.ndarray) -> np.ndarray:
    """Row i: an upper bound of each vector's length from dimension i * STEP on."""
    squares = np.add.reduceat(columns**2, np.arange(0, len(columns), STEP), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1]) * (1 + 1e-9)


def best_in_block(query: np.ndarray, query_tail: np.ndarray, columns: np.ndarray, tails: np.ndarray, alive: np.ndarray,
                  least: float) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the candidates among ``alive`` whose product with ``query`` may reach ``least``."""
    scores = np.zeros(len(alive))
    for step in range(len(tails)):
        dims = slice(step * STEP, (step + 1) * STEP)
        part = columns[dims] if len(alive) == columns.shape[1] else columns[dims, alive]
        scores = scores + query[dims] @ part
        if step + 1 < len(tails) and least > -math.inf:
            reach = scores + query_tail[step + 1] * tails[step + 1, alive] + 1
            keep = reach >= least
            alive, scores = alive[keep], scores[keep]
    return alive, scores


class _Block:
    """One side of a pair of blocks, unpacked."""

    def __init__(self, rows: bytes, ids: bytes, dims: int, columns: bytes, padded: int):
        self.rows, self.ids = np.frombuffer(rows, np.int64), np.frombuffer(ids, np.int64)
        values = np.frombuffer(columns).reshape(dims, len(self.rows))
        self.columns = _scaled(np.pad(values, ((0, padded - dims), (0, 0))))


def _search(k: int):
    """A task's work: for each pair of blocks, improve the ``k`` best of every query in it."""
    schema = pa.schema([("query_row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def shown(best: list) -> pa.RecordBatch:
        rows = [(row, query, int(i), int(s)) for row, query, ids, scores in best for i, s in zip(ids, scores)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)], schema=schema)

    def improved(queries: _Block, others: _Block, best: list) -> None:
        small = queries.columns.dtype != object and others.columns.dtype != object and (
            np.abs(queries.columns).max(initial=0) * np.abs(others.columns).max(initial=0) * max(1, len(others.columns)) < _EXACT)
        if small:
            tails, query_tails = _tail_lengths(others.columns), _tail_lengths(queries.columns)
        else:
            whole = [np.array([[int(x) for x in line] for line in b.columns], object).reshape(b.columns.shape) for b in (queries, others)]
        for i, (row, query, ids, scores) in enumerate(best):
            alive = np.flatnonzero(others.rows != row)
            if small:
                least = scores[-1] if len(scores) == k else -math.inf
                alive, found = best_in_block(queries.columns[:, i], query_tails[:, i], others.columns, tails, alive, least)
            else:
                found = np.clip(whole[0][:, i] @ whole[1], -2**63, 2**63 - 1)[alive]
            ids, scores = np.r_[ids, others.ids[alive]], np.r_[scores, found]
            if len(ids) > 50 * k and small:  # leave out what is below the k-th score before sorting
                at_least = np.partition(scores, len(scores) - k)[len(scores) - k]
                ids, scores = ids[scores >= at_least], scores[scores >= at_least]
            order = np.lexsort((ids, -scores))[:k] if small else sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))[:k]
            best[i] = row, query, ids[order], scores[order]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for pair in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                query, other = pair["query"], pair["other"]
                padded = max(query["dims"], other["dims"], 1)
                queries, others = (_Block(b["rows"], b["ids"], b["dims"], b["columns"], padded) for b in (query, other))
                best = held.pop(query["first"], None) or [
                    (int(r), int(q), np.empty(0, np.int64), np.empty(0)) for r, q in zip(queries.rows, queries.ids)]
                improved(queries, others, best)
                held[query["first"]] = best
                if len(held) > HELD_BLOCKS:
                    yield shown(held.pop(next(iter(held))))
        for best in held.values():
            yield shown(best)

    return search


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: for each row that ``is_query`` marks, its ``k`` best other rows.

    Empty vectors have no direction to compare and take no part.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"),
                           F.coalesce(finite, F.lit(False)).alias("finite"))
            .filter(F.col("finite") & F.col("id").isNotNull() & (F.size("vector") > 0)))
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = rows.select("row", "id", "vector").mapInArrow(_packed, _PACKED)
    queries = rows.filter("asks").select("row", "id", "vector").mapInArrow(_packed, _PACKED)
    pairs = (candidates.select(F.pmod(F.xxhash64("first"), F.lit(groups)).alias("group"), F.struct("*").alias("other"))
             .join(queries.select(F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("group"),
                                  F.struct("*").alias("query")), "group"))
    found = pairs.select("query", "other").mapInArrow(_search(k), "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
