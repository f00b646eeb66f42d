"""Exact top-k search by inner product, with branch and bound over blocks of dimensions.

Candidates lie in vertical layout, one row a dimension.  Products add up dimension block
by dimension block; after each block the mass that the remaining dimensions can still
add (the product of the two remaining norms) bounds every score, and candidates that can
no longer reach a query's best ``k`` are dropped and the others compacted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.llm.vectors import pack_blocks

#: Dimensions that are added before the bounds are looked at again.
DIMENSION_BLOCK = 16
#: Candidate blocks are dealt to slots of about so many rows, at least to ``SLOTS``; every block of queries goes to each slot.
SLOT_ROWS, SLOTS = 1 << 17, 64


def quantised(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers: floor(256 * x)."""
    return np.floor(256 * vectors)


def remaining_mass(vectors: np.ndarray) -> np.ndarray:
    """Norms of what is left of each vector after each block of dimensions; a row a block."""
    after = [np.linalg.norm(vectors[:, start + DIMENSION_BLOCK :], axis=1) for start in range(0, vectors.shape[1], DIMENSION_BLOCK)]
    return np.asarray(after) * (1 + 1e-9)


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, candidate index and product of each query's ``k`` best candidates in these blocks.

    Exact for whole numbers whose products stay below 2**53.  A query's own id is no candidate.
    """
    dims = queries.shape[1]
    columns = np.ascontiguousarray(candidates.T)
    query_mass, mass = remaining_mass(queries), remaining_mass(candidates)
    scores = np.zeros((len(queries), len(ids)))
    scores[query_ids[:, None] == ids] = -np.inf
    floor = np.full(len(queries), -np.inf)
    query, candidate, done = None, None, 0
    for block, start in enumerate(range(0, dims, DIMENSION_BLOCK)):
        part = slice(start, start + DIMENSION_BLOCK)
        scores += queries[:, part] @ columns[part]
        done = start + DIMENSION_BLOCK
        if 2 * done < dims:
            continue
        if len(ids) > k:
            # The whole products of the k most promising candidates are a floor for the k-th best score.
            likely = np.argpartition(scores, -k, axis=1)[:, -k:]
            whole = np.einsum("qd,qkd->qk", queries, candidates[likely])
            whole[query_ids[:, None] == ids[likely]] = -np.inf
            floor = np.maximum(floor, whole.min(axis=1))
        alive = scores + query_mass[block][:, None] * mass[block] >= floor[:, None]
        if alive.mean() < 0.3 or done >= dims:
            query, candidate = np.nonzero(alive & (scores > -np.inf))
            break
    sums = scores[query, candidate]
    for block in range(done // DIMENSION_BLOCK, -(-dims // DIMENSION_BLOCK)):
        part = slice(block * DIMENSION_BLOCK, (block + 1) * DIMENSION_BLOCK)
        sums = sums + np.einsum("id,id->i", queries[query, part], candidates[candidate, part])
        alive = sums + query_mass[block][query] * mass[block][candidate] >= floor[query]
        query, candidate, sums = query[alive], candidate[alive], sums[alive]
    order = np.lexsort((ids[candidate], -sums, query))
    query, candidate, sums = query[order], candidate[order], sums[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], candidate[kept], sums[kept]


def top_products(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, both quantised.

    Columns ``query_id``, ``rank`` (from 1), the key and ``score``; ties go to the smaller
    key, and a row is never its own result.  NULL and empty vectors and those with NULL or
    non-finite components take no part, vectors of another dimension than the query's are
    no candidates for it, and repeated rows count each.  Queries meet all rows block by
    block: blocks of candidates are dealt to slots, and blocks of queries go to each slot.
    """
    slots = max(SLOTS, vectors.count() // SLOT_ROWS)
    blocks = pack_blocks(vectors, key, vector, quantised).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    asked = pack_blocks(queries, key, vector, quantised).select(
        "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(slots - 1)).cast("array<long>")).alias("slot")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dims, query_ids, ids, matrix, rows = (batch.column(name)[i].as_py() for name in ("dims", "query_ids", "ids", "queries", "vectors"))
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                matrix, rows = np.frombuffer(matrix).reshape(-1, dims), np.frombuffer(rows).reshape(-1, dims)
                for start in range(0, len(query_ids), 512):
                    some = slice(start, start + 512)
                    query, candidate, score = best_products(query_ids[some], matrix[some], ids, rows, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[some][query]), pa.array(ids[candidate]), pa.array(score.astype(np.int64))], ["query_id", "found", "score"]
                    )

    found = blocks.join(asked, ["slot", "dims"]).mapInArrow(run, "query_id long, found long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias(key), "score")
