"""Approximate nearest neighbours: inverted lists scanned with an adaptive number of dimensions.

Vectors are dealt to lists by their nearest centre.  Within a probed list the vectors are
compared in randomly rotated form, block of dimensions by block: a partial distance then
estimates the whole one, and a hypothesis test drops a candidate as soon as its whole
distance is unlikely to be among the best.  What is left gets its exact distance.  A
query also probes the lists of its neighbours in the sample, and the test never drops a
row of the sample, so that every query gets as many results as it asks for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.llm.vectors import BLOCK_ROWS, BLOCK_SCHEMA, pack_blocks, valid_vectors

#: Rows (by hash of their key) that centres, probes and first distance limits are fitted on.
SAMPLE_ROWS = 4096
LISTS = 32
#: Rows of a list that one task searches, on average; a list with more is shared out.
SLOT_ROWS = 1 << 17
#: Share of the sample's true neighbours that the probed lists must hold.
COVERAGE = 0.98
DIMENSION_BLOCK = 16
#: How sure the test is before it drops a candidate: larger drops fewer.
SURENESS = 2.1


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    found = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    return np.maximum(found, 0)


@dataclass(frozen=True)
class ListIndex:
    """Centres, rotation, number of probed lists and the sample, for vectors of one dimension."""

    centres: np.ndarray
    rotation: np.ndarray
    probes: int
    sample_ids: np.ndarray
    sample: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray, sample: np.ndarray, k: int) -> ListIndex:
        random = np.random.default_rng(7)
        rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
        centres = sample[random.permutation(len(sample))[:LISTS]].copy()
        for _ in range(12):
            nearest = squared_distances(sample, centres).argmin(axis=1)
            for i in np.unique(nearest):
                centres[i] = sample[nearest == i].mean(axis=0)
        if len(sample) <= k:
            return cls(centres, rotation, len(centres), ids, sample)
        asked = sample[:512]
        between = squared_distances(asked, sample)
        between[np.arange(len(asked)), np.arange(len(asked))] = np.inf
        neighbours = np.argpartition(between, k, axis=1)[:, :k]
        home = squared_distances(sample, centres).argmin(axis=1)[neighbours]
        order = squared_distances(asked, centres).argsort(axis=1).argsort(axis=1)  # a list's place in the query's order
        needed = np.sort(np.take_along_axis(order, home, axis=1).ravel())
        return cls(centres, rotation, int(needed[int(COVERAGE * (len(needed) - 1))]) + 1, ids, sample)

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        return squared_distances(vectors, self.centres).argmin(axis=1).astype(np.int64)

    def probed_by(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Which lists each query probes, a column a list, and its limit.

        The limit is the squared distance to the query's k-th neighbour in the sample: no
        final neighbour is farther.  Without so many neighbours there it probes all lists.
        """
        order = squared_distances(vectors, self.centres).argsort(axis=1).argsort(axis=1)
        if len(self.sample) < k:
            return np.ones(order.shape, bool), np.full(len(ids), np.inf)
        between = squared_distances(vectors, self.sample)
        between[ids[:, None] == self.sample_ids] = np.inf
        near = np.argpartition(between, k - 1, axis=1)[:, :k]
        limits = np.take_along_axis(between, near, axis=1).max(axis=1)
        probed = (order < self.probes) | np.isinf(limits)[:, None]
        probed[np.arange(len(ids))[:, None], self.lists_of(self.sample)[near]] = True
        return probed, limits * (1 + 1e-9) + 1e-12 * (vectors**2).sum(axis=1)  # room for rounding


def scan_list(queries: np.ndarray, limits: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that the tests leave, from squared-distance limits for each query.

    ``known`` marks vectors of the sample; only their whole distance can drop them.
    """
    dims = queries.shape[1]
    turned_queries, turned = queries @ rotation, vectors @ rotation
    part = slice(0, DIMENSION_BLOCK)
    partial = squared_distances(turned_queries[:, part], turned[:, part])
    for start in range(DIMENSION_BLOCK, dims + DIMENSION_BLOCK, DIMENSION_BLOCK):
        seen = min(start, dims)
        # Under the hypothesis that a candidate is near enough, its partial distance rarely passes this.
        allowed = limits * (seen / dims) * ((1 + SURENESS / np.sqrt(seen)) ** 2 if seen < dims else 1 + 1e-9)
        if start == DIMENSION_BLOCK:
            query, row = np.nonzero((partial <= allowed[:, None] + 1e-12) | (known & (seen < dims)))
            sums = partial[query, row]
        else:
            alive = (sums <= allowed[query] + 1e-12) | (known[row] & (seen < dims))
            query, row, sums = query[alive], row[alive], sums[alive]
        if seen < dims:
            part = slice(seen, seen + DIMENSION_BLOCK)
            sums = sums + ((turned_queries[query, part] - turned[row, part]) ** 2).sum(axis=1)
    return query, row


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """About the ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Columns ``query_id``, ``rank`` (from 1), the key and ``score``, the exact distance; ties
    go to the smaller key, and a row is never its own result.  NULL, empty and zero vectors
    and those with NULL or non-finite components take no part; vectors of another dimension
    are no candidates; repeated rows count each.  The index is fitted on at most
    ``SAMPLE_ROWS`` rows and holds every row.  Lists are searched in slots, whose number
    follows that of the rows, so that a long list is shared out.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.size(vector) > 0)
    rows = usable.select(F.col(key).alias("key"), F.col(vector).alias("vector")).orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).toArrow().combine_chunks()
    slots = 1 + vectors.count() // (LISTS * SLOT_ROWS)
    fitted = {}
    if rows.num_rows:
        for ids, sample in valid_vectors(rows.column("key").chunk(0), rows.column("vector").chunk(0)):
            ids, sample = ids[sample.any(axis=1)], sample[sample.any(axis=1)]
            if len(ids):
                fitted[sample.shape[1]] = ListIndex.fit(ids, sample, k)
    index = spark.sparkContext.broadcast(fitted)

    def list_of(matrix: np.ndarray) -> np.ndarray:
        found = index.value.get(matrix.shape[1])
        return np.where(matrix.any(axis=1), found.lists_of(matrix) if found else 0, -1)

    def probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("dims", pa.int32()), ("part", pa.int64()), ("query_ids", pa.binary()), ("queries", pa.binary()), ("limits", pa.binary())])
        for batch in batches:
            for ids, matrix in valid_vectors(batch.column("key"), batch.column("vector")):
                ids, matrix = ids[matrix.any(axis=1)], matrix[matrix.any(axis=1)]
                for start in range(0, len(ids), BLOCK_ROWS // 4):
                    some, asked = ids[start : start + BLOCK_ROWS // 4], matrix[start : start + BLOCK_ROWS // 4]
                    found = index.value.get(matrix.shape[1])
                    probed, limits = found.probed_by(some, asked, k) if found else (np.ones((len(some), 1), bool), np.full(len(some), np.inf))
                    for part in np.flatnonzero(probed.any(axis=0)).tolist():
                        mine = probed[:, part]
                        row = {"dims": matrix.shape[1], "part": part, "query_ids": some[mine].tobytes(), "queries": asked[mine].tobytes(), "limits": limits[mine].tobytes()}
                        yield pa.RecordBatch.from_pylist([row], schema=schema)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dims = batch.column("dims")[row].as_py()
                query_ids, ids = (np.frombuffer(batch.column(name)[row].as_buffer(), np.int64) for name in ("query_ids", "ids"))
                asked, matrix = (np.frombuffer(batch.column(name)[row].as_buffer()).reshape(-1, dims) for name in ("queries", "vectors"))
                found = index.value.get(dims)
                limits = np.frombuffer(batch.column("limits")[row].as_buffer())
                rotation, known = (found.rotation, np.isin(ids, found.sample_ids)) if found else (np.eye(dims), np.zeros(len(ids), bool))
                query, near = scan_list(asked, limits, matrix, rotation, known)
                other = query_ids[query] != ids[near]
                query, near = query[other], near[other]
                distance = np.sqrt(((asked[query] - matrix[near]) ** 2).sum(axis=1))
                order = np.lexsort((ids[near], distance, query))
                kept = order[np.arange(len(order)) - np.searchsorted(query, query[order]) < k]
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query[kept]]), pa.array(ids[near[kept]]), pa.array(distance[kept])], ["query_id", "found", "score"])

    blocks = pack_blocks(usable, key, vector, lambda matrix: matrix, list_of).where("part >= 0").withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    asked = queries.select(F.col(key).alias("key"), F.col(vector).alias("vector")).mapInArrow(
        probes, BLOCK_SCHEMA.replace("ids", "query_ids").replace("vectors", "queries") + ", limits binary"
    )
    asked = asked.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))))
    found = blocks.join(asked, ["part", "slot", "dims"]).mapInArrow(scan, "query_id long, found long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias(key), "score")
