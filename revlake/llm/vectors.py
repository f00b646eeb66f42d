"""Blocks of vectors: rows of one dimension packed together, so that tasks work on matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: A block of vectors: rows whose vectors have ``dims`` components, ids and vectors as raw 64-bit values.
BLOCK_SCHEMA = "dims int, part long, ids binary, vectors binary"
#: Vectors in a block.
BLOCK_ROWS = 4096


def valid_vectors(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and float64 matrices of the usable vectors, by dimension.

    NULL and empty vectors and those with NULL or non-finite components are left out.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for dims in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == dims)
        flat = pc.cast(pc.list_flatten(vectors.take(pa.array(rows))), pa.float64())
        matrix = pc.fill_null(flat, float("nan")).to_numpy(zero_copy_only=False).reshape(-1, dims)
        usable = np.isfinite(matrix).all(axis=1)
        yield ids.take(pa.array(rows)).to_numpy(zero_copy_only=False)[usable].astype(np.int64), matrix[usable]


def pack_blocks(
    rows: DataFrame, key: str, vector: str, change: Callable[[np.ndarray], np.ndarray], part_of: Callable[[np.ndarray], np.ndarray] | None = None
) -> DataFrame:
    """Blocks of at most :data:`BLOCK_ROWS` vectors after ``change``; ``part_of`` tells each vector's part (0 if not given)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in valid_vectors(batch.column("key"), batch.column("vector")):
                parts = part_of(matrix) if part_of else np.zeros(len(ids), np.int64)
                for part in np.unique(parts).tolist():
                    mine = np.flatnonzero(parts == part)
                    for start in range(0, len(mine), BLOCK_ROWS):
                        chosen = mine[start : start + BLOCK_ROWS]
                        yield pa.RecordBatch.from_pylist(
                            [{"dims": matrix.shape[1], "part": part, "ids": ids[chosen].tobytes(), "vectors": change(matrix[chosen]).tobytes()}],
                            schema=pa.schema([("dims", pa.int32()), ("part", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())]),
                        )

    return rows.select(rows[key].alias("key"), rows[vector].alias("vector")).mapInArrow(run, BLOCK_SCHEMA)
