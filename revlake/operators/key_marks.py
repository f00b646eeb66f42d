"""Joins with a long list of keys that move only the rows which may have one of them.

A join with more keys than fit a broadcast sends every row through the shuffle, with its
text, even if few rows have a listed key.  Here the keys are marked in bit maps of a fixed
size first, which every task gets.  A row whose mark is missing surely has no listed key
and stays where it is; only the others are joined.  However long the list is, the bit maps
stay as small; a very long one lets more rows through that the join then rejects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bit maps of 32,768 bits each; 16 MB together.
MAPS = 4096
_MAP, _BIT, _BITS, _HASH = "__map", "__bit", "__bits", "__hash"


def bit_maps(hashes: DataFrame) -> DataFrame:
    """The bit maps in which every value of the only column, a 64-bit hash, is marked."""
    value = F.col(hashes.columns[0])
    places = hashes.select(value.bitwiseAND(MAPS - 1).alias(_MAP), F.shiftright(value, 12).bitwiseAND(32767).alias(_BIT))
    return places.repartition(_MAP).groupBy(_MAP).agg(F.bitmap_construct_agg(_BIT).alias(_BITS))


def with_mark(rows: DataFrame, value: Column, maps: DataFrame, mark: str) -> DataFrame:
    """Add a boolean ``mark``: whether the row's hash ``value`` may be among those of the bit maps."""
    marked = rows.withColumn(_HASH, value)
    marked = marked.join(F.broadcast(maps), F.col(_HASH).bitwiseAND(MAPS - 1) == F.col(_MAP), "left")
    bit = F.shiftright(_HASH, 12).bitwiseAND(32767).cast("int")
    byte = F.conv(F.hex(F.substring(_BITS, F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = F.floor(byte / F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), bit.bitwiseAND(7) + 1)) % 2 == 1
    return marked.withColumn(mark, F.coalesce(found, F.lit(False))).drop(_HASH, _MAP, _BITS)


def parted(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that may have one of the ``keys`` in the columns ``on``, and those that surely have none."""
    hashes = keys.select(F.xxhash64(*(F.col(name).cast(rows.schema[name].dataType) for name in on)).alias(_HASH))
    marked = with_mark(rows, F.xxhash64(*on), bit_maps(hashes), "__listed")
    return marked.where("__listed").drop("__listed"), marked.where("NOT __listed").drop("__listed")


def having(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows with one of the keys: a left semi join."""
    return parted(rows, keys, on)[0].join(keys, list(on), "left_semi").select(*rows.columns)


def lacking(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows with none of the keys, those with a NULL key included: a left anti join."""
    listed, others = parted(rows, keys, on)
    return others.unionByName(listed.join(keys, list(on), "left_anti").select(*rows.columns))
