"""Removal of passages that occur earlier in the corpus, by suffix arrays.

A byte goes when a string of ``length`` bytes over it also starts earlier: in a document
with a smaller key, or further left in the same one.  All strings of that length are
dealt out by their least k-gram, so that equal ones meet; neighbouring strings with one
least k-gram travel together as a stretch.  Stretches whose k-gram occurs once can hold
no repetition and stay where they are.  Equal stretches are merged before they move, and
suffix arrays over the distinct ones bring equal strings together.  Where a k-gram has
too many different stretches for one array, as a short line in very many texts has, their
strings are dealt out one by one by their own fingerprints instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake import storage
from revlake.llm.buffers import binary_array, blocks, byte_view
from revlake.llm.suffix_array import suffix_array
from revlake.llm.word_arrays import mixed
from revlake.operators.key_marks import having, parted

#: Bytes of the k-grams that decide where a string is compared.
GRAM = 28
#: Stretches' bytes that one suffix array takes; a k-gram with more of them has an array of its own.
ARRAY_BYTES = 1 << 16
#: Bytes of different stretches from which on a k-gram's strings are dealt out one by one; no array takes many more.
CROWDED_BYTES = 1 << 20
_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def span_prints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """64-bit fingerprints of byte spans, which may overlap."""
    if sums is None:
        sums = prefix_sums(data)
    back = np.cumprod(np.append(np.uint64(1), np.full(len(data), _BACK, np.uint64)), dtype=np.uint64)
    return mixed((sums[ends] - sums[starts]) * back[starts])


def prefix_sums(data: np.ndarray) -> np.ndarray:
    powers = np.cumprod(np.append(np.uint64(1), np.full(max(0, len(data) - 1), _BASE, np.uint64)), dtype=np.uint64)[: len(data)]
    return np.append(np.uint64(0), np.cumsum(_CODES[data] * powers, dtype=np.uint64))


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every ``width`` neighbouring values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring strings with one least k-gram.

    For each: the k-gram's fingerprint, start, end, whether the k-gram may stand there
    more than once, and the fingerprint of the whole stretch.
    """
    if len(data) < length:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64))
    sums, places, width = prefix_sums(data), np.arange(len(data) - GRAM + 1), length - GRAM + 1
    grams = span_prints(data, places, places + GRAM, sums)
    least = sliding(grams, width, np.minimum)  # for the string that starts here
    inside = np.ones(len(data) + 1, bool)
    for bound in offsets[1:-1].tolist():  # strings that would reach into the next text
        inside[max(0, bound - length + 1) : bound] = False
    inside = inside[: len(least)]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    new[offsets[:-1][offsets[:-1] < len(least)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(least)) + length - 1
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    keys = least[starts]
    padding = np.zeros(width - 1, np.uint64)
    chosen = grams[grams == sliding(np.concatenate((padding, least, padding)), width, np.maximum)]
    twice = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
    return keys, starts, ends, np.isin(keys, twice).astype(np.int64), span_prints(data, starts, ends, sums)


def _stretch_rows(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 2 << 20):
            data, offsets = byte_view(block.column("text"))
            grams, starts, ends, twice, prints = stretches(data, offsets, length)
            text = np.searchsorted(offsets, starts, side="right") - 1
            columns = [grams.view(np.int64), prints.view(np.int64), (starts - offsets[text]).astype(np.int32), ((ends - starts) * 2 + twice).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), block.column("node").take(pa.array(text)), *map(pa.array, columns[2:])], ["gram", "print", "node", "start", "shape"])

    return run


def _cut_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text, without those of crowded k-grams."""
    for block in blocks(batches, "text"):
        data, offsets = byte_view(block.column("text"))
        flat, text = _wanted(block, crowded=False)
        starts = flat.field("start").to_numpy() + offsets[text]
        raw = data.tobytes()
        found = [raw[a:b] for a, b in zip(starts.tolist(), (starts + flat.field("shape").to_numpy() // 2).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([flat.field("gram"), block.column("node").take(pa.array(text)), flat.field("start"), pa.array(found, pa.binary())], ["gram", "node", "start", "bytes"])


def _wanted(block: pa.RecordBatch, crowded: bool) -> tuple[pa.StructArray, np.ndarray]:
    """The wanted stretches whose k-gram is crowded or is not, and the row of each."""
    wanted = block.column("wanted")
    flat, text = wanted.flatten(), np.repeat(np.arange(block.num_rows), np.diff(wanted.offsets.to_numpy()))
    chosen = np.flatnonzero(flat.field("crowded").to_numpy(zero_copy_only=False) == crowded)
    return flat.take(pa.array(chosen)), text[chosen]


def _single_strings(length: int):
    """Fingerprint and place of every string in the wanted stretches of crowded k-grams."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 2 << 20):
            data, offsets = byte_view(block.column("text"))
            flat, text = _wanted(block, crowded=True)
            strings = flat.field("shape").to_numpy() // 2 - length + 1
            within = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
            start = np.repeat(flat.field("start").to_numpy(), strings) + within
            text = np.repeat(text, strings)
            prints = span_prints(data, offsets[text] + start, offsets[text] + start + length)
            columns = [np.repeat(flat.field("gram").to_numpy(), strings), prints.view(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), block.column("node").take(pa.array(text)), pa.array(start.astype(np.int32))], ["gram", "print", "node", "start"])

    return run


def repeated_ranges(pieces: list[bytes], nodes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, first byte and end of the strings in ``pieces`` that also start earlier, neighbours joined.

    ``nodes`` and ``starts`` tell where in the corpus each piece begins.
    """
    text = b"".join(pieces)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes)
    order = suffix_array(text)
    order = order[order <= len(text) - length]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)
    same = np.zeros(len(order), bool)
    for at in range(1, len(order), 4096):  # neighbours in the suffix array with the same first bytes
        here = order[at : at + 4096]
        same[at : at + 4096] = (strings[here] == strings[order[at - 1 : at - 1 + len(here)]]).all(axis=1)
    group = np.cumsum(~same)
    piece = np.searchsorted(ends, order, side="right")
    valid = order + length <= ends[piece]  # not strings that reach into the next piece
    order, group, piece = order[valid], group[valid], piece[valid]
    offset = order - (ends - sizes)[piece]
    earliest = np.lexsort((starts[piece] + offset, nodes[piece], group))
    group, piece, offset = group[earliest], piece[earliest], offset[earliest]
    place = starts[piece] + offset
    later = np.append(False, group[1:] == group[:-1]) if len(group) else np.zeros(0, bool)
    if later.any():  # rows that repeat a key stand at the same place, which is not earlier
        first = np.maximum.accumulate(np.where(later, 0, np.arange(len(group))))
        later &= (nodes[piece] != nodes[piece[first]]) | (place != place[first])
    marks = np.sort((ends - sizes)[piece[later]] + offset[later])
    begins = np.append(True, np.diff(marks) > 1) if len(marks) else np.zeros(0, bool)
    closes = np.append(begins[1:], True) if len(marks) else begins
    owner = np.searchsorted(ends, marks[begins], side="right")
    closing = np.searchsorted(ends, marks[closes], side="right")
    if (owner != closing).any():  # a run must not join the strings of two pieces
        begins[1:] |= np.diff(np.searchsorted(ends, marks, side="right")) > 0
        closes = np.append(begins[1:], True)
        owner = np.searchsorted(ends, marks[begins], side="right")
    base = (ends - sizes)[owner]
    return owner, marks[begins] - base, marks[closes] - base + length


def with_repeats(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces that may hold a string which occurs twice in all of them, and from where to where these strings reach.

    Equal strings have equal fingerprints, so none is missed.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    strings = np.maximum(0, sizes - length + 1)
    piece = np.repeat(np.arange(len(pieces)), strings)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
    start = offset + (np.cumsum(sizes) - sizes)[piece]
    prints = span_prints(data, start, start + length)
    order = np.argsort(prints)
    same = prints[order[1:]] == prints[order[:-1]]
    twice = np.zeros(len(prints), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    piece, offset = piece[twice], offset[twice]
    heads = np.flatnonzero(np.diff(piece, prepend=-1))
    lasts = np.append(heads[1:], len(piece)) - 1
    return piece[heads], offset[heads], offset[lasts] + length if len(piece) else heads


def _compare(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, rows, held = [], [], 0

        def found() -> pa.RecordBatch:
            pieces, nodes, starts = zip(*rows, strict=True)
            chosen, begin, end = with_repeats(pieces, length)
            nodes, starts = np.asarray(nodes)[chosen], np.asarray(starts)[chosen] + begin
            pieces = [pieces[i][a:b] for i, a, b in zip(chosen.tolist(), begin.tolist(), end.tolist(), strict=True)]
            if not pieces:
                return pa.RecordBatch.from_pydict({"node": pa.array([], pa.int64()), "begin": pa.array([], pa.int32()), "end": pa.array([], pa.int32())})
            owner, begin, end = repeated_ranges(list(pieces), nodes, starts, length)
            return pa.RecordBatch.from_arrays([pa.array(nodes[owner]), pa.array((starts[owner] + begin).astype(np.int32)), pa.array((starts[owner] + end).astype(np.int32))], ["node", "begin", "end"])

        for batch in batches:
            for gram, *row in zip(*(batch.column(name).to_pylist() for name in ("gram", "bytes", "node", "start")), strict=True):
                if held > ARRAY_BYTES and gram != grams[-1]:
                    yield found()
                    grams, rows, held = [], [], 0
                grams.append(gram)
                rows.append(row)
                held += len(row[0])
        if rows:
            yield found()

    return run


def _keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its removed ranges."""
    for block in blocks(batches, "text"):
        data, offsets = byte_view(block.column("text"))
        removed = block.column("removed")
        flat = removed.flatten()
        sizes = pa.compute.fill_null(pa.compute.list_value_length(removed), 0).to_numpy()
        text = np.repeat(np.arange(block.num_rows), sizes)
        change = np.zeros(len(data) + 1, np.int64)
        for name, step in (("begin", 1), ("end", -1)):
            np.add.at(change, np.minimum(flat.field(name).to_numpy() + offsets[text], offsets[text + 1]), step)
        gone = np.cumsum(change[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
        upto = np.append(0, np.cumsum(gone))[offsets]
        spans = np.append(0, np.cumsum(opens))[offsets]
        yield pa.RecordBatch.from_arrays(
            [block.column("key"), block.column("carried"), pa.array(np.diff(offsets)), pa.array(np.diff(upto)), pa.array(np.diff(spans)), binary_array(data[~gone], offsets - upto)],
            ["key", "carried", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated(documents: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Every document without the bytes of ``length``-byte strings that also start earlier.

    Columns: ``key`` (a whole number), ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the remaining UTF-8 bytes.  NULL and short texts stay whole, and so do
    rows with a NULL key.  Rows that repeat a key must be equal; they are not earlier than
    each other.  Of the other columns those named in ``carry`` come along, as a struct ``carried``.
    """
    spark = documents.sparkSession
    nobody = -(1 << 63)
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(nobody)).alias("node"), F.col(key).alias("key"), F.col(text).alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    found = rows.where(F.col("node") != nobody).select("node", "text").mapInArrow(_stretch_rows(length), "gram long, print long, node long, start int, shape int")
    shared = found.groupBy("gram").agg(F.count("*").alias("n"), F.max(F.col("shape") % 2).alias("twice")).where("n > 1 OR twice = 1").select("gram")
    shared_path = storage.fresh_dir(spark, "shared-grams")
    shared.write.parquet(shared_path)
    shared = spark.read.parquet(shared_path)
    path = storage.fresh_dir(spark, "repeated-stretches")
    having(found, shared, ["gram"]).write.parquet(path)
    repeats = spark.read.parquet(path)

    firsts = repeats.groupBy("gram", "print").agg(F.min(F.struct("node", "start", "shape")).alias("first"))
    later = repeats.join(firsts, ["gram", "print"]).where("node != first.node OR start != first.start")
    copies = later.select("node", F.col("start").alias("begin"), (F.col("start") + F.floor(F.col("shape") / 2)).cast("int").alias("end"))
    several = firsts.groupBy("gram").agg(F.count("*").alias("n"), F.max(F.col("first.shape") % 2).alias("twice"), (F.sum(F.floor(F.col("first.shape") / 2)) > CROWDED_BYTES).alias("crowded"))
    several = several.where("n > 1 OR twice = 1").select("gram", "crowded")
    wanted = firsts.join(several, "gram").groupBy("first.node").agg(F.collect_list(F.struct("gram", "first.start", "first.shape", "crowded")).alias("wanted"))
    wanted_path = storage.fresh_dir(spark, "wanted-stretches")
    wanted.write.parquet(wanted_path)
    wanted = spark.read.parquet(wanted_path)
    held = parted(rows, wanted, ["node"])[0].join(wanted, "node").select("node", "text", "wanted")
    pieces = held.mapInArrow(_cut_stretches, "gram long, node long, start int, bytes binary")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # few bytes may be long work, so small parts stay apart
    compared = pieces.repartition(tasks, "gram").sortWithinPartitions("gram").mapInArrow(_compare(length), "node long, begin int, end int")
    strings = held.where(F.exists("wanted", lambda x: x["crowded"])).mapInArrow(_single_strings(length), "gram long, print long, node long, start int")
    earliest = strings.groupBy("gram", "print").agg(F.count("*").alias("n"), F.min(F.struct("node", "start")).alias("first")).where("n > 1")
    again = strings.join(earliest, ["gram", "print"]).where("node != first.node OR start != first.start")
    single = again.select("node", F.col("start").alias("begin"), (F.col("start") + length).alias("end"))
    removed = copies.union(compared).union(single).groupBy("node").agg(F.collect_list(F.struct("begin", "end")).alias("removed"))
    removed_path = storage.fresh_dir(spark, "removed-ranges")
    removed.write.parquet(removed_path)
    removed = spark.read.parquet(removed_path)
    cut, whole = parted(rows, removed, ["node"])
    columns = ("key", "text", "removed", "carried")
    kind, carried = (rows.schema[name].dataType.simpleString() for name in ("key", "carried"))
    return (
        cut.join(removed, "node", "left")
        .select(*columns)
        .unionByName(whole.withColumn("removed", F.lit(None).cast(removed.schema["removed"].dataType)).select(*columns))
        .mapInArrow(_keep, f"key {kind}, carried {carried}, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("key", key)
    )
