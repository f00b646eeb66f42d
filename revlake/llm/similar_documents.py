"""Groups of similar documents by the Jaccard similarity of their word shingles.

A first pass keeps each document's least shingles by hash: similar documents must share
several of them, so a document that shares too few with all others is alone.  What is
left falls into candidate groups.  In a large table chance phrases chain many of these
together, so a large one is parted again: only documents whose sketches agree too stay
in one group.  Within each group an inverted index is searched
for documents that share enough shingles (T-occurrence): short lists are merged, long
ones only probed for the candidates that the short ones leave (DivideSkip).

A large candidate group is dealt to blocks twice, at random, and each block is searched
by itself.  That joins near copies, however many, into one connected group, within which
no further link matters; only what is left outside still meets all blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake import storage
from revlake.llm.buffers import binary_array, blocks, byte_view
from revlake.llm.components import components
from revlake.llm.word_arrays import fingerprints, mixed, word_spans
from revlake.operators.key_marks import parted

#: Documents of a candidate group that are searched together; larger groups are dealt to several blocks.
BLOCK = 128
#: Shingles looked at beyond the fewest needed: hundredths of all, and at least so many.
EXTRA, LEAST_EXTRA = 12, 8
#: Bits of a sketch, and standard errors by which two similar documents' sketches may differ more than expected.
SKETCH_BITS, SLACK = 512, 6.5
#: Documents with one rare shingle of which every pair is compared; more are searched from neighbour to neighbour.
FEW = 12


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as rising fingerprints; A-Z count as lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    data, offsets = byte_view(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, firsts = word_spans(data, offsets)
    prints = np.append(fingerprints(data, starts, ends), np.zeros(words, np.uint64))
    rolled = np.zeros(len(prints) - words, np.uint64)
    for i in range(words):
        rolled = mixed(rolled * np.uint64(0x9E3779B97F4A7C15) + prints[i : len(prints) - words + i] + np.uint64(i))
    found = []
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if last - first >= words:
            found.append(np.unique(rolled[first : last - words + 1]))
        elif last > first:
            short = np.zeros(1, np.uint64)
            for value in prints[first:last]:
                short = mixed(short * np.uint64(0xD6E8FEB86659FD93) + value + np.uint64(last - first))
            found.append(short)
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def allowed_misses(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of its shingles a document may lack in any similar one."""
    return size - -(-percent * size // 100)


def must_share(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of their least shingles two similar documents share, if both have ``size`` or more.

    With ``allowed_misses + must_share`` least shingles kept, at most the misses can differ.
    """
    return np.minimum(np.maximum(EXTRA * size // 100, LEAST_EXTRA), size - allowed_misses(size, percent))


def similar_pairs(sets: list[np.ndarray], queries: range, others: range, percent: int, group: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar ones among ``queries`` and ``others``.

    A pair whose sets are connected already is not looked at; ``group`` numbers the
    connected group of each set, and is changed with every link.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(others.start, others.stop), sizes[others.start : others.stop])
    every = np.concatenate([sets[i] for i in others]) if len(others) else np.zeros(0, np.uint64)
    order = np.argsort(every, kind="stable")
    shingles, heads = np.unique(every[order], return_index=True)
    owner, bounds = owner[order], np.append(heads, len(every))
    links = []
    for query in queries:
        own = sets[query]
        place = np.minimum(np.searchsorted(shingles, own), max(0, len(shingles) - 1))
        lists = place[shingles[place] == own] if len(shingles) else place[:0]
        needed = int(-(-percent * len(own) // 100))
        if len(lists) < needed or not needed:
            continue
        lengths = bounds[lists + 1] - bounds[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        skipped = min(needed - 1, int(needed / (0.01 * np.log2(max(2, lengths.max())) + 1)))
        short, long = lists[: len(lists) - skipped], lists[len(lists) - skipped :]
        counts = np.bincount(np.concatenate([owner[bounds[i] : bounds[i + 1]] for i in short.tolist()]), minlength=len(sets))
        found = np.flatnonzero(counts >= needed - skipped)
        found = found[(group[found] != group[query]) & (100 * sizes[found] >= percent * len(own)) & (100 * len(own) >= percent * sizes[found])]
        for other in found.tolist():
            if group[other] == group[query]:
                continue
            shared, left = int(counts[other]), len(long)
            target = percent * (len(own) + int(sizes[other])) / (100 + percent)
            if shared + left < target:
                continue
            theirs = sets[other]  # probing the long lists for one document is a search in its own shingles
            wanted = shingles[long]
            at = np.minimum(np.searchsorted(theirs, wanted), len(theirs) - 1)
            shared += int((theirs[at] == wanted).sum())
            if 100 * shared >= percent * (len(own) + int(sizes[other]) - shared):
                links.append((query, other))
                group[group == group[other]] = group[query]
    return links


def _sketches(words: int, percent: int):
    """Size, fingerprint and least shingles of every text's set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = shingle_sets(block.column("text"), words)
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            prints = [int(mixed(np.add.reduce(mixed(own), keepdims=True) + np.uint64(len(own))).view(np.int64)[0]) if len(own) else None for own in sets]
            kept = allowed_misses(sizes, percent) + must_share(sizes, percent)
            fewest = must_share(-(-percent * sizes // 100), percent)  # a similar document may be that much smaller
            least = np.concatenate([own[:n] for own, n in zip(sets, kept.tolist(), strict=True)])
            least = (least >> np.uint64(24)).astype(np.int64)  # enough bits to find candidates, and less to move
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept)).astype(np.int32)), pa.array(least))
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(sizes), pa.array(prints, pa.int64()), pa.array(fewest), lists], ["key", "size", "node", "fewest", "least"])

    return run


def _sets(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = shingle_sets(block.column("text"), words)
            bounds = 8 * np.cumsum([0, *map(len, sets)])
            yield pa.RecordBatch.from_arrays([block.column("node"), block.column("candidates"), block.column("members"), binary_array(np.concatenate(sets), bounds)], ["node", "candidates", "members", "shingles"])

    return run


def sketch(own: np.ndarray) -> np.ndarray:
    """One bit of the least shingle in each of ``SKETCH_BITS`` equal ranges, packed; 0 where there is none."""
    bits = np.zeros(SKETCH_BITS, np.uint8)
    ranges = (own >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    bits[ranges[first]] = own[first] & np.uint64(1)
    return np.packbits(bits)


def most_different(size: np.ndarray, percent: int) -> np.ndarray:
    """Bits in which the sketches of two similar documents may differ, the smaller one having ``size`` shingles.

    A bit differs only where a shingle does, which bounds small documents for certain.  For
    large ones the bound is statistical and fails less than once in a billion pairs.
    """
    expected = SKETCH_BITS * (100 - percent) / 200
    return np.minimum(size * (100 - percent) // percent, int(expected + SLACK * np.sqrt(expected)))


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(own.as_buffer(), np.uint64) for own in batch.column("shingles")]
        bits = pa.array([sketch(own).tobytes() for own in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(list(map(len, sets)), pa.int64()), bits], ["node", "size", "sketch"])


def close_pairs(shingle: np.ndarray, size: np.ndarray, bits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of documents that share a shingle and may be similar by size and sketch; ``shingle`` is in order.

    The pairs connect all such documents, but are not all of them.
    """

    def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        least, most = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        return (100 * least >= percent * most) & (np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1) <= most_different(least, percent))

    bounds = np.flatnonzero(np.diff(shingle)) + 1
    starts, ends = np.append(0, bounds), np.append(bounds, len(shingle))
    end_of = np.repeat(np.where(ends - starts <= FEW, ends, 0), ends - starts)
    found = []
    for step in range(1, FEW):
        a = np.flatnonzero(np.arange(len(shingle)) + step < end_of)
        a = a[close(a, a + step)]
        found.append((a, a + step))
    for start, end in zip(starts[ends - starts > FEW].tolist(), ends[ends - starts > FEW].tolist(), strict=True):
        left, reached = np.arange(start, end), []
        while len(left):
            if reached:
                one = reached.pop()
            else:
                one, left = int(left[0]), left[1:]
            near = close(np.full(len(left), one), left)
            found.append((np.full(int(near.sum()), one), left[near]))
            reached.extend(left[near].tolist())
            left = left[~near]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _close(percent: int):
    """Pairs of nodes that share a shingle and may be similar; the rows of one shingle follow each other."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            node, shingle, size = (rows.column(name).to_numpy() for name in ("node", "shingle", "size"))
            bits = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
            a, b = close_pairs(shingle, size, bits, percent)
            pairs = np.unique(np.stack([node[a], node[b]]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle = batch.column("shingle").to_numpy()
            last = int(np.searchsorted(shingle, shingle[-1]))  # the last shingle may go on in the next batch
            if held and (last or held[-1].column("shingle")[-1].as_py() != shingle[0]):
                yield found(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            elif last:
                yield found(pa.Table.from_batches([batch.slice(0, last)]))
            held.append(batch.slice(last))
        if held:
            yield found(pa.Table.from_batches(held))

    return run


def _parted(large: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """The sets of large candidate groups in new groups, of documents that sketches show to be close; others are left out."""
    spark = large.sparkSession
    sketches = large.select("node", "shingles").mapInArrow(_sketched, "node long, size long, sketch binary")
    held = rare.join(sketches, "node").select("node", "shingle", "size", "sketch").repartition("shingle").sortWithinPartitions("shingle")
    groups = components(held.mapInArrow(_close(percent), "a long, b long")).withColumnRenamed("component", "candidates")
    members = groups.groupBy("candidates").agg(F.count("*").alias("members"))
    path = storage.fresh_dir(spark, "parted-sets")
    large.select("node", "shingles").join(groups.join(members, "candidates"), "node").select("node", "candidates", "members", "shingles").write.parquet(path)
    return spark.read.parquet(path)


def _search(percent: int):
    """Links within each run of rows of one task key; a key's rows are at most two blocks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def found() -> pa.RecordBatch:
            held.sort(key=lambda row: (row[0], row[1]))
            sets = [np.frombuffer(row[2], np.uint64) for row in held]
            first = sum(row[0] == held[0][0] for row in held)
            alone = first == len(held)
            group = np.unique([row[3] for row in held], return_inverse=True)[1]
            pairs = similar_pairs(sets, range(len(held)) if alone else range(first), range(len(held)) if alone else range(first, len(held)), percent, group)
            return pa.RecordBatch.from_arrays([pa.array([held[i][1] for i, _ in pairs], pa.int64()), pa.array([held[j][1] for _, j in pairs], pa.int64())], ["a", "b"])

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("candidates", "low", "high", "block", "node", "shingles", "component")]
            for candidates, low, high, *row in zip(*columns, strict=True):
                if (candidates, low, high) != key and held:
                    yield found()
                    held = []
                key = (candidates, low, high)
                held.append(row)
        if held:
            yield found()

    return run


def _links(dealt: DataFrame, percent: int) -> DataFrame:
    """Links between the documents of each pair of blocks ``low`` and ``high``, written to the shared folder."""
    path = storage.fresh_dir(dealt.sparkSession, "similar-links")
    rows = dealt.select("candidates", "low", "high", "block", "node", "component", "shingles")
    rows.repartition("candidates", "low", "high").sortWithinPartitions("candidates", "low", "high").mapInArrow(_search(percent), "a long, b long").write.parquet(path)
    return dealt.sparkSession.read.parquet(path)


def _alone(sets: DataFrame, deal: int) -> DataFrame:
    """Every document in one block of its candidate group, drawn anew for each ``deal``."""
    block = F.pmod(F.xxhash64("node", F.lit(deal)), F.ceil(F.col("members") / BLOCK))
    return sets.withColumn("component", F.col("node")).withColumn("block", block).withColumn("low", block).withColumn("high", block)


def _left_over(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of blocks that ``groups`` leave open in each candidate group.

    Documents outside a candidate group's largest connected group lie in its first blocks and
    meet all blocks; those inside lie in the others and only meet the first ones.
    """
    placed = sets.select("node", "candidates").distinct().join(groups, "node", "left").select("node", "candidates", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy("candidates", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("candidates").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("all")).where("all > most.n")
    outer, inner = F.ceil((F.col("all") - F.col("most.n")) / BLOCK), F.ceil(F.col("most.n") / BLOCK)
    placed = placed.join(largest.select("candidates", F.col("most.component").alias("main"), outer.alias("outer"), inner.alias("inner")), "candidates")
    inside, drawn = F.col("component") == F.col("main"), F.xxhash64("node")
    placed = placed.select(
        "node",
        "component",
        F.when(inside, F.col("outer") + F.pmod(drawn, "inner")).otherwise(F.pmod(drawn, "outer")).alias("block"),
        F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")).alias("meets"),
    )
    dealt = sets.join(placed, "node").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("meets") - 1)))
    return dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Documents link when their shingle sets' Jaccard similarity is ``percent`` hundredths or
    more.  NULL texts and texts without words have no shingles and link with nothing;
    repeated rows stay apart only if they have none.  Other columns are left out.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    path = storage.fresh_dir(spark, "shingle-sketches")
    rows.mapInArrow(_sketches(words, percent), f"key {rows.schema['key'].dataType.simpleString()}, size long, node long, fewest long, least array<long>").write.parquet(path)
    sketches = spark.read.parquet(path)

    # Shingles among the least ones of two different sets, and the sets that share enough of them.
    held = sketches.select("node", "fewest", F.explode("least").alias("shingle"))
    mark = F.shiftright("node", 32).cast("int")
    same = Window.partitionBy("shingle")  # one shuffle for the counts and the rows that they choose
    shared = held.select("*", F.min(mark).over(same).alias("low"), F.max(mark).over(same).alias("high"), F.count("*").over(same).alias("n")).where("low != high")
    common = shared.groupBy("node", "fewest").agg(F.collect_set(F.struct("n", "shingle")).alias("common"))
    fewest = F.col("fewest").cast("int")
    rare = common.where(F.size("common") >= fewest).select("node", F.explode(F.slice(F.array_sort("common"), F.lit(1), F.size("common") - fewest + 1)).alias("x"))
    rare_path = storage.fresh_dir(spark, "rare-shingles")
    rare.select("node", "x.shingle").write.parquet(rare_path)
    rare = spark.read.parquet(rare_path)
    hubs = rare.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    candidates = components(rare.join(hubs, "shingle").select(F.col("node").alias("a"), F.col("hub").alias("b"))).withColumnRenamed("component", "candidates")

    members = candidates.groupBy("candidates").agg(F.count("*").alias("members"))
    heads = sketches.groupBy("node").agg(F.min("key").alias("key")).join(candidates.join(members, "candidates"), "node")
    sets_path = storage.fresh_dir(spark, "candidate-sets")
    heads_path = storage.fresh_dir(spark, "candidate-documents")
    heads.write.parquet(heads_path)
    heads = spark.read.parquet(heads_path)
    sets = parted(rows, heads, ["key"])[0].join(heads, "key").select("node", "candidates", "members", "text").mapInArrow(_sets(words), "node long, candidates long, members long, shingles binary")
    sets.write.parquet(sets_path)
    sets = spark.read.parquet(sets_path)
    large = sets.where(F.col("members") > BLOCK)
    if not large.isEmpty():
        large = _parted(large, rare, percent)
        sets = sets.where(F.col("members") <= BLOCK).unionByName(large)
        large = large.where(F.col("members") > BLOCK)
    links = _links(_alone(sets, 0), percent)
    if not large.isEmpty():
        links = links.union(_links(_alone(large, 1), percent))
        links = links.union(_links(_left_over(large, components(links)), percent))
    groups = components(links)

    first = sketches.where("node IS NOT NULL").join(groups, "node", "left").select("node", "key", F.coalesce("component", "node").alias("component"))
    smallest = first.groupBy("component").agg(F.min("key").alias("smallest"))
    of_node = first.select("node", "component").distinct().join(smallest, "component").select("node", "smallest")
    return sketches.join(of_node, "node", "left").select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("smallest", "key").alias("component_id"))
