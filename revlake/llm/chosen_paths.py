"""Near duplicates by chosen paths: a similarity join that branches by minwise tokens.

In every tree the documents start together.  A node picks one minwise token of each of its
documents and gives every token a branch, so similar documents tend to stay together while
others part.  Nodes that have become small are compared exhaustively.  A pair at the limit
may part in one tree; independent trees are repeated until it is found as often as asked.
Nodes that stay large hold documents that all resemble each other; they are linked through
a few of their own, and what these leave alone is compared with the whole node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from revlake import storage
from revlake.llm.buffers import binary_array, blocks
from revlake.llm.components import components
from revlake.llm.word_arrays import mixed

#: Documents of a node that are compared exhaustively, and branchings before a large node is dense.
SMALL, LEVELS = 96, 8
#: Branchings that the number of trees allows for: enough to part a few million unrelated texts.
USUAL_DEPTH = 3
#: Trees compared first, so that the others only look at documents that are not linked yet.
FIRST_TREES = 2
#: Documents of a dense node that all others are compared with first.
HUBS = 8
#: Random orders of all shingles. Minwise tokens follow random points in them.
_random = np.random.default_rng(20250301)
ORDERS = _random.integers(0, 1 << 64, 3, np.uint64)
#: Standard errors that an estimated similarity may fall short and still be looked at.
SLACK = 4.5
BLOCK_BYTES = 1 << 20


def trees_for(percent: int, recall: float) -> int:
    """Trees that find a pair of just the least similarity with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** USUAL_DEPTH))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as rising 64-bit hashes; A-Z count as lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    split = [(text or "").encode().lower().split() for text in texts]
    hashes = {word: xxhash.xxh3_64_intdigest(word) for word in set(chain.from_iterable(split))}
    ends = np.cumsum([0, *map(len, split)])
    flat = np.fromiter(map(hashes.__getitem__, chain.from_iterable(split)), np.uint64, ends[-1])
    rolled = _rolled(flat, words)
    found = []
    for begin, end in zip(ends.tolist(), ends[1:].tolist(), strict=False):
        found.append(np.unique(rolled[begin : end - words + 1] if end - begin >= words else _rolled(flat[begin:end], end - begin)))
    return found


def _rolled(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of every ``words`` words in a row."""
    rolled = np.full(len(hashes) - words + 1 if 0 < words <= len(hashes) else 0, words, np.uint64)
    for i in range(words):
        rolled = mixed(rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(rolled)])
    return rolled


def set_print(own: np.ndarray) -> int:
    """One number for a whole set."""
    return xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63)


def _tokens(words: int, trees: int):
    """Size, print and minwise tokens (two bytes for each tree and level) of every text's shingles."""
    random = np.random.default_rng(trees)
    points = random.integers(0, 1 << 64, (trees, LEVELS), np.uint64)
    order = np.add.outer(np.arange(trees), np.arange(LEVELS)) % len(ORDERS)
    places = [order == i for i in range(len(ORDERS))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            sets = shingle_sets(block.column("text").to_pylist(), words)
            tokens = np.zeros((len(sets), trees, LEVELS), np.uint16)
            for own, mine in zip(sets, tokens, strict=True):
                for seed, place in zip(ORDERS, places, strict=True):
                    if len(own):
                        ordered = np.sort(mixed(own ^ seed))
                        mine[place] = ordered[np.searchsorted(ordered, points[place]) % len(own)].astype(np.uint16)
            sizes = list(map(len, sets))
            prints = [set_print(own) if len(own) else None for own in sets]
            flat = binary_array(tokens.view(np.uint8).ravel(), np.arange(len(sets) + 1) * 2 * trees * LEVELS)
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), flat], ["key", "size", "print", "tokens"])

    return run


def _resembling(percent: int, kind: pa.DataType):
    """Of each node, the documents whose tokens resemble another's so far that the two may be similar."""
    limit = percent / 100

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, rows in _groups(batches, "node", ("key", "size", "tree", "sketch")):
            if len(rows) == 1:
                continue
            keys, sizes, trees, sketches = zip(*rows, strict=True)
            tokens = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(rows), -1)
            sizes = np.array(sizes)
            alike = (tokens[:, None] == tokens).mean(axis=2)
            least, most = np.minimum(sizes[:, None], sizes), np.maximum(sizes[:, None], sizes)
            error = np.sqrt(limit * (1 - limit) * (1 / tokens.shape[1] + 1 / (len(ORDERS) * least)))
            found = (alike >= limit - SLACK * error) & (100 * least >= percent * most)
            near = found.sum(axis=1) > 1  # each resembles itself
            if near.any():
                chosen = np.flatnonzero(near)
                columns = [pa.array([node] * len(chosen)), pa.array([trees[i] for i in chosen], pa.int32()), pa.array([keys[i] for i in chosen], kind)]
                yield pa.RecordBatch.from_arrays(columns, ["node", "tree", "key"])

    return run


def _groups(batches: Iterable[pa.RecordBatch], key: str, names: tuple[str, ...]) -> Iterator[tuple[object, list[tuple]]]:
    """Runs of rows with one key; they follow each other, and none is large."""
    key_now, held = None, []
    for batch in batches:
        for own, *row in zip(batch.column(key).to_pylist(), *(batch.column(name).to_pylist() for name in names), strict=True):
            if own != key_now and held:
                yield key_now, held
                held = []
            key_now = own
            held.append(tuple(row))
    if held:
        yield key_now, held


def similar_pairs(sets: list[np.ndarray], labels: list, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that connect all similar ones; sets of one label are connected already."""
    labels = list(labels)
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    for place, i in enumerate(order):
        for j in order[place + 1 :]:
            small, large = sets[i], sets[j]
            if 100 * len(small) < percent * len(large):
                break
            if labels[i] == labels[j]:
                continue
            at = np.searchsorted(large, small)
            shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
            if 100 * shared >= percent * (len(small) + len(large) - shared):
                yield i, j
                old, new = labels[j], labels[i]
                labels = [new if label == old else label for label in labels]


def _links(percent: int, kind: pa.DataType):
    """Links within each node."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _groups(batches, "node", ("key", "label", "shingles")):
            keys, labels, shingles = zip(*dict((row[0], row) for row in rows).values(), strict=True)
            pairs = list(similar_pairs([np.frombuffer(own, np.uint64) for own in shingles], labels, percent))
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array([keys[pair[i]] for pair in pairs], kind) for i in (0, 1)], ["a", "b"])

    return run


def _sets(words: int):
    """The shingles of each text, and their print beside the expected one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            sets = shingle_sets(block.column("text").to_pylist(), words)
            prints = pa.array([set_print(own) for own in sets], pa.int64())
            flat = binary_array(np.concatenate(sets).view(np.uint8), 8 * np.cumsum([0, *map(len, sets)]))
            yield pa.RecordBatch.from_arrays([block.column("key"), block.column("print"), prints, flat], ["key", "print", "own", "shingles"])

    return run


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = storage.fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def grow_trees(heads: DataFrame, trees: int) -> tuple[DataFrame, DataFrame]:
    """Branch all documents in all trees: the rows of small nodes, and those of nodes that stay large, with their size."""
    path = F.substring("tokens", F.col("tree") * 2 * LEVELS + 1, F.lit(2 * LEVELS))
    rows = heads.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    rows = rows.select("key", "size", "sketch", "tree", path.alias("path"), F.xxhash64("tree").alias("node"))
    small = []
    for level in range(LEVELS):
        rows = rows.drop("n").withColumn("node", F.xxhash64("node", F.substring("path", 2 * level + 1, 2)))
        large = _stored(rows.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > SMALL), "large-nodes")
        small.append(rows.join(large, "node", "left_anti"))
        rows = _stored(rows.join(large, "node"), "branches")
        if rows.isEmpty():
            break
    return reduce(DataFrame.unionByName, small), rows.select("tree", "node", "key", "n")


def _parts(n: str) -> Column:
    """Numbers of the parts into which ``n`` documents are dealt."""
    return F.sequence(F.lit(0).cast("long"), F.ceil(F.col(n) / SMALL) - 1)


def _part_of(key: str, n: str) -> Column:
    return F.pmod(F.xxhash64(key), F.ceil(F.col(n) / SMALL))


def with_hubs(dense: DataFrame) -> DataFrame:
    """Dense nodes in small parts, each with the same few documents of its node."""
    hubs = dense.groupBy("node", "n").agg(F.array_distinct(F.array(*(F.min_by("key", F.xxhash64("key", F.lit(i))) for i in range(HUBS)))).alias("hubs"))
    hubs = hubs.select("node", F.explode("hubs").alias("key"), "n").select("node", "key", F.explode(_parts("n")).alias("part"))
    rows = dense.select("node", "key", _part_of("key", "n").alias("part")).unionByName(hubs)
    return rows.select(F.xxhash64("node", "part").alias("node"), "key")


def with_strays(dense: DataFrame) -> DataFrame:
    """Each document that is not linked with most of its dense node, beside every part of that node."""
    groups = dense.groupBy("node", "label").agg(F.count("*").alias("members"))
    most = groups.groupBy("node").agg(F.max_by("label", F.struct("members", "label")).alias("main"), (F.sum("members") - F.max("members")).alias("strays"))
    rows = dense.join(most.where("strays > 0"), "node")
    stray = rows.where("label != main").select("node", "key", _part_of("key", "strays").alias("one"), F.explode(_parts("n")).alias("other"))
    every = rows.select("node", "key", F.explode(_parts("strays")).alias("one"), _part_of("key", "n").alias("other"))
    return stray.unionByName(every).select(F.xxhash64("node", "one", "other").alias("node"), "key")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, recall: float = 0.9998, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Documents link when the Jaccard similarity of their sets of ``words``-word shingles is
    ``percent`` hundredths or more, which is confirmed on the whole sets.  A pair at that
    limit is found with probability ``recall`` at least in usual corpora, a closer pair
    more often, equal sets always.  NULL texts and texts without words have no shingles
    and link with nothing; so do rows with a NULL key, whose component is NULL.  Repeated
    rows are returned as often as they come.  Other columns are left out.
    """
    trees = trees_for(percent, recall)
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    name, kind = rows.schema["key"].dataType.simpleString(), to_arrow_type(rows.schema["key"].dataType)
    sketches = _stored(rows.mapInArrow(_tokens(words, trees), f"key {name}, size long, print long, tokens binary"), "minwise-tokens")

    # Equal sets are one from here on, under their smallest key.
    known = sketches.where("key IS NOT NULL AND print IS NOT NULL")
    heads = known.groupBy("print").agg(F.min(F.struct("key", "size", "tokens")).alias("x")).select("print", "x.*")
    heads = _stored(heads, "distinct-sets")
    small, dense = grow_trees(heads.withColumn("sketch", F.col("tokens")), trees)
    small = small.select("node", "tree", "key", "size", "sketch").repartition("node").sortWithinPartitions("node")
    small = _stored(small.mapInArrow(_resembling(percent, kind), f"node long, tree int, key {name}"), "small-nodes")

    wanted = small.select("key").union(dense.select("key")).distinct().join(heads.select("key", "print"), "key")
    sets = rows.join(wanted, "key").mapInArrow(_sets(words), f"key {name}, print long, own long, shingles binary")
    sets = _stored(sets.where("print = own").select("key", "shingles"), "shingle-sets")

    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small rows may be long work

    def links(nodes: DataFrame, labels: DataFrame) -> DataFrame:
        nodes = nodes.join(labels, "key", "left").select("node", "key", F.coalesce("label", "key").alias("label"))
        mixed_nodes = nodes.groupBy("node").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("node")
        dealt = nodes.join(mixed_nodes, "node", "left_semi").join(sets, "key").repartition(tasks, "node").sortWithinPartitions("node")
        return dealt.select("node", "key", "label", "shingles").mapInArrow(_links(percent, kind), f"a {name}, b {name}")

    first = F.col("tree") < FIRST_TREES
    nothing = heads.select("key", F.col("key").alias("label")).limit(0)
    found = _stored(links(small.where(first).select("node", "key").unionByName(with_hubs(dense.where(first))), nothing), "first-links")
    labels = _stored(components(found).select(F.col("node").alias("key"), F.col("component").alias("label")), "labels")
    labelled = dense.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    more = links(small.where(~first).select("node", "key").unionByName(with_strays(labelled)), labels)
    groups = components(found.unionByName(more)).select(F.col("node").alias("head"), "component")

    named = heads.select("print", F.col("key").alias("head")).join(groups, "head", "left").select("print", F.coalesce("component", "head").alias("component"))
    found = sketches.join(named, "print", "left")
    return found.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component_id"))
