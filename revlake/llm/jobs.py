"""Ready-made jobs over a folder of corpus tables.

Each job takes a Spark session and a folder holding ``documents``, ``pages``,
``embeddings`` and ``labels`` as Parquet, applies one operator to the whole table and
returns its result in a compact form: digests stand in for token ids and texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake import storage
from revlake.llm import byte_bpe, chosen_paths, neighbour_search, packing, product_search, quality, repeated_text, secret_scan, similar_documents, toxicity, web_archives
from revlake.llm.labelled import held_out

#: Token that closes a document in packed sequences.
END_OF_DOCUMENT = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again, to prove the round trip."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, in order, into training sequences of at most 4096 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For one vector in fifty, the five others with the largest quantised inner product, exactly."""
    vectors = table(spark, data_dir, "embeddings")
    return product_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For one vector in a hundred, its ten nearest others, approximately."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbour_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold."""
    path = storage.fresh_dir(spark, "web-archives")
    web_archives.write_archives(table(spark, data_dir, "pages"), path)
    return web_archives.read_archives(spark, path).select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the labelled ones."""
    documents = table(spark, data_dir, "documents")
    found = quality.score(documents, quality.fit(documents, table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a classifier that learns from weak voters."""
    documents = table(spark, data_dir, "documents")
    found = toxicity.score(documents, toxicity.fit(documents, table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= toxicity.REJECT_AT).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document by kind and place."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, ("assign", "access", "hex")), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def without_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the 100-byte passages that occur earlier in the corpus."""
    found = repeated_text.remove_repeated(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return similar_documents.similar_groups(table(spark, data_dir, "documents"), words=4, percent=85)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word pairs have a Jaccard similarity of at least 0.8; the first of each group is kept."""
    found = chosen_paths.near_duplicates(table(spark, data_dir, "documents"), words=2)
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))
