"""Clean a document table and pack it for training.

``STAGES`` lists the steps in order.  Each takes a session, the documents that the step
before kept and the folder of source tables.  All but the last return documents, with
the same columns; ``run`` writes every result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake import storage
from revlake.llm import packing, repeated_text, secret_scan, similar_documents, toxicity
from revlake.llm.jobs import END_OF_DOCUMENT, table, tokenizer_file
from revlake.operators.key_marks import parted


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, table(spark, sf_dir, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id, in one row.

    Documents without words are alike to none.  Rows without an id stay: no group can name them.
    """
    path = storage.fresh_dir(spark, "similar-groups")
    similar_documents.similar_groups(docs.where("doc_id IS NOT NULL"), words=5, percent=80).write.parquet(path)
    groups = spark.read.parquet(path)
    of_id = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(F.col("doc_id") != F.col("component_id")).alias("alike"))
    concerned = of_id.where("alike OR rows > 1")
    listed, kept = parted(docs, concerned, ["doc_id"])
    once = listed.join(concerned.where("NOT alike"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(listed.join(concerned, "doc_id", "left_anti").select(*docs.columns)).unionByName(once.select(*docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier; characters cut in half go too. NULL texts stay NULL."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    found = repeated_text.remove_repeated(docs, carry=["text", *others])
    # Halves of characters become replacement characters; those that the text itself has step aside.
    mark, aside = F.lit("\ufffd"), F.lit("\uffff\ufffe")
    text = F.replace(F.replace(F.make_valid_utf8(F.replace(F.col("kept").cast("string"), mark, aside)), mark, F.lit("")), aside, mark)
    cut = found.withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("carried.text")))
    return _with_length(cut.select("doc_id", "text", *(F.col(f"carried.`{name}`") for name in others))).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder in place of every secret."""
    return _with_length(secret_scan.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)


def _with_length(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars``, where they have it, in line with their text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("keep one of similar documents", keep_one_of_similar),
    ("drop repeated passages", drop_repeated_passages),
    ("redact secrets", redact_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = storage.fresh_dir(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
