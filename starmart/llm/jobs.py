"""The training-data jobs: each reads the tables in a folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    byte_tokens, collocations, curve_packing, filter_audit, grouped_packing, language_models, licences, ordinal_quality, quality_rules,
    vector_search, wavelet_shards,
)
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.word_tokens import tokenizer_file


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The ten best matches, by integer inner product, of every hundredth embedding."""
    vectors = spark.read.parquet(f"{location}/embeddings.parquet")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document is the one kept."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return near_duplicate_groups(docs, percent=85).withColumnRenamed("id", "doc_id")


def graded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Expected grade and top-grade probability of every document, learned from the labels."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    ratings = ordinal_quality.ratings_from_labels(spark.read.parquet(f"{location}/labels.parquet"))
    return ordinal_quality.grade_documents(docs, ordinal_quality.fit(docs, ratings))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document by models of the documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = language_models.learn(docs.where(~held_out))
    models = language_models.calibrate(models, docs.where(~held_out))
    found = language_models.identify_languages(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits", "accepted")


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(spark.read.parquet(f"{location}/documents.parquet"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Text measures of every document and the verdict of the quality rules."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return quality_rules.judge(docs, spark.read.parquet(f"{location}/labels.parquet"))


def token_shards(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as wavelet-matrix token shards and summarise each from its shard."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return wavelet_shards.read_documents(spark, wavelet_shards.write_shards(docs, tokenizer_file(tokenizer_dir)))


def packed_sequences(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    pieces = curve_packing.pack(docs, tokenizer_file(tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_token_round_trip(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's byte-level token ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    encoded = byte_tokens.encode_documents(docs, byte_tokens.rank_file(tokenizer_dir))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """What five text filters remove at every step of every order, per source of the documents."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return filter_audit.audit_filters(docs, spark.read.parquet(f"{location}/labels.parquet"))


def grouped_sequences(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents in as few sequences of 2048 tokens as linear grouping finds."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    pieces = grouped_packing.token_pieces(docs, tokenizer_file(tokenizer_dir))
    places = grouped_packing.place_pieces(pieces.select("id", "length"))
    return (
        pieces.select("id", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
        .join(places, "id").drop("id")
    )


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The closest phrases of two to four words in every language of the documents."""
    return collocations.collocations(spark.read.parquet(f"{location}/documents.parquet"))
