"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text), ``embeddings`` (vec_id, embedding, label) and
``labels`` (doc_id, quality, toxic), each as ``<name>.parquet``. Tokenizer files are loaded from
``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, sha2, size

from billfold.llm import packing, quality, sentence_pieces, sharding, token_files
from billfold.llm.jaccard import find_similarity_components
from billfold.llm.neighbours import embedding_classes
from billfold.llm.repeats import remove_repeats
from billfold.llm.runtime import to_utf8_bytes
from billfold.llm.tokens import JsonTokenizer, token_count, get_vocabulary_path
from billfold.llm.top_k import top_inner_products
from billfold.sources.scratch import new_scratch_path
from billfold.sources.tables import table_path

SHARDS = 40
SEQUENCE_TOKENS = 1024
END_ID = 2

# Grades for labelled documents, from worst to best.
TOXIC, JUNK, CLEAN = 0, 1, 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with all its columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def byte_tokenizer() -> JsonTokenizer:
    """Return the byte-level tokenizer used for shard balancing and sequence packing."""
    return JsonTokenizer(get_vocabulary_path("byte_bpe_50k.json"))


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.OrdinalModel:
    """Fit a quality model on the labelled documents. Toxic takes precedence over junk.

    Toxic is the lowest grade because each additional toxic word lowers the score, and only the
    lowest and highest grades have unbounded score ranges.
    """
    ratings = spark.read.parquet(table_path(data_dir, "labels")).selectExpr(
        "doc_id",
        f"""CASE WHEN toxic = 1 THEN {TOXIC}
            WHEN quality = 0 THEN {JUNK}
            WHEN quality = 1 AND toxic = 0 THEN {CLEAN} END AS grade""",
    )
    return quality.fit_grades(read_documents(spark, data_dir), ratings)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shards and slots, balancing bytes, tokens and rows and co-locating duplicates."""
    doc_stats = sharding.compute_document_stats(
        _read_texts(spark, data_dir), byte_tokenizer()
    )
    return sharding.assign_shards(
        doc_stats, SHARDS, "text_hash", ["size", "n_tokens"]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    docs = _read_texts(spark, data_dir)
    chunks = packing.chunk_documents(docs, byte_tokenizer(), SEQUENCE_TOKENS, END_ID)
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return find_similarity_components(_read_texts(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    return embedding_classes(spark.read.parquet(table_path(data_dir, "embeddings")))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and their decoded text."""
    model = sentence_pieces.SentencePieceModel(
        get_vocabulary_path("piece_bpe_32k.model")
    )
    encoded = sentence_pieces.encode_texts(_read_texts(spark, data_dir), model)
    return sentence_pieces.decode_ids(encoded, model).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each ``vec_id`` divisible by 50."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``kept`` flag."""
    model = fit_quality_model(spark, data_dir)
    return quality.grade_documents(_read_texts(spark, data_dir), model, CLEAN).drop(
        "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    n_bytes = length(to_utf8_bytes("text")).cast("long")
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tokenized corpus to token files, then read them back and summarise each document."""
    output_dir = output or new_scratch_path(spark, "tokens")
    tokenizer = JsonTokenizer(get_vocabulary_path("word_bpe_49k.json"))
    token_files.write_tokens(
        _read_texts(spark, data_dir), tokenizer, output_dir, END_ID
    )
    return token_files.read_tokens(spark, output_dir).select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
