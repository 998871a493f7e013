"""The operations applied to the stored tables with production parameters.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm import (
    decontaminate,
    embeddings,
    language_model,
    lines,
    pieces,
    quality,
    ranked_search,
    repeats,
    simhash,
    surrogates,
    whitening,
)
from txlens.llm import token_counts as prefix_tokens
from txlens.llm.staging import stage


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of each document, by fingerprints of three-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return embeddings.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"), min_cosine=0.93)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in ten-word passages of a benchmark item, and the items that it holds nearly."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.contamination(docs, items, window_words=10, slack=2)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "near_ids",
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier line of the corpus nearly repeats."""
    return lines.drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"), min_similarity=0.8)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    statistics = stage(quality.with_statistics(docs), "statistics")
    model = quality.fit(statistics, training_labels(spark, folder))
    return quality.score(statistics, model).select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that may be learnt from; the others measure the result."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(~_held_out(3, 1))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document, learnt from nine tenths of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = language_model.score_texts(docs, learn_from=docs.where(~_held_out(10, 0)))
    return scored.select("doc_id", _held_out(10, 0).alias("held_out"), *scored.columns[1:])


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by surrogates. Production runs take the key from a vault."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return surrogates.replace_personal_data(docs, secret=spark.conf.get("spark.txlens.surrogateKey", "unset"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to the same text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = pieces.load_model(model_file())
    decoded = pieces.decode(pieces.encode(docs, model, keep=["text"]), model, "decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), same.alias("restored"))


def model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts(spark: SparkSession, folder: str, max_tokens: int = 2048) -> DataFrame:
    """Number of tokens of each document, and whether it is too long for a context of ``max_tokens``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = prefix_tokens.prefix_counts(sized, prefix_tokens.load_word_pieces(word_model_file()), keep=["n_bytes"])
    counted = counted.select("doc_id", "n_bytes", prefix_tokens.total_tokens().alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def word_model_file() -> str:
    """The model with marked word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    removed = repeats.remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of each embedding."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), components=16)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return ranked_search.search(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), best=10)
