"""Queries that apply each corpus operator to a full table using its production settings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthloom.llm import (
    block_search,
    bpe,
    chat,
    exact_dedup,
    mixing,
    pii,
    quality,
    sharding,
    simhash,
    wordpiece,
)
from monthloom.llm.texts import utf8_bytes
from monthloom.llm.vocabulary import resolve_tokenizer_file

NUM_SHARDS = 8
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
QUALITY_THRESHOLD = 0.3
MIX_SETTINGS = mixing.MixSettings(volume=1.5, max_epochs=2)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SURROGATE_KEY_SETTING = "spark.monthloom.surrogates.secret"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication, ignoring whitespace differences."""
    return exact_dedup.find_copies(read_table(spark, sf_dir, "documents"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
        sharding.text_group_key().alias("text_key"),
    )
    return sharding.assign_shards(
        docs, NUM_SHARDS, F.col("text_key"), F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their spans.

    The secret key is read from the session config ``SURROGATE_KEY_SETTING``. If it is unset, a
    public trial key is used, which gives reproducible results but lets anyone test guesses of the
    original values.
    """
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, None) or "public trial key"
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    replaced = pii.pseudonymize(docs, secret_key)
    return replaced.selectExpr(
        "doc_id", "text", "size(surrogates) AS n_surrogates", "surrogates"
    )


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words and greedy longest-match WordPiece tokens in each document."""
    counter = wordpiece.PieceCounter.from_ranks(resolve_tokenizer_file(VOCABULARY_FILE))
    token_counts = wordpiece.count_tokens(
        read_table(spark, sf_dir, "documents"), counter
    )
    return token_counts.select("doc_id", *wordpiece.COUNT_COLUMNS)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate cluster's smallest id."""
    docs = read_table(spark, sf_dir, "documents")
    clusters = simhash.find_near_copies(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five other vectors by integer inner product for every fiftieth embedding."""
    vectors = block_search.quantize(read_table(spark, sf_dir, "embeddings"), scale=256)
    index = block_search.build_index(vectors)
    return block_search.search(index, vectors.filter("vec_id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in a weighted mix 1.5 times the corpus size."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.mix_sources(docs, source_weights, MIX_SETTINGS).usage()


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 3, 1 and 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, sf_dir, "documents")).drop("packed_ids")


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each row's BPE token ids, with SHA-256 digests for verifying copies of them."""
    return bpe.round_trip(
        docs, bpe.Codec.from_file(resolve_tokenizer_file(VOCABULARY_FILE))
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.score_documents(docs, quality_model(spark, sf_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel:
    """Fit a model on the corpus's quality labels, holding out a fifth for evaluation."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    docs = read_table(spark, sf_dir, "documents")
    return quality.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and trainable text parsed back from the output."""
    formatted = chat.merge_parts(chat.format_parts(turns)).withColumns(
        {
            "turns": chat.parse_turns(F.col("text")),
            "learnt": chat.extract_trainable_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
