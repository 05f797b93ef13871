"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Every stage
except the last preserves its input columns, regardless of their names. Text can be of any length,
null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthloom.llm import exact_dedup, mixing, quality, queries, simhash
from monthloom.llm.frames import pack_row
from monthloom.sources.scratch import materialize
from monthloom.sources.table import Table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or that contain no words.

    The classifier is trained on the corpus's quality labels and scores each row on its text alone.
    If the corpus has no usable labels, all rows are kept.
    """
    model = queries.quality_model(spark, sf_dir)
    return quality.filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, then the smallest id.

    Identical rows are collapsed to one, and rows with a null id are dropped.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Identical rows are collapsed to one, and rows with a null id are dropped.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight into shuffled shards, sampling each row at most twice.

    A null source is treated as a separate source. Duplicate rows are sampled together, and rows
    with a null id are dropped.
    """
    mix = mixing.mix_sources(docs, queries.source_weights, queries.MIX_SETTINGS)
    return mix.arrange(docs.select("doc_id", "source", pack_row())).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, packed BPE ids, and digests of the ids and the decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each stage's output in the shared scratch space."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage to ``<folder>/<stage>`` and skip completed stages.

    Checkpoints are written atomically, so an interrupted run resumes at the unfinished stage. A
    checkpoint folder is tied to one corpus, which must not change between attempts.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = Table(spark, f"{folder}/{name}")
        if not checkpoint.exists():
            checkpoint.overwrite(stage(spark, docs, sf_dir), corpus=sf_dir)
        elif (corpus := checkpoint.properties().get("corpus")) != sf_dir:
            raise ValueError(
                f"{checkpoint.folder} was made from {corpus}, not from {sf_dir}"
            )
        docs = checkpoint.read()
    return docs
