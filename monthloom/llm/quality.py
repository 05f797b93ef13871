"""Document quality scoring with k-nearest neighbours in a latent semantic space.

Each text has three feature groups: hashed words, character-class trigrams (shapes), and the gaps
between repeated words and phrases. The TF-IDF weighted counts are projected onto the top singular
vectors of a labelled sample. The sample is broadcast, and exact cosine similarities between each
document and every example are computed in batches. A document's score is the similarity-weighted
mean label of its nearest neighbours.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from monthloom.llm.frames import pack_row
from monthloom.llm.texts import apply_arrow_udf, pieces, utf8_bytes

_WORD_TERMS = 1024
_SHAPE_TERMS = 8**3
_GAP_CLASSES = 24
_FAMILY_OFFSETS = (_WORD_TERMS, _WORD_TERMS + _SHAPE_TERMS)
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + 2 * _GAP_CLASSES
_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9

# Byte classes used for shape trigrams. All other bytes fall into an eighth class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-?",
    bytes(range(128, 256)),
)
_CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        7,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding IDF weights (``rarity``), the latent basis and labelled unit vectors."""

    rarity: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: list[bytes]) -> np.ndarray:
        """Embed UTF-8 texts as latent unit vectors. Texts without words map to the zero vector."""
        return _l2_normalize(
            _apply_tf_idf(np.stack([count_terms(t) for t in texts]), self.rarity)
            @ self.basis
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's k nearest neighbours.

        Examples tied with the k-th neighbour are included.
        """
        cosines = vectors @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.partition(cosines, kth, axis=1)[:, [kth]].clip(
            min=2 * _TIE_TOLERANCE
        )
        row, col = divmod(
            np.flatnonzero(cosines >= cutoff - _TIE_TOLERANCE), len(self.labels)
        )
        weights = np.bincount(row, cosines[row, col], len(vectors))
        label_sum = np.bincount(row, cosines[row, col] * self.labels[col], len(vectors))
        return np.divide(
            label_sum, weights, out=np.zeros(len(vectors)), where=weights > 0
        ).round(9)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the quality score of each UTF-8 text."""
        scores = np.full(len(texts), 0.5)
        for start in range(0, len(texts) if len(self.labels) else 0, _BLOCK_ROWS):
            batch = slice(start, start + _BLOCK_ROWS)
            scores[batch] = self.vote(self.embed(texts[batch].to_pylist()))
        return pa.array(scores)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 32,
    neighbours: int = 7,
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    At most ``max_examples`` documents are sampled by a hash of their ids, which bounds both the
    data collected to the driver and the later broadcast. Null labels are ignored, conflicting
    labels are averaged, and documents are deduplicated by id.
    """
    valid = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    valid = valid.agg(F.avg("label").alias("label")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    subset = valid.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", utf8_bytes().alias("text")).join(
        F.broadcast(subset), "doc_id"
    )
    examples = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    packed = apply_arrow_udf(
        docs.sparkSession, _pack_term_counts, "binary", F.col("text")
    )
    sample = (
        examples.select("doc_id", "label", packed.alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )

    counts = np.zeros((len(sample), _NUM_TERMS), np.float32)
    for row, packed_counts in zip(counts, sample["counts"].to_pylist()):
        term_ids, values = np.frombuffer(packed_counts, "<i4").reshape(2, -1)
        row[term_ids] = values
    doc_freq = (1 + np.count_nonzero(counts, axis=0)) / (1 + len(counts))
    idf = 1 - np.log(doc_freq, dtype=np.float32)
    for start in range(0, len(counts), _BLOCK_ROWS):
        counts[start : start + _BLOCK_ROWS] = _apply_tf_idf(
            counts[start : start + _BLOCK_ROWS], idf
        )
    basis = _top_singular_vectors(counts, dimensions)
    vectors = _l2_normalize((counts @ basis).astype(float))
    return QualityModel(idf, basis, vectors, sample["label"].to_numpy(), neighbours)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1], computed from the full text alone and without a shuffle.

    Null, empty and blank texts match no example and score 0. A model with no examples scores every
    text 0.5. Duplicate rows and rows with a null id are scored normally, an existing ``score``
    column is overwritten, and empty input produces empty output.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    score = apply_arrow_udf(
        spark, lambda texts: model_bc.value.score(texts), "double", utf8_bytes()
    )
    return docs.withColumn("score", score)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their original columns unchanged."""
    scored = score_documents(docs.select(pack_row(), "text"), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")


def count_terms(text: bytes) -> np.ndarray:
    """Count the hashed words, shape trigrams and bucketed repeat gaps in a text."""
    counts = np.zeros(_NUM_TERMS, np.int64)
    for chunk in pieces(text):
        words = np.fromiter(
            map(xxh3_64_intdigest, chunk.lower().split()), np.uint64
        ).view(np.int64)
        if len(words):
            classes = np.frombuffer(
                (b"\n%b\n" % chunk).translate(_CLASS_OF_BYTE), np.uint8
            )
            bigrams = (classes[:-2] * 8 + classes[1:-1]).astype(np.uint16)
            counts += np.concatenate(
                [
                    np.bincount(words & _WORD_TERMS - 1, minlength=_WORD_TERMS),
                    np.bincount(bigrams * 8 + classes[2:], minlength=_SHAPE_TERMS),
                    _count_repeat_gaps(words),
                    _count_repeat_gaps(words[:-2] + 3 * words[1:-1] + 7 * words[2:]),
                ]
            )
    return counts


def _count_repeat_gaps(items: np.ndarray) -> np.ndarray:
    """Return a histogram of gaps between successive occurrences, bucketed by bit length.

    Bucket 0 counts first occurrences.
    """
    order = items.argsort(kind="stable")
    sorted_items = items[order]
    gaps = (order[1:] - order[:-1])[sorted_items[1:] == sorted_items[:-1]]
    counts = np.bincount(np.frexp(gaps)[1], minlength=_GAP_CLASSES)
    counts[0] = len(items) - len(gaps)
    return counts


def _pack_term_counts(texts: pa.Array) -> pa.Array:
    """Serialize each text's term counts as a sparse vector: term indices followed by counts."""
    counts = map(count_terms, texts.to_pylist())
    return pa.array(
        [np.array([*c.nonzero(), c[c > 0]], "<i4").tobytes() for c in counts], "binary"
    )


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Multiply square-root counts by IDF, then L2-normalize each feature group for equal weight."""
    feature_groups = np.split(np.sqrt(counts) * idf, _FAMILY_OFFSETS, axis=1)
    return np.hstack([_l2_normalize(group) for group in feature_groups])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using seeded subspace iteration."""
    subspace = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, 2 * dimensions), np.float32
    )
    for _ in range(4):
        subspace = np.linalg.qr(matrix.T @ (matrix @ subspace))[0]
    projected = (matrix @ subspace).astype(float)
    eigenvectors = np.linalg.eigh(projected.T @ projected)[1][:, ::-1][:, :dimensions]
    return subspace @ eigenvectors.astype(np.float32)
