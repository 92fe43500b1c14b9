"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as a unit TF-IDF vector of hashed character 1-, 2- and 3-grams. Spherical
k-means fits several centroids per language to cover different scripts, registers and text lengths.
A text is assigned the language of the centroid with the highest cosine similarity, and is rejected
if that similarity is far below what is typical for texts of the same language and length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions import derive
from tapemill.llm.arrays import (
    bounded,
    to_letter_code_points,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tapemill.llm.columns import PassthroughColumns, sanitize_text
from tapemill.session import materialize

UNDETERMINED = "und"

# Sanity check: a label column with more distinct values than this is not a language column.
MAX_LANGUAGES = 1000

# Feature vectors are dense, so limit batches by row count as well as total text length.
_split_batches = partial(bounded, limit=2**18, max_rows=256)

# An odd multiplier with well-distributed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, with each centroid's language and that language's `scatter`.

    The typical cosine similarity between a text of `n` letters and its centroid is
    `sqrt(n / (n + scatter))`.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    scatter: np.ndarray


def train_language_model(
    docs: DataFrame,
    max_texts: int = 2000,
    num_centroids: int = 4,
    feature_bits: int = 12,
    seed: int = 0,
) -> LanguageModel:
    """Train on the (text, lang) rows that have a non-null language and at least one letter.

    The model is fitted on at most `max_texts` distinct texts per language, sampled by hash. This
    bounds the size of each language's clustering task and counts duplicates only once. N-grams are
    hashed to `2**feature_bits` features. If there are no valid rows, the model has no languages.
    """
    examples = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    sample = _sample_per_language(examples.where("lang IS NOT NULL"), max_texts, seed)

    def extract_features(batch: pa.RecordBatch) -> list[pa.Array]:
        counts = count_char_ngrams(batch["text"].to_pylist(), feature_bits)
        offsets = lengths_to_offsets(np.count_nonzero(counts, axis=1))
        return [
            build_list_array(offsets, np.nonzero(counts)[1]),
            build_list_array(offsets, counts[counts > 0]),
        ]

    featurized = PassthroughColumns(
        sample, ["lang", "draw"], text=F.col("text")
    ).annotated(
        "features ARRAY<BIGINT>, counts ARRAY<FLOAT>", extract_features, _split_batches
    )
    featurized = materialize(featurized)
    features, doc_counts = (
        featurized.select(F.explode("features")).groupBy("col").count().toArrow()
    )
    doc_frequency = np.zeros(2**feature_bits)
    doc_frequency[features.to_numpy()] = doc_counts.to_numpy()
    idf = (1 + np.log((1 + featurized.count()) / (1 + doc_frequency))).astype(
        np.float32
    )

    def fit_centroids(table: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(table.sort_by("draw"), idf, num_centroids, seed)

    centroids = featurized.groupBy("lang").applyInArrow(
        fit_centroids,
        "lang STRING, number BIGINT, centroid ARRAY<FLOAT>, scatter DOUBLE",
    )
    table = centroids.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    centroid_matrix = (
        pc.list_flatten(table["centroid"]).to_numpy().reshape(-1, len(idf))
    )
    return LanguageModel(
        idf, centroid_matrix, table["lang"].to_pylist(), table["scatter"].to_numpy()
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_similarity_ratio: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` to every row without a shuffle.

    `score` is the cosine similarity to the nearest centroid, and `lang_pred` is that centroid's
    language, even for rejected texts. A text is rejected if its score is below
    `min_similarity_ratio` times the typical score for its length and language.

    Texts that are null or have no letters are labeled `und`, score 0 and are rejected. A model with
    no languages labels every text `und` but rejects only those without letters. Long texts are not
    truncated. Ties are broken by language label in code point order. Results depend only on the
    text, so duplicate rows get the same result. Empty input returns an empty result. The columns in
    `keep` (all by default) pass through unless their names collide with output columns.
    """
    return PassthroughColumns(docs, keep, text=sanitize_text()).annotated(
        "lang_pred STRING, score DOUBLE, rejected BOOLEAN",
        lambda batch: _classify(batch["text"], model, min_similarity_ratio),
        _split_batches,
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.5
) -> DataFrame:
    """Return the rows that `identify_languages` would accept, without adding columns."""

    @F.arrow_udf("boolean")
    def is_rejected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = _split_batches([pa.record_batch({"text": texts})])
            rejection_masks = [
                _classify(chunk["text"], model, min_similarity_ratio)[-1]
                for chunk in chunks
            ]
            yield pa.chunked_array(rejection_masks, pa.bool_()).combine_chunks()

    return docs.where(~is_rejected(sanitize_text()))


def count_char_ngrams(texts: Sequence[str], feature_bits: int) -> np.ndarray:
    """Count hashed character unigrams, bigrams and trigrams for each text.

    Each letter is counted alone, with the preceding character, and with both neighbors. Case is
    ignored, and all non-letter characters map to the same word boundary marker.
    """
    code_points, offsets = to_letter_code_points(texts)
    unigrams = code_points * _HASH_MULTIPLIER
    bigrams = (
        (unigrams ^ unigrams >> 15) + np.roll(code_points, 1) + 1
    ) * _HASH_MULTIPLIER
    trigrams = (
        (bigrams ^ bigrams >> 15) + np.roll(code_points, -1) + 1
    ) * _HASH_MULTIPLIER
    letter_indices = np.flatnonzero(code_points)
    row_offsets = (
        offsets_to_parent_indices(np.searchsorted(letter_indices, offsets))
        << feature_bits
    )
    flat_indices = np.empty((3, len(letter_indices)), np.int64)
    for ngram_indices, hashes in zip(flat_indices, (unigrams, bigrams, trigrams)):
        np.add(
            row_offsets,
            hashes.take(letter_indices) >> (32 - feature_bits),
            out=ngram_indices,
        )
    counts = np.bincount(flat_indices.ravel(), minlength=len(texts) << feature_bits)
    return counts.astype(np.float32).reshape(len(texts), -1)


def _sample_per_language(examples: DataFrame, max_texts: int, seed: int) -> DataFrame:
    """Sample the `max_texts` distinct texts with the smallest hashes for each language.

    Most other rows are filtered out during the scan. A language that yields too few texts, because
    its rows are mostly duplicates or have no letters, is resampled at a higher rate.
    """
    lang_counts = examples.groupBy("lang").count()
    rates = materialize(
        lang_counts.select("lang", (2 * max_texts / F.col("count")).alias("rate"))
    )
    if rates.count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} different languages")
    hashed = examples.withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(2**53))
    )
    rates = derive(rates, covered="0D", held="0L")
    samples = []
    while not samples or not rates.isEmpty():
        sample = materialize(
            hashed.join(F.broadcast(rates), "lang")
            .where(f"draw / {2**53} >= covered AND draw / {2**53} < rate")
            .where(F.col("text").rlike(r"\p{L}"))
            .groupBy("lang", "draw")
            .agg(F.min("text").alias("text"))
        )
        samples.append(sample)
        sample_counts = rates.join(sample.groupBy("lang").count(), "lang", "left")
        sample_counts = derive(sample_counts, held="held + coalesce(count, 0)")
        below_target = sample_counts.where(f"held < {max_texts:d} AND rate < 1")
        next_rate_sql = f"rate * {2 * max_texts:d} / (held + 1) AS rate"
        rates = materialize(
            below_target.selectExpr("lang", next_rate_sql, "rate AS covered", "held")
        )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = reduce(DataFrame.union, samples).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= max_texts)


def _compute_tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def _fit_spherical_kmeans(
    table: pa.Table, idf: np.ndarray, num_centroids: int, seed: int
) -> pa.Table:
    """Run spherical k-means on one language's texts until total similarity stops improving.

    Empty clusters are dropped.
    """
    counts = np.zeros((len(table), len(idf)), np.float32)
    features = table["features"].combine_chunks()
    nonzero_indices = (
        features.value_parent_indices().to_numpy(),
        features.flatten().to_numpy(),
    )
    counts[nonzero_indices] = pc.list_flatten(table["counts"]).to_numpy()
    vectors = _compute_tfidf_vectors(counts, idf)

    assignments = np.random.default_rng(seed).permutation(len(vectors)) % num_centroids
    previous_similarity = -np.inf
    total_similarity = 0.0
    while total_similarity > previous_similarity:
        membership = np.unique(assignments)[:, None] == assignments
        centroids = _l2_normalize(membership.astype(np.float32) @ vectors)
        cosines = vectors @ centroids.T
        assignments = cosines.argmax(axis=1)
        previous_similarity = total_similarity
        total_similarity = cosines.max(axis=1).sum(dtype=np.float64)
    scatter = np.median((cosines.max(axis=1) ** -2 - 1) * counts.sum(axis=1) / 3)
    return pa.table(
        {
            "lang": pa.repeat(table["lang"][0], len(centroids)),
            "number": np.arange(len(centroids)),
            "centroid": list(centroids),
            "scatter": np.full(len(centroids), max(float(scatter), 0.0)),
        }
    )


def _classify(
    texts: pa.Array, model: LanguageModel, min_similarity_ratio: float
) -> list[pa.Array]:
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    labels = np.array([*model.languages, UNDETERMINED], object)
    nearest = np.full(len(texts), -1)
    score = np.zeros(len(texts))
    is_accepted = has_letter
    if model.languages:
        counts = count_char_ngrams(texts.to_pylist(), len(model.idf).bit_length() - 1)
        cosines = _compute_tfidf_vectors(counts, model.idf) @ model.centroids.T.astype(
            np.float64
        )
        nearest = np.where(has_letter, cosines.argmax(axis=1), -1)
        score = np.where(has_letter, cosines.max(axis=1).clip(0, 1).round(6), 0)
        num_letters = np.maximum(counts.sum(axis=1) / 3, 1)
        typical_score = np.sqrt(num_letters / (num_letters + model.scatter[nearest]))
        is_accepted = has_letter & (score >= min_similarity_ratio * typical_score)
    return [
        pa.array(labels[nearest], pa.string()),
        pa.array(score),
        pa.array(~is_accepted),
    ]
