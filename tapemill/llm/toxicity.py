"""Detect toxic passages as maximal scoring segments, with extreme-value significance.

Each word is scored by its log-odds of being toxic, with neutral words slightly below zero. A single
linear scan then finds all maximal scoring passages, regardless of position or text length.
A non-toxic text of `n` words is expected to have about `K * n * exp(-lambda * s)` passages scoring
at least `s` by chance (Karlin and Altschul, 1990). This E-value makes passages comparable across
text lengths. A text's evidence score sums its passages' surprisal, `-log(E)`, and a logistic
calibration curve converts that score to a probability.
"""

import math
import operator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions import derive, to_named_columns
from tapemill.llm.arrays import build_list_array
from tapemill.llm.balance import bounded_sample
from tapemill.llm.columns import PassthroughColumns, sanitize_text
from tapemill.llm.lexicon import UNITS_PER_NAT, Lexicon, learn_lexicon
from tapemill.llm.segments import find_maximal_segments
from tapemill.session import materialize

# Calibration uses out-of-fold scores: each text is scored by a lexicon trained on the other folds.
NUM_FOLDS = 5

# Minimum passage score, in nats. The tail of the null distribution is fitted above this threshold.
MIN_PASSAGE_SCORE = 1.0

# Cap on the excess over the threshold for passages in non-toxic texts, which may be mislabelled.
_MAX_CHANCE_EXCESS = 10.0

# Lower bound on the evidence, also used for texts with no passages.
_NO_EVIDENCE = -5.0

_SCAN_RESULT_SCHEMA = (
    "words BIGINT, segments ARRAY<STRUCT<start: BIGINT, end: BIGINT, log_odds: DOUBLE>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, null distribution tail (`decay` is lambda, `rate` is K) and calibration curve."""

    lexicon: Lexicon
    decay: float
    rate: float
    slope: float = 0.0
    intercept: float = 0.0


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 200_000
) -> ToxicityModel:
    """Train on the `docs` (doc_id, text) that have a 0 or 1 label in `labels` (doc_id, toxic).

    At most `max_labelled` labelled documents are sampled by a hash of their id, and the lexicon is
    built from all stems that occur more than once in the sample. Labels with a null id or value are
    ignored, and conflicting labels resolve to toxic. Unless both classes are present, the model
    finds no passages and gives every text the same score, below 0.5 unless all labels were toxic.
    """
    labels_df = labels.selectExpr("doc_id", "int(toxic) != 0 AS toxic").dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels_df = materialize(
        bounded_sample(labels_df, F.xxhash64("doc_id"), max_labelled)
    )
    training_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(labels_df), "doc_id"
    )

    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold scores.
    training_df = derive(
        training_df.drop("doc_id"), fold=f"pmod(xxhash64(text), {NUM_FOLDS})"
    )
    lexicon = learn_lexicon(training_df, NUM_FOLDS)
    out_of_fold_df = PassthroughColumns(
        training_df, ["toxic"], text=F.col("text"), fold=F.col("fold")
    ).annotated(
        _SCAN_RESULT_SCHEMA,
        lambda batch: _scan(lexicon, batch["text"], batch["fold"].to_numpy()),
    )
    out_of_fold_df = materialize(out_of_fold_df)
    model = ToxicityModel(
        lexicon, *_fit_tail_distribution(out_of_fold_df.where("NOT toxic"))
    )
    slope, intercept = _fit_calibration_curve(
        out_of_fold_df.select("toxic", _evidence_score(model).alias("evidence"))
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.01
) -> DataFrame:
    """Return one row (doc_id, score, passages) for each row of `docs`, without a shuffle.

    `score` is the probability that the text is toxic. `passages` lists, in order, every passage
    (start, end, log_odds, e_value) whose E-value is at most `max_e_value`. Offsets are in code
    points, and the end is exclusive. In a run of letters tokenised as n-grams, a passage ends at
    its last n-gram, so it may include a few letters after the term.

    Null, empty and wordless texts have no passages and get the lowest score. Long texts are not
    truncated. Duplicate rows and null ids are scored normally, since the score depends only on the
    text. Empty input produces empty output. Other columns are ignored.
    """
    lexicon = model.lexicon
    scanned_df = PassthroughColumns(docs, ["doc_id"], text=sanitize_text()).annotated(
        _SCAN_RESULT_SCHEMA, lambda batch: _scan(lexicon, batch["text"])
    )
    passages = F.transform(
        "segments",
        lambda segment: segment.withField(
            "e_value", F.exp(-_segment_surprisal(model, segment))
        ),
    )
    return scanned_df.select(
        "doc_id",
        (
            1 / (1 + F.exp(-model.slope * _evidence_score(model) - model.intercept))
        ).alias("score"),
        F.filter(passages, lambda passage: passage["e_value"] <= max_e_value).alias(
            "passages"
        ),
    )


def _scan(
    lexicon: Lexicon, texts: pa.Array, folds: np.ndarray | int = -1
) -> list[pa.Array]:
    tokens = lexicon.tokens(texts.to_pylist(), folds)
    segments = find_maximal_segments(
        tokens.scores, tokens.offsets, round(MIN_PASSAGE_SCORE * UNITS_PER_NAT)
    )
    segment_structs = pa.StructArray.from_arrays(
        [
            tokens.starts[segments.first],
            tokens.ends[segments.last],
            segments.score / UNITS_PER_NAT,
        ],
        ["start", "end", "log_odds"],
    )
    offsets = np.searchsorted(segments.sequence, np.arange(len(texts) + 1))
    return [
        pa.array(np.diff(tokens.offsets)),
        build_list_array(offsets, segment_structs),
    ]


def _segment_surprisal(model: ToxicityModel, segment: Column) -> Column:
    return model.decay * segment["log_odds"] - F.log(model.rate * F.col("words"))


def _evidence_score(model: ToxicityModel) -> Column:
    """Return the sum of positive surprisals, or the maximum if none is positive, on a log scale."""
    surprisals = F.transform(
        "segments", lambda segment: _segment_surprisal(model, segment)
    )
    positive_sum = F.aggregate(
        F.filter(surprisals, lambda x: x > 0), F.lit(0.0), operator.add
    )
    max_surprisal = F.greatest(F.array_max(surprisals), F.lit(_NO_EVIDENCE))
    return F.log1p(
        F.when(max_surprisal > 0, positive_sum).otherwise(max_surprisal) - _NO_EVIDENCE
    )


def _fit_tail_distribution(non_toxic_df: DataFrame) -> tuple[float, float]:
    """Estimate lambda and K by peaks over threshold, with a one-nat pseudo-observation as prior."""
    excess_expr = f"least(segment.log_odds - {MIN_PASSAGE_SCORE}, {_MAX_CHANCE_EXCESS})"
    num_words, num_peaks, total_excess = non_toxic_df.agg(
        *to_named_columns(
            words="sum(words)",
            peaks="sum(size(segments))",
            excesses=f"sum(aggregate(segments, 0D, (total, segment) -> total + {excess_expr}))",
        )
    ).first()
    num_words, num_peaks, total_excess = (
        (total or 0) + 1 for total in (num_words, num_peaks, total_excess)
    )
    decay = num_peaks / total_excess
    return decay, num_peaks / num_words * math.exp(decay * MIN_PASSAGE_SCORE)


def _fit_calibration_curve(examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of `toxic` on `evidence` using finely binned examples."""
    bins = examples.groupBy(F.round("evidence", 2).alias("evidence"))
    rows = sorted(bins.agg(F.count_if("toxic"), F.count("*")).collect())

    # A non-toxic pseudo-observation with zero evidence and a small L2 penalty keep the fit finite.
    evidence, toxic, total = np.array([(0, 0, 1), *rows], np.float64).T

    # With few labels, evidence may correlate negatively with toxicity. Ignore it in that case.
    if evidence @ toxic * total.sum() <= evidence @ total * toxic.sum():
        evidence = np.zeros_like(evidence)
    features = np.column_stack([evidence, np.ones_like(evidence)])
    l2_penalty = 1e-3

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            total @ np.logaddexp(0, logits)
            - toxic @ logits
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(2)
    while True:
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * total * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (toxic - total * probs) - l2_penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-9:
            return float(weights[0]), float(weights[1])
        weights = weights + step
