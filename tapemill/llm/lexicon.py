"""Per-word toxicity log-odds, estimated with Dirichlet priors over word stems.

A stem is a word prefix, or a whole word followed by a space. The prior for each stem's toxic rate
is centred on the rate of its parent, the stem one letter shorter. A rare or unseen word therefore
backs off to its prefix, and only gets its own estimate when the evidence is significant.

A run of letters longer than any stem, or in a script without spaces, may contain a term at any
position. It is split into overlapping n-grams, one per letter, and each is treated as a word.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions import derive, to_named_columns
from tapemill.llm.arrays import (
    HASH_BASE,
    to_letter_code_points,
    offsets_to_parent_indices,
    probe,
    concat_ranges,
    hash_texts,
)
from tapemill.session import cached

# Scores are fixed-point integers with this many units per nat.
UNITS_PER_NAT = 1024

MAX_STEM_LETTERS = 12

# Sorted, end-exclusive code point ranges of scripts written without spaces between words.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x0F00),  # Thai, Lao
    (0x1000, 0x10A0),  # Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x1950, 0x1B80),  # Tai Le to Balinese
    (0x3000, 0xA4D0),  # Kana, Han, Yi
    (0xA980, 0xAAE0),  # Javanese to Tai Viet
    (0xF900, 0xFB00),  # Han variants
    (0xFF66, 0xFFA0),  # Half-width kana
    (0x20000, 0x40000),  # Rare Han
)

# Strength of the prior, in stem occurrences.
PRIOR_PSEUDOCOUNT = 2.0

# Texts with more distinct words than this are down-weighted to this many, so that a few long texts
# cannot make their topic or language look toxic.
FULL_WEIGHT_WORDS = 300

# Log-odds below this, in nats, reflect topic or language bias more than toxicity and are zeroed.
MIN_LOG_ODDS = 1.5

# Minimum amount by which a neutral word lowers a passage's score, in nats.
MIN_DRIFT = 0.01


class Tokens(NamedTuple):
    """Tokens for a batch of texts: code point spans within each text, scores, and per-text offsets."""

    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Informative stems and their prefixes, including the empty stem, sorted by hash.

    Column `k` of `scores` is trained with fold `k` held out; the last column uses all folds.
    """

    keys: np.ndarray
    stems: Sequence[str]
    scores: np.ndarray

    def tokens(
        self, texts: Sequence[str], score_columns: np.ndarray | int = -1
    ) -> Tokens:
        """Score each word by its longest matching stem, using the score column for its text."""
        codes, offsets = to_letter_code_points(texts)
        starts, ends = _find_word_spans(codes)
        token_offsets = np.searchsorted(starts, offsets)
        text_indices = offsets_to_parent_indices(token_offsets)

        active = np.arange(len(starts))
        hashes = np.ones(len(starts), np.uint64)
        stem_indices = np.full(len(starts), self.stems.index(""))
        stem_ends = starts.copy()
        for position in range(MAX_STEM_LETTERS):
            letters = np.maximum(
                codes.take(starts[active] + position, mode="clip"), ord(" ")
            )
            hashes = hashes * HASH_BASE + letters
            matched, key_indices = probe(self.keys, hashes)
            active, hashes = active[matched], hashes[matched]
            stem_indices[active] = key_indices
            stem_ends[active] += 1
        scores = self.scores[
            stem_indices, np.broadcast_to(score_columns, len(texts))[text_indices]
        ]

        # Overlapping toxic stems are the same evidence, so split the score to avoid double counting.
        toxic = np.flatnonzero(scores > 0)
        scores[toxic] //= _count_overlaps(starts[toxic], stem_ends[toxic])
        return Tokens(
            starts - offsets[text_indices],
            ends - offsets[text_indices],
            scores,
            token_offsets,
        )


def learn_lexicon(labelled: DataFrame, num_folds: int) -> Lexicon:
    """Train a lexicon on (text, toxic, fold) rows, testing every stem with a weighted count above one.

    Each task tests one range partition of the sorted stems, and only the stems that the lexicon
    needs are collected to the driver.
    """
    with cached(
        _count_stem_occurrences(labelled, num_folds).orderBy("stem")
    ) as stem_counts:
        partition_stats = (
            stem_counts.groupBy(F.spark_partition_id())
            .agg(F.min("stem"), F.count("*"))
            .collect()
        )
        if not partition_stats:
            return _estimate_stem_scores(
                pa.table(dict.fromkeys(stem_counts.columns, [0]) | {"stem": [""]}), 0.0
            )

        # Multiple-testing correction: the more stems are tested, the more evidence each one needs.
        min_gain = math.log(sum(row_count for _, _, row_count in partition_stats))
        prefixes = {
            stem
            for _, first_stem, _ in partition_stats
            for stem in _get_prefixes(first_stem)
        }
        prefix_counts = stem_counts.where(F.col("stem").isin("", *prefixes)).toArrow()
        selected = stem_counts.mapInArrow(
            lambda batches: _select_informative_stems(batches, prefix_counts, min_gain),
            stem_counts.schema,
        )
        return _estimate_stem_scores(
            selected.distinct().toArrow().sort_by("stem"), min_gain
        )


def _find_word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each word or n-gram. Splitting must match `_distinct_words`."""
    starts, ends = np.flatnonzero(np.diff(codes != 0, prepend=False)).reshape(-1, 2).T
    bounds = np.ravel(UNSPACED_SCRIPTS)
    candidates = np.flatnonzero(codes >= bounds[0])
    unspaced = candidates[np.searchsorted(bounds, codes[candidates], "right") % 2 == 1]
    needs_split = ends - starts > MAX_STEM_LETTERS
    needs_split[np.searchsorted(ends, unspaced, "right")] = True
    counts = np.where(needs_split, ends - starts, 1)
    starts = concat_ranges(starts, counts)
    return starts, np.minimum(np.repeat(ends, counts), starts + MAX_STEM_LETTERS)


def _count_overlaps(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Count the spans that overlap each span, including itself. `starts` must be sorted."""
    return np.searchsorted(starts, ends) - np.searchsorted(
        np.sort(ends), starts, "right"
    )


def _distinct_words(text_col: str) -> Column:
    """Return the longest stem of each word and n-gram in a text, deduplicated."""
    unspaced = "".join(
        rf"\x{{{first:x}}}-\x{{{end - 1:x}}}" for first, end in UNSPACED_SCRIPTS
    )

    # Use a single regex pass; taking substrings would rescan a long run once per letter.
    ngram_pattern = F.lit(f"(?=(.{{1,{MAX_STEM_LETTERS}}}))[^ ]")

    def extract_stems(run: Column) -> Column:
        terminated = F.concat(run, F.lit(" "))
        needs_split = (F.length(run) > MAX_STEM_LETTERS) | run.rlike(f"[{unspaced}]")
        whole_word = F.array(F.left(terminated, F.lit(MAX_STEM_LETTERS)))
        return F.when(
            needs_split, F.regexp_extract_all(terminated, ngram_pattern, 1)
        ).otherwise(whole_word)

    letter_runs = F.array_remove(
        F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}\p{M}]+")), ""
    )
    return F.array_distinct(F.flatten(F.transform(letter_runs, extract_stems)))


def _count_stem_occurrences(labelled: DataFrame, num_folds: int) -> DataFrame:
    """Return weighted clean and toxic counts per fold for each repeated stem, in thousandths."""
    words = _distinct_words("text")
    cells = {f"uses_{cell}": cell for cell in range(2 * num_folds)}

    # Weights are integer thousandths, so their sums do not depend on row order.
    occurrences = derive(
        labelled.select(
            *to_named_columns(cell="2 * fold + int(toxic)"), words.alias("words")
        ),
        weight=f"greatest(1000L * {FULL_WEIGHT_WORDS} DIV greatest(size(words), 1), 1)",
    ).select(
        "cell",
        *to_named_columns(weight="least(weight, 1000)", word="explode_outer(words)"),
    )
    sum_exprs = {
        name: f"sum(if(cell = {cell}, weight, 0))" for name, cell in cells.items()
    }
    word_counts = (
        occurrences.where("word IS NOT NULL")
        .groupBy("word")
        .agg(*to_named_columns(**sum_exprs))
    )

    # A prefix is at least as frequent as its stem, so the filter keeps every retained stem's prefixes.
    return (
        derive(
            word_counts,
            stem="explode(transform(sequence(0, length(word)), n -> left(word, n)))",
        )
        .groupBy("stem")
        .agg(*(F.sum(name).alias(name) for name in cells))
        .where(f"{' + '.join(cells)} > 1000 OR stem = ''")
    )


def _select_informative_stems(
    batches: Iterator[pa.RecordBatch], prefix_counts: pa.Table, min_gain: float
) -> Iterator[pa.RecordBatch]:
    """Yield the informative stems of a sorted partition and their prefixes, possibly with duplicates.

    Any prefix that sorts before a batch is also a prefix of the batch's first stem. These come from
    `prefix_counts` for the first batch and are then carried over from each batch to the next.
    """
    table = prefix_counts
    for batch in batches:
        prefixes = pa.array(_get_prefixes(batch["stem"][0].as_py()), batch["stem"].type)
        ancestors = table.filter(pc.is_in(table["stem"], prefixes)).cast(batch.schema)
        table = pa.Table.from_batches([*ancestors.to_batches(), batch])
        tree = _Tree.of(table)
        yield from table.filter(tree.needed(tree.log_odds(min_gain))).to_batches()


def _get_prefixes(stem: str) -> list[str]:
    return [stem[:length] for length in range(len(stem))]


class _Tree(NamedTuple):
    """A prefix tree of stems with counts per score column. The root, at index 0, is the empty stem."""

    parent: np.ndarray
    levels: list[np.ndarray]
    clean: np.ndarray
    toxic: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Tree":
        stems = table["stem"].to_pylist()
        counts = (
            np.column_stack([column.to_numpy() for column in table.columns[1:]]) / 1000
        )
        counts = counts.reshape(len(stems), -1, 2)
        totals = counts.sum(axis=1, keepdims=True)
        train_counts = np.concatenate([totals - counts, totals], axis=1).clip(min=0)
        stem_to_index = {stem: index for index, stem in enumerate(stems)}
        parent = np.array([stem_to_index[stem[:-1]] for stem in stems])
        lengths = np.array([len(stem) for stem in stems])
        levels = [
            np.flatnonzero(lengths == length)
            for length in range(1, MAX_STEM_LETTERS + 1)
        ]
        return cls(parent, levels, *np.moveaxis(train_counts, 2, 0))

    def log_odds(self, min_gain: float) -> np.ndarray:
        """Compute log-odds, backing off to the parent unless the log-likelihood gain exceeds `min_gain` nats."""
        toxic_rate = np.empty_like(self.toxic)
        toxic_rate[0] = (self.toxic[0] + 1) / (self.toxic[0] + self.clean[0] + 2)
        for level in self.levels:
            prior = toxic_rate[self.parent[level]]
            clean = self.clean[level]
            toxic = self.toxic[level]
            posterior = (
                (toxic + PRIOR_PSEUDOCOUNT * prior)
                / (toxic + clean + PRIOR_PSEUDOCOUNT)
            ).clip(1e-9, 1 - 1e-9)
            gain = toxic * np.log(posterior / prior) + clean * np.log(
                (1 - posterior) / (1 - prior)
            )
            toxic_rate[level] = np.where(gain > min_gain, posterior, prior)
        log_odds = np.log(
            toxic_rate / (1 - toxic_rate) * (1 - toxic_rate[0]) / toxic_rate[0]
        )
        log_odds[log_odds < MIN_LOG_ODDS] = 0
        return log_odds

    def needed(self, log_odds: np.ndarray) -> np.ndarray:
        """Return a mask of the stems that score differently from their parent, plus their ancestors."""
        is_needed = (log_odds != log_odds[self.parent]).any(axis=1)
        is_needed[0] = True
        for level in reversed(self.levels):
            is_needed[self.parent[level[is_needed[level]]]] = True
        return is_needed


def _estimate_stem_scores(table: pa.Table, min_gain: float) -> Lexicon:
    """Score the informative stems and their prefixes; every other stem backs off to one of these."""
    tree = _Tree.of(table)
    log_odds = tree.log_odds(min_gain)

    # The likelihood ratios must average 1 over clean words, which determines the drift.
    terminal_counts = tree.clean.copy()
    np.subtract.at(terminal_counts, tree.parent[1:], tree.clean[1:])
    excess = (terminal_counts.clip(min=0) * np.expm1(log_odds)).sum(axis=0) / (
        tree.clean[0] + 1
    )
    scores = np.rint(
        (log_odds - np.maximum(np.log1p(excess), MIN_DRIFT)) * UNITS_PER_NAT
    )

    keys = hash_texts(stems := table["stem"].to_pylist())
    order = np.argsort(keys)
    return Lexicon(
        keys[order], [stems[index] for index in order], scores[order].astype(np.int64)
    )
