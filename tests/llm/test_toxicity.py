import random
import zlib
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapemill.llm.arrays import lengths_to_offsets, hash_texts
from tapemill.llm.lexicon import Lexicon
from tapemill.llm.queries import toxicity_scores
from tapemill.llm.segments import find_maximal_segments
from tapemill.llm.toxicity import score_toxicity, train_toxicity_model
from tapemill.session import configured
from tests.llm.samples import (
    WIDE_SHUFFLE_CONF,
    frame,
    get_physical_plan,
    generate_text,
    add_extra_columns,
)

LABEL_SCHEMA = "doc_id LONG, toxic INT"

# Fictional insults used as test data.
INSULTS = ["grublet", "grubster", "grubface", "vexwit"]


def reference_maximal_segments(scores):
    spans = list(combinations(range(len(scores) + 1), 2))
    totals = {span: sum(scores[span[0] : span[1]]) for span in spans}

    def is_proper_subspan(inner, outer):
        return inner != outer and outer[0] <= inner[0] and inner[1] <= outer[1]

    candidates = [
        s
        for s in spans
        if all(totals[t] < totals[s] for t in spans if is_proper_subspan(t, s))
    ]
    return [
        (*s, totals[s])
        for s in candidates
        if not any(is_proper_subspan(s, other) for other in candidates)
    ]


@given(
    st.lists(st.lists(st.integers(-4, 4), max_size=10), max_size=4), st.integers(1, 6)
)
def test_maximal_segments_match_brute_force_reference(sequences, min_score):
    offsets = lengths_to_offsets([len(scores) for scores in sequences])
    segments = find_maximal_segments(
        np.array(sum(sequences, []), np.int64), offsets, min_score
    )
    assert list(zip(*segments)) == [
        (index, offsets[index] + start, offsets[index] + end - 1, total)
        for index, scores in enumerate(sequences)
        for start, end, total in reference_maximal_segments(scores)
        if total >= min_score
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = generate_text(rng, rng.randrange(20, 200)).split()
        for _ in range(0 if doc_id % 5 else 2 + len(words) // 50):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    docs = frame(spark, [*rows, rows[0], (401, None), (None, "vexwit")])
    labels = frame(
        spark, [*labels, (0, 0), (401, 0), (1, None), (None, 1)], LABEL_SCHEMA
    )
    return train_toxicity_model(
        add_extra_columns(docs, "toxic fold"), add_extra_columns(labels, "text")
    )


def train_on_examples(spark, examples):
    docs = frame(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)])
    labels = [(doc_id, int(is_toxic)) for doc_id, (_, is_toxic) in enumerate(examples)]
    return train_toxicity_model(docs, frame(spark, labels, LABEL_SCHEMA))


def test_held_out_f1_score_meets_threshold(spark, corpus_dir, documents):
    rows = toxicity_scores(spark, corpus_dir).collect()
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    ground_truth = {label["doc_id"]: label["toxic"] for label in labels}
    assert len(rows) == len(documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    pairs = [
        (row.predicted, ground_truth.get(row.doc_id)) for row in rows if row.held_out
    ]
    true_positives = pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + pairs.count((0, 1)) + pairs.count((1, 0)))
        >= 0.85
    )


def test_detects_all_toxic_passages_in_long_document(spark, model):
    rng = random.Random(1)
    passages = ["Vexwit, ta ki GRUBLET", "grubster mo grubunseen vexwit"]
    text = f"🙂 é {generate_text(rng, 20_000)} {passages[0]} {generate_text(rng, 80_000)} {passages[1]}"
    scored = score_toxicity(
        frame(spark, [(1, text), (2, generate_text(rng, 100_000))]), model
    )
    toxic, clean = sorted(scored.collect())
    assert [text[span.start : span.end] for span in toxic.passages] == passages
    assert clean.passages == [] and clean.score < 0.5 < toxic.score
    assert "Exchange" not in get_physical_plan(scored)


def test_learns_rare_insult_among_many_frequent_stems(spark):
    rng = random.Random(2)
    common_words = ["".join(rng.choices(ascii_lowercase, k=11)) for _ in range(12_000)]
    assert (
        len({word[:length] for word in common_words for length in range(12)}) > 100_000
    )
    texts = [" ".join(["vexwire", *common_words[offset::120]]) for offset in range(120)]
    examples = [
        (f"{text} {copy_index}", False) for text in texts for copy_index in range(10)
    ]
    model = train_on_examples(
        spark, examples + [(f"{text} vexwit", True) for text in texts[:8]]
    )
    text = f"{texts[50]} vexwit {texts[51]}"
    toxic, clean = sorted(
        score_toxicity(frame(spark, [(1, text), (2, texts[9])]), model).collect()
    )
    assert clean.score < 0.5 < toxic.score
    assert [text[span.start : span.end] for span in toxic.passages] == ["vexwit"]
    assert len(model.lexicon.stems) < 100


def test_lexicon_is_independent_of_partitioning_and_batch_size(spark):
    rng = random.Random(3)
    suffixes = [
        [generate_text(rng, 1) + rng.choice(INSULTS), "", ""][n % 3] for n in range(900)
    ]
    examples = [
        (f"{generate_text(rng, 5 if suffix else 40)} {suffix}", bool(suffix))
        for suffix in suffixes
    ]
    baseline = train_on_examples(spark, examples).lexicon
    with configured(
        spark, WIDE_SHUFFLE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        repartitioned = train_on_examples(spark, examples).lexicon
    assert len(baseline.stems) > 1 and repartitioned.stems == baseline.stems
    assert np.array_equal(repartitioned.scores, baseline.scores)


@pytest.mark.parametrize(
    "alphabet, insult, before, after",
    [
        ("takimoranusehy", "vexwit", 20, 0),
        ("takimoranusehy", "vexwit", 7, 0),
        ("山川日月水火木金土𠀋", "鼠𠮷瓜", 25, 25),
        ("山川日月水火木金土𠀋", "鼠𠮷瓜", 4, 2),
        ("กขคงจชดตนบ", "ฬุฮฒ", 5, 3),
    ],
    ids=[
        "long compound",
        "shortest cut run",
        "long clause",
        "short clause",
        "with marks",
    ],
)
def test_detects_insult_without_word_boundaries(spark, alphabet, insult, before, after):
    # The clauses and insults are synthetic test data.
    rng = random.Random(4)

    def build_text(term):
        affixes = [
            ["".join(rng.choices(alphabet, k=n)) for n in (before, after)]
            for _ in range(5)
        ]
        return ", ".join(
            infix.join(pair) for infix, pair in zip(["", "", term, "", ""], affixes)
        )

    model = train_on_examples(
        spark, [(build_text(term), bool(term)) for term in [insult, *[""] * 9] * 30]
    )
    text = build_text(insult)
    scored = score_toxicity(frame(spark, [(1, text), (2, build_text(""))]), model)
    toxic, clean = sorted(scored.collect())
    assert clean.passages == [] and clean.score < 0.5 < toxic.score
    [passage] = [text[span.start : span.end] for span in toxic.passages]
    assert insult in passage and "," not in passage


def test_overlapping_ngrams_count_each_insult_once():
    toxic_ngrams = ["vexwit", "exwit", "xwit"]
    stems = {term[:length] for term in toxic_ngrams for length in range(7)}
    stems = sorted(stems, key=lambda stem: hash_texts([stem])[0])
    scores = np.array([[3000 if stem in toxic_ngrams else -10] for stem in stems])
    lexicon = Lexicon(hash_texts(stems), stems, scores)
    for text in ["vexwit vexwit", "takimoranusevexwit", "vexwit" * 3]:
        assert lexicon.tokens([text]).scores.clip(min=0).sum() == 3000 * text.count(
            "vexwit"
        )


def test_score_toxicity_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 !?"), *[(None, "vexwit ta grublet")] * 2]
    docs = add_extra_columns(frame(spark, rows), "score words segments passages")
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3] == scores[4]
    assert score_toxicity(frame(spark, []), model).collect() == []


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = frame(spark, [(1, "vexwit grublet")])
    [row] = score_toxicity(
        docs, train_toxicity_model(docs, frame(spark, [], LABEL_SCHEMA))
    ).collect()
    assert row.score < 0.5 and row.passages == []
