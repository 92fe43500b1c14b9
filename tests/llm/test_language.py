import random
import zlib
from collections import Counter

import pytest

from tapemill.llm.language import (
    filter_known_languages,
    identify_languages,
    count_char_ngrams,
    train_language_model,
)
from tapemill.llm.queries import language_predictions
from tests.llm.samples import frame, get_physical_plan, generate_text, add_extra_columns

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model in which language `aa` uses two scripts and so needs multiple centroids."""
    rng = random.Random(0)
    script_lang_pairs = [("aa", "aa"), ("dd", "aa"), ("bb", "bb")] * 60
    rows = [
        (0, generate_text(rng, rng.randrange(5, 200), script), lang)
        for script, lang in script_lang_pairs
    ]
    rows += [
        (1, None, "zz"),
        (2, "123", "zz"),
        (3, "unlabelled", None),
        *[rows[0]] * 500,
    ]
    docs = add_extra_columns(
        frame(spark, rows, DOCUMENT_SCHEMA), "draw count rank features"
    )
    return train_language_model(docs, max_texts=80)


def test_predicts_language_of_held_out_documents(spark, corpus_dir, documents):
    rows = language_predictions(spark, corpus_dir).collect()
    assert len(rows) == len(documents) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    correct = [
        row for row in held_out if row.lang_pred == documents[row.doc_id]["lang"]
    ]
    assert sum(not row.rejected for row in correct) >= 0.98 * len(held_out)


def test_known_scripts_are_accepted_and_others_rejected(spark, model):
    assert (
        set(model.languages) == {"aa", "bb"}
        and min(Counter(model.languages).values()) > 1
    )
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, n, script), script)
        for script in ("aa", "bb", "dd")
        for n in (4, 90, 10**5)
    ]
    rows += [(0, generate_text(rng, 200, "cc"), "cc"), (0, "你好世界 " * 50, "cc")]
    result = identify_languages(
        frame(spark, rows, DOCUMENT_SCHEMA), model, keep=["lang"]
    )
    for row in result.collect():
        assert row.rejected == (row.lang == "cc") and row.lang_pred in ("aa", "bb")
        assert row.rejected or row.lang_pred == {"dd": "aa"}.get(row.lang, row.lang)
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "42 ... \u0301"), *[(None, "TAKIMO ranu seki")] * 2]
    docs = add_extra_columns(frame(spark, rows), "score Rejected cargo_0")
    result = identify_languages(docs, model)
    assert result.columns == [
        "doc_id",
        "text",
        "cargo_0",
        "lang_pred",
        "score",
        "rejected",
    ]
    predictions = [tuple(row[-3:]) for row in result.collect()]
    assert predictions[:3] == [("und", 0, True)] * 3
    assert predictions[3] == predictions[4] and predictions[3][::2] == ("aa", False)
    assert filter_known_languages(docs, model).collect() == docs.collect()[3:]


def test_learns_language_with_heavily_duplicated_examples(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 40, lang), lang)
        for n, lang in enumerate(["aa"] * 30 + ["bb"] * 3)
    ]
    duplicated_rows = [*rows, *[rows[-1], (99, "404", "aa")] * 3000]
    baseline_model, duplicates_model = (
        train_language_model(frame(spark, training_rows, DOCUMENT_SCHEMA), 5)
        for training_rows in (rows, duplicated_rows)
    )
    assert set(duplicates_model.languages) == {"aa", "bb"}
    assert (duplicates_model.centroids == baseline_model.centroids).all()


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_df = frame(spark, [], DOCUMENT_SCHEMA)
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    result = identify_languages(frame(spark, [(1, "word"), (2, "")]), model, keep=[])
    assert result.collect() == [("und", 0, False), ("und", 0, True)]


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    batch_counts = count_char_ngrams(["abc", "", "De, é!", "x"], 10)
    assert (batch_counts[2] == count_char_ngrams(["de   É"], 10)[0]).all()
    assert batch_counts.sum(axis=1).tolist() == [9, 0, 9, 3]
