import random
from collections import Counter

import pytest

import corpus_pipeline
from tapemill.llm.queries import piece_model
from tapemill.llm.tokenizing import decode_ids
from tests.llm.samples import frame, generate_text, add_extra_columns

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    lang_source_pairs = [("aa", "web"), ("bb", "books"), ("aa", None)] * 30
    clean = [
        (n, generate_text(rng, 60 + 3 * n, pair[0]), *pair)
        for n, pair in enumerate(lang_source_pairs)
    ]
    clean += [
        (90, generate_text(rng, 80), None, "web"),
        (None, generate_text(rng, 70), "aa", "web"),
    ]
    unknown_lang_text = generate_text(rng, 99, "dd")
    rejected = [
        (100, None, "aa", "web"),
        (101, "", None, None),
        (102, unknown_lang_text, None, ""),
    ]
    duplicates = [clean[1], (110, clean[2][1].replace(" ", " \n"), "aa", "books")]
    near_duplicates = [
        (120 + n, f"{clean[n][1]} taki", *clean[n][2:]) for n in range(5)
    ]
    docs = frame(
        spark, clean + rejected + duplicates + near_duplicates, DOCUMENT_SCHEMA
    )
    docs = add_extra_columns(
        docs, "rejected score digest kept salt id size copies copy ids"
    )

    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = docs.collect()

    def count_output_rows(stage_name):
        assert {tuple(row[4:]) for row in results[stage_name]} == {tuple(columns[4:])}
        return Counter(tuple(row[:4]) for row in results[stage_name])

    assert count_output_rows("language_id") == Counter(
        clean + duplicates + near_duplicates
    )
    assert count_output_rows("exact_dedup") == Counter(clean + near_duplicates)
    assert count_output_rows("near_dedup") == Counter(clean)
    assert set(count_output_rows("source_mix")) < set(clean)
    word_counts = Counter(
        row.source for row in results["source_mix"] for _ in row.text.split()
    )
    words_per_weight = sum(len(row[1].split()) for row in clean) / 6
    assert word_counts == pytest.approx(
        {
            "books": words_per_weight,
            "web": 2 * words_per_weight,
            None: 3 * words_per_weight,
        },
        abs=30,
    )
    decoded = decode_ids(docs, piece_model(), keep=["doc_id"]).collect()
    assert Counter(decoded) == Counter(row[:2] for row in results["source_mix"])


def test_very_long_text_is_not_truncated(spark, tmp_path):
    text = generate_text(random.Random(1), 200_000)
    frame(spark, [(1, text, "aa", "web")], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokenized = corpus_pipeline.run(spark, str(tmp_path))
    assert decode_ids(tokenized, piece_model(), keep=["doc_id"]).collect() == [
        (1, text)
    ]


def test_empty_input_returns_no_tokens(spark, tmp_path):
    frame(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
