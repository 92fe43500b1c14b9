import hashlib
import re

import duckdb
import pytest

from tapemill.llm.exact_dedup import DigestIndex, text_digest
from tapemill.llm.queries import exact_duplicates
from tapemill.plans import get_reference_sql
from tapemill.session import configured
from tests.llm.samples import (
    WIDE_SHUFFLE_CONF,
    frame,
    max_partition_fraction,
    get_physical_plan,
    uses_python_udf,
    add_extra_columns,
)

EDGE_CASE_ROWS = [
    *[(9, "a b"), (3, "a \t\n b"), (5, "a\x0bb"), (3, "a \t\n b"), (None, "a b")],
    *[
        (4, " a b"),
        (6, "A b"),
        (7, "a\xa0b"),
        (2, None),
        (1, ""),
        (8, " "),
        (None, "alone"),
    ],
    *[(10, "long " * 300_000 + "x"), (11, "long " * 300_000 + "y")],
]


@pytest.mark.parametrize("odd", [False, True])
def test_query_matches_reference_sql(spark, corpus_dir, tmp_path, odd):
    input_dir = corpus_dir
    file_pattern = "documents.parquet"
    if odd:
        input_dir = str(tmp_path)
        file_pattern = "documents.parquet/*.parquet"
        docs = add_extra_columns(frame(spark, EDGE_CASE_ROWS), "d digest kept")
        docs.write.parquet(f"{input_dir}/documents.parquet")
    result = exact_duplicates(spark, input_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{input_dir}/{file_pattern}").create_view("documents")
        expected = conn.sql(get_reference_sql(exact_duplicates)).fetchall()
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)
    assert not uses_python_udf(result)


def test_digest_is_sha256_of_normalized_text(spark):
    for text, digest in (
        frame(spark, EDGE_CASE_ROWS).select("text", text_digest()).collect()
    ):
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        assert digest == hashlib.sha256(normalized.encode()).digest()


def test_deduplicates_later_batches_against_stored_index(spark, tmp_path):
    first_batch = add_extra_columns(
        frame(spark, [(5, "a"), (6, "b"), (6, "b"), (7, "a")]), "salt digest kept"
    )
    second_batch = frame(spark, [(1, "a"), (8, "c"), (9, "c")])
    deduplicated = DigestIndex(spark, str(tmp_path), buckets=4).deduplicate(
        first_batch, "first"
    )
    extra_values = ("salt", "digest", "kept")
    assert sorted(deduplicated.collect()) == [
        (5, "a", *extra_values),
        (6, "b", *extra_values),
    ]

    index = DigestIndex(spark.newSession(), str(tmp_path))
    assert index.deduplicate(second_batch, "second").collect() == [(8, "c")]
    assert index.deduplicate(second_batch, "second").collect() == [(8, "c")]
    assert index.deduplicate(second_batch, "resent").collect() == []
    entries = index.entries().select("keep_id", "keep_batch").collect()
    assert sorted(entries) == [(5, "first"), (6, "first"), (8, "second")]
    with pytest.raises(ValueError, match="has 4 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=5)


def test_sort_merge_join_does_not_shuffle_index(spark, tmp_path):
    docs = frame(spark, [(n, f"text {n}") for n in range(200)])
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.append(docs, "first")
    plan = get_physical_plan(index.unknown(docs.select(text_digest().alias("digest"))))
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    files = list(tmp_path.glob("*.parquet"))
    assert len(files) == 4
    for file in files:
        digests = duckdb.read_parquet(str(file)).select("digest").fetchall()
        assert digests == sorted(digests)


def test_hot_key_does_not_skew_partitions(spark, tmp_path):
    docs = frame(spark, [(n, "hot" if n % 2 else f"text {n}") for n in range(4000)])
    with configured(spark, WIDE_SHUFFLE_CONF):
        resolved = DigestIndex(spark, str(tmp_path)).resolve(docs)
        assert max_partition_fraction(resolved) < 0.25
    assert resolved.where("kept").count() == 2001


def test_empty_input_leaves_index_empty(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    assert index.deduplicate(frame(spark, []), "none").collect() == []
    assert index.entries().collect() == []
