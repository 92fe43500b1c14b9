import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapemill.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tapemill.llm.queries import near_duplicate_texts
from tapemill.llm.shingles import Banding, overlaps, hash_shingles, build_shingle_sets
from tests.llm.graphs import reference_connected_components
from tests.llm.samples import frame, generate_text, add_extra_columns


def ngrams(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {" ".join(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)}


def similar(one, other):
    min_size, max_size = sorted((len(one), len(other)))
    intersection_size = len(one & other) if 5 * min_size >= 4 * max_size else 0
    return 5 * intersection_size >= 4 * (min_size + max_size - intersection_size)


def assert_matches_brute_force(result, texts):
    expected = reference_connected_components(
        {doc_id: ngrams(text) for doc_id, text in texts.items()}, similar
    )
    rows = result.collect()
    assert {row.doc_id: (row.n_links, row.class_id) for row in rows} == expected
    assert len(rows) == len(texts)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_corpus_clusters_match_brute_force(spark, corpus_dir, documents):
    texts = {doc_id: row["text"] for doc_id, row in documents.items()}
    assert_matches_brute_force(near_duplicate_texts(spark, corpus_dir), texts)


@pytest.mark.parametrize("block_shingles", [2**19, 2**14])
def test_dense_clusters_edit_chains_and_shared_passages_match_brute_force(
    spark, block_shingles
):
    rng = random.Random(1)
    original = generate_text(rng, 120)
    shared_passage = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *(apply_random_edits(rng, original, rng.randrange(4)) for _ in range(250)),
        *(
            f"{generate_text(rng, rng.randrange(5, 40))} {shared_passage}"
            for _ in range(100)
        ),
        *edit_chain,
    ]
    rng.shuffle(texts)
    result = jaccard_join(frame(spark, enumerate(texts)), block_shingles=block_shingles)
    assert_matches_brute_force(result, dict(enumerate(texts)))


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(24)]
    long_text = generate_text(rng, 60_000)
    texts = [
        None,
        "",
        " \n",
        "two words",
        " two\twords ",
        "two words more",
        "é" * 10**5,
    ]
    texts += [" ".join(words[:count]) for count in (24, 20, 16)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[: len(long_text) // 2] + generate_text(rng, 30_000),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "two words")]
    docs = add_extra_columns(frame(spark, rows), "id node digest kept leader text_hash")
    clusters = jaccard_join(docs)
    assert_matches_brute_force(clusters, dict(enumerate(texts)))

    deduplicated = drop_near_duplicates(docs, clusters)
    assert deduplicated.columns == docs.columns
    assert {row.doc_id for row in deduplicated.collect()} == {
        None,
        0,
        3,
        5,
        6,
        7,
        9,
        10,
        12,
    }


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(frame(spark, [])).collect() == []


@given(
    st.lists(st.text("ab \n\xa0", max_size=30), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_overlaps_match_ngram_set_intersections(texts, n):
    shingle_sets = build_shingle_sets(pa.array(texts), n)
    expected = [ngrams(text, n) for text in texts]
    assert list(map(len, shingle_sets)) == list(map(len, expected))
    expected_overlaps = np.triu(
        [[len(left & right) for right in expected] for left in expected], 1
    )
    assert (np.triu(overlaps(shingle_sets), 1) == expected_overlaps).all()


def test_lsh_banding_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    with pytest.raises(ValueError, match="takes at least 88 hashes"):
        Banding.for_recall(0.1, 0.9999, 64)

    banding = Banding.for_recall(0.8, 0.9, 32)
    words_by_pair = [[f"{pair}-{n}" for n in range(54)] for pair in range(3000)]
    texts = [" ".join(words[:size]) for words in words_by_pair for size in (44, 54)]
    buckets = banding.buckets(*hash_shingles(pa.array(texts), 5), seed=0)
    observed_recall = (buckets[::2] == buckets[1::2]).any(axis=1).mean()
    assert observed_recall == pytest.approx(banding.recall(0.8), abs=0.02)
