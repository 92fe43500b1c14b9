import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapemill.llm.mixing import assign_cyclic_weights, fit_budget, mix_sources, plan_mix
from tapemill.llm.queries import source_mix
from tapemill.operators.joins import BROADCAST_BYTES_SETTING
from tapemill.session import configured, materialize
from tests.llm.samples import (
    WIDE_SHUFFLE_CONF,
    frame,
    max_partition_fraction,
    add_extra_columns,
)

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, source STRING"
WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def reference_mixing_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    capped = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if size_per_weight * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), min_size=1, max_size=5),
    st.data(),
)
def test_small_budget_fit_matches_brute_force_optimum(histogram, data):
    sizes, counts = np.array(list(histogram.items())).T
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    selected_counts = fit_budget(sizes, counts, budget)
    min_error = min(
        abs(sizes @ choice - budget) for choice in product(*map(range, counts + 1))
    )
    assert abs(sizes @ selected_counts - budget) == min_error
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()


def test_large_budget_fit_is_exact_and_preserves_length_distribution():
    sizes = np.arange(3, 3000)
    counts = 10**11 // sizes
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=1e-4)


def test_each_corpus_source_meets_its_target(spark, corpus_dir, documents):
    rows = source_mix(spark, corpus_dir).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        document = documents[row.doc_id]
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", document["text"]))
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sizes[document["source"]] += row.size
        sampled_sizes[document["source"]] += row.taken
    targets = reference_mixing_targets(sizes)
    assert len(rows) == len(documents)
    for row in rows:
        source = documents[row.doc_id]["source"]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
    assert sampled_sizes == pytest.approx(targets, rel=2e-3)


def test_handles_edge_case_rows_and_capped_sources(spark):
    rows = [
        *[(n, "w " * (n % 9 + 1), "Big") for n in range(400)],
        *[
            (500, "one two", "a"),
            (500, "one two", "a"),
            (None, "three\tmore\nwords", "a"),
        ],
        *[
            (501, None, "empty"),
            (502, "", "empty"),
            (503, "x" * 10**6, None),
            (504, "y z", ""),
        ],
    ]
    docs = add_extra_columns(
        frame(spark, rows, DOCUMENT_SCHEMA), "size draw cell quota weight"
    )
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3))).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in mix_plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = reference_mixing_targets(sizes)
    assert len(mix_plan) == len(rows) and {row.draw for row in mix_plan} == {"draw"}
    assert {row.source: row.target for row in mix_plan} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=0.5)
    assert {row.copies for row in mix_plan if row.source in ("a", "", None)} == {3}


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = frame(
        spark,
        [(n, "w " * (n % 4 + 1), "abc"[n % 3]) for n in range(600)],
        DOCUMENT_SCHEMA,
    )
    weights = frame(spark, [("a", 1.0), ("b", 4.0), ("absent", 9.0)], WEIGHT_SCHEMA)
    mixed = mix_sources(docs, weights, share=0.5)
    rows = sorted(mixed.collect())
    assert mixed.columns == docs.columns
    word_counts = Counter(row.source for row in rows for _ in row.text.split())
    assert word_counts == {"a": 150, "b": 600}
    with configured(spark, WIDE_SHUFFLE_CONF):
        assert (
            sorted(mix_sources(docs.repartition(5), weights, share=0.5).collect())
            == rows
        )
    assert sorted(mix_sources(docs, weights, share=0.5, seed=1).collect()) != rows


@pytest.mark.parametrize(
    ("repeats", "settings", "shuffled"),
    [(1, {}, False), (1, {BROADCAST_BYTES_SETTING: "0"}, True), (7, {}, True)],
)
def test_avoids_shuffle_when_plan_reduces_to_cutoffs(
    spark, repeats, settings, shuffled
):
    rows = [(n, "w " * (n % 11), [None, "a", "b", "b"][n % 4]) for n in range(500)]
    docs = frame(
        spark,
        [*rows, (None, "no id", "a"), (500, None, "b")] * repeats,
        DOCUMENT_SCHEMA,
    )
    docs = materialize(add_extra_columns(docs, "epochs tied last_chosen"))
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    expected_copies = Counter()
    for row in plan_mix(docs, weights).collect():
        expected_copies[row.doc_id] += row.copies
    with configured(spark, settings):
        mixed = mix_sources(docs, weights)
    assert Counter(row.doc_id for row in mixed.collect()) == expected_copies
    assert (
        "hashpartitioning" in mixed._jdf.queryExecution().simpleString()
    ) == shuffled


def test_hot_source_and_length_key_does_not_skew_partitions(spark):
    rows = [
        (n, "hot text" if n % 2 else "w " * (n % 50), "ab"[n % 2]) for n in range(4000)
    ]
    docs = frame(spark, rows, DOCUMENT_SCHEMA)
    weights = frame(spark, [("a", 25.0), ("b", 1.0)], WEIGHT_SCHEMA)
    with configured(spark, WIDE_SHUFFLE_CONF):
        mix_plan = plan_mix(docs, weights)
        assert max_partition_fraction(mix_plan) < 0.25
    assert mix_plan.where("source = 'b' AND copies = 1").count() == 1000


def test_empty_input_returns_empty_mix(spark):
    docs = frame(spark, [], DOCUMENT_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))).collect() == []
