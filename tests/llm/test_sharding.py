import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tapemill.llm.balance import add_prefix_sums
from tapemill.llm.queries import byte_shards
from tapemill.llm.sharding import assign_shards, write_shards
from tapemill.session import configured
from tests.llm.samples import (
    WIDE_SHUFFLE_CONF,
    frame,
    max_partition_fraction,
    uses_python_udf,
    add_extra_columns,
)


def reference_shard_assignments(sizes, num_shards):
    total = sum(sizes)
    offset = 0
    row_counts = Counter()
    assignments = []
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total)
        assignments.append((size, shard, row_counts[shard]))
        offset += size
        row_counts[shard] += 1
    return assignments


def test_corpus_shards_are_balanced_by_byte_size(spark, corpus_dir, documents):
    result = byte_shards(spark, corpus_dir)
    rows = sorted(result.collect())
    texts = [documents[row.doc_id]["text"].encode() for row in rows]
    sizes = [len(text) + 1 for text in texts]
    assert [
        (row.size, row.shard, row.slot) for row in rows
    ] == reference_shard_assignments(sizes, 16)
    assert [row.text_crc32 for row in rows] == list(map(zlib.crc32, texts))
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    for shard in range(16):
        shard_bytes = sum(row.size for row in rows if row.shard == shard)
        assert abs(shard_bytes - sum(sizes) / 16) < max(sizes)
    assert len(rows) == len(documents) and not uses_python_udf(result)


def test_assign_shards_handles_edge_case_rows(spark):
    rows = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, "x" * 10**6),
        (4, "ab"),
        (4, "ab"),
        (4, "abc"),
    ]
    docs = add_extra_columns(
        frame(spark, reversed(rows)), "SIZE slot part rank start key_0 a.b"
    )
    result = assign_shards(docs, 4)
    assert (
        result.columns
        == "doc_id text part rank start key_0 a.b size shard slot".split()
    )
    assigned_rows = sorted(result.collect(), key=lambda row: (row.shard, row.slot))
    assert [(row.doc_id, row.text) for row in assigned_rows] == rows
    assert [tuple(row[-3:]) for row in assigned_rows] == reference_shard_assignments(
        [3, 1, 1, 10**6 + 1, 3, 3, 4], 4
    )
    assert {(row.part, row.rank) for row in assigned_rows} == {("part", "rank")}


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(frame(spark, []), 4).collect() == []


def test_assign_shards_avoids_int64_overflow(spark):
    docs = frame(spark, [(n, 2**58) for n in range(8)], "doc_id LONG, bytes LONG")
    assigned_rows = assign_shards(docs, 8000, size=F.col("bytes")).collect()
    assert sorted(row.shard for row in assigned_rows) == list(range(500, 8000, 1000))


def test_writes_one_file_per_shard_sorted_by_slot(spark, tmp_path):
    docs = frame(spark, [(n, "word " * (n % 7)) for n in range(300)])
    write_shards(
        assign_shards(docs, 3, [F.xxhash64("doc_id")]), str(tmp_path / "shards")
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert len(files) == 3 and sum(map(len, slots)) == 300
    assert all(file_slots == list(range(len(file_slots))) for file_slots in slots)


def test_large_shard_is_written_by_multiple_tasks(spark, tmp_path):
    docs = frame(spark, [(n, "word") for n in range(600)])
    with configured(spark, WIDE_SHUFFLE_CONF):
        write_shards(assign_shards(docs, 1), str(tmp_path / "shards"), part_slots=20)
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert sum(slots, []) == list(range(600)) and max(map(len, slots)) <= 100


def test_prefix_sums_split_skewed_leading_key_across_partitions(spark):
    rng = random.Random(0)
    rows = [("hot" if n % 2 else f"é{n}", n, rng.randrange(9)) for n in range(4000)]
    with configured(spark, WIDE_SHUFFLE_CONF):
        df = frame(spark, rows, "name STRING, id LONG, amount LONG")
        result, totals = add_prefix_sums(df, ["name", "id"], before=F.col("amount"))
        assert max_partition_fraction(result) < 0.25
    running_total = 0
    for row in sorted(result.collect()):
        assert row.before == running_total
        running_total += row.amount
    assert totals == {"before": running_total}
