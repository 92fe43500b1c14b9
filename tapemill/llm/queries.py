"""Queries that run the operators on a directory of tables, each a function of (spark, data_dir).

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic) and `embeddings`
(vec_id, embedding). A query's companion `NAME.sql` defines its expected result in plain DuckDB SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.functions import to_named_columns
from tapemill.llm.columns import configure_arrow_batch_size, word_count
from tapemill.llm.embedding_dedup import cluster_duplicate_embeddings
from tapemill.llm.exact_dedup import DigestIndex, text_digest
from tapemill.llm.jaccard_join import jaccard_join
from tapemill.llm.language import identify_languages, train_language_model
from tapemill.llm.mixing import assign_cyclic_weights, plan_mix
from tapemill.llm.pieces import PieceModel, load_pieces
from tapemill.llm.secret_scan import DEFAULT_RULES, scan_secrets
from tapemill.llm.sharding import assign_shards, stored_bytes
from tapemill.llm.tokenizing import encode_texts
from tapemill.llm.toxicity import score_toxicity, train_toxicity_model
from tapemill.session import materialize, new_scratch_path, repartition_if_small

# Weights assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (1, 2, 3)

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding 20% of ids out of training."""
    docs = _table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    docs = repartition_if_small(docs.select("doc_id", "text"))
    model = train_toxicity_model(
        docs, _table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        *to_named_columns(predicted="int(score >= 0.5)"),
        "passages",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the plaintext ones.

    A span covers the rule's full match, so an assignment's span starts at the variable name.
    """
    docs = repartition_if_small(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )
    plaintext_findings = "filter(findings, found -> size(found.encodings) = 0)"
    spans_template = (
        "array_join(transform({}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"
    )
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter({plaintext_findings}, found -> found.kind = '{kind}')))"
        for kind, _, _ in DEFAULT_RULES
    }
    return scan_secrets(docs, keep=["doc_id"], whole_matches=True).select(
        "doc_id",
        *to_named_columns(
            **count_exprs,
            base_sha256=f"sha2({spans_template.format(plaintext_findings)}, 256)",
            spans=spans_template.format("findings"),
            n_encoded=f"bigint(size(findings) - size({plaintext_findings}))",
        ),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% of ids out of training."""
    docs = _table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    model = train_language_model(docs.where(~is_held_out))
    predictions = identify_languages(
        repartition_if_small(docs.select("doc_id", "text")), model, keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a 5-gram Jaccard similarity threshold of 0.8."""
    return jaccard_join(
        repartition_if_small(
            _table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    docs = _table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    planned = plan_mix(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), size=F.col("size")
    )
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *to_named_columns(taken="size * copies"),
        "copies",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group.

    The corpus is loaded incrementally into a new index in two batches: lower ids, then higher ids.
    """
    docs = _table(spark, data_dir, "documents")
    digests = materialize(docs.select("doc_id", text_digest().alias("d")))
    digest = F.col("d")
    median_id = digests.agg(F.approx_percentile("doc_id", 0.5, 100)).first()[0]
    in_first_batch = F.coalesce(F.col("doc_id") <= median_id, F.lit(False))
    index = DigestIndex(spark, new_scratch_path(spark))
    index.append(digests.where(in_first_batch), "early", digest)
    index.append(digests.where(~in_first_batch), "late", digest)
    return index.resolve(digests, digest).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        *to_named_columns(text_sha256="lower(hex(digest))"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return tokenized(_table(spark, data_dir, "documents"), piece_model(model_path))


def byte_shards(spark: SparkSession, data_dir: str, num_shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, giving shards contiguous ids and nearly equal byte sizes."""
    checksum = F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    doc_sizes = _table(spark, data_dir, "documents").select(
        "doc_id", stored_bytes().alias("size"), checksum.alias("text_crc32")
    )
    sharded = assign_shards(
        materialize(doc_sizes), num_shards, ["doc_id", "text_crc32"], F.col("size")
    )
    return sharded.selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and link count at a cosine similarity threshold of 0.95."""
    return cluster_duplicate_embeddings(_table(spark, data_dir, "embeddings"))


def piece_model(path: str | None = None) -> PieceModel:
    """Load the model at `path`, defaulting to `PIECE_MODEL_FILE` under $TOKENIZER_DIR."""
    return load_pieces(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def tokenized(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize `docs`, returning one (doc_id, ids, n_tokens, round_trip) row per input row."""
    encoded = encode_texts(
        repartition_if_small(docs.select("doc_id", "text")), model, keep=["doc_id"]
    )
    return encoded.select(
        "doc_id", "ids", *to_named_columns(n_tokens="bigint(size(ids))"), "round_trip"
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, is `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
