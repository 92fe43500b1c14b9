"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes (spark, docs, sf_dir) and processes all rows of `docs`, whose columns include
doc_id, text, lang and source. Every stage but the last returns rows of `docs` with all columns
unchanged, including extra columns of any name. Texts are never truncated, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tapemill.llm.columns import configure_arrow_batch_size
from tapemill.llm.exact_dedup import DigestIndex
from tapemill.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tapemill.llm.language import filter_known_languages, train_language_model
from tapemill.llm.mixing import assign_cyclic_weights, mix_sources
from tapemill.llm.queries import SOURCE_WEIGHTS, piece_model, tokenized
from tapemill.session import new_scratch_path, repartition_if_small


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language labelled in `docs`.

    The filter uses only the text: rows with a null `lang` or id may pass, and duplicate rows are
    kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    return filter_known_languages(
        repartition_if_small(docs), train_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the lowest id (nulls last).

    Null and empty texts are treated as equal, and identical rows collapse to one.
    """
    return DigestIndex(spark, new_scratch_path(spark)).deduplicate(docs, batch=sf_dir)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-gram Jaccard threshold of 0.8).

    Texts without words form one cluster. Rows with a null id are kept, and rows that share an id
    are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, jaccard_join(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that word shares by source match `SOURCE_WEIGHTS`.

    A null source sorts last, a null text has no words, and duplicate rows are counted separately.
    """
    configure_arrow_batch_size(spark)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, ids, n_tokens, round_trip) for every row, including duplicates.

    A null text has no token ids.
    """
    configure_arrow_batch_size(spark)
    return tokenized(docs, piece_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents.parquet` in `sf_dir`.

    Each stage's output is written as Parquet under `spark.checkpoint.dir` and read back, so losing
    an executor only requires recomputing its share of the current stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checkpoint_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
