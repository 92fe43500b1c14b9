"""Test helpers for generating synthetic documents and inspecting query plans."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ta ki mo ra nu se hi yo ka mi".split(),
    "bb": "sch ung ver lich ein der ach keit zu pf".split(),
    "cc": "eau que oi tre é ment ç le aux ier".split(),
    "dd": "ов на ст про ли ный то ра ен ко".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id LONG, text STRING"
):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def add_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add a string column for each space-separated name, with the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in names.split()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InArrow|InPandas", get_physical_plan(df)))


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("partition", F.spark_partition_id()).toArrow()[
        "partition"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


# Disable partition coalescing and automatic broadcast joins so that hot-key skew is visible.
WIDE_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
