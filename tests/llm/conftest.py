import pyarrow.parquet as pq
import pytest
from hypothesis import settings

# Disable deadlines: a test's first example includes the unrelated cost of loading Arrow's kernels.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def corpus_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def documents(corpus_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
