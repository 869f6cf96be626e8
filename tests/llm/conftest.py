import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_folder(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_folder) -> list[dict]:
    return pq.read_table(f"{corpus_folder}/documents.parquet").to_pylist()
