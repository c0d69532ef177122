import pytest

from tests.llm.samples import make_edge_case_documents, read_parquet_tuples


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple]:
    return read_parquet_tuples(f"{corpus_dir}/documents.parquet", "doc_id", "text")


@pytest.fixture(params=["odd", "empty"])
def docs(request) -> list[tuple]:
    return make_edge_case_documents() if request.param == "odd" else []
