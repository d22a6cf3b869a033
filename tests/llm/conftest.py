import pytest

from joblens.llm import tables
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import read_stored_table


@pytest.fixture(scope="session")
def corpus_dir(request, sample_root) -> str:
    return str(sample_root / request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def documents(spark, corpus_dir):
    return tables.read(spark, corpus_dir, "documents")


@pytest.fixture(scope="session")
def labels(spark, corpus_dir):
    return tables.read(spark, corpus_dir, "labels")


@pytest.fixture(scope="session")
def document_rows(corpus_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in read_stored_table(corpus_dir, "documents").to_pylist()
    }


@pytest.fixture(scope="session")
def quality_of(corpus_dir) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in read_stored_table(corpus_dir, "labels").to_pylist()
    }


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.filter("doc_id < 0 AND text = 'nothing'")
