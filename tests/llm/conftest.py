import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from tests.llm.corpora import make_edge_case_tables, write_corpus
from tillhouse.llm.queries import TOKENIZER
from tillhouse.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def sample_corpus(sample_shop):
    return sample_shop


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write an edge-case corpus.

    Covers nulls in every column, blank and very long texts, ties, duplicate rows and ids, and extra columns
    with conflicting names.
    """
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_path():
    return get_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture
def executed_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
