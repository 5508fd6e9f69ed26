import pytest

from tests.llm.corpora import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(
    scope="session", params=["awkward_corpus", "sample_dir", "empty_corpus"]
)
def any_corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
