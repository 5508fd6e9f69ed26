"""Test every job against a sample corpus, an edge-case corpus and an empty corpus."""

from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cellarbook import cli
from cellarbook.definitions import load_sql
from cellarbook.llm import jobs
from cellarbook.llm.token_store import TokenStore
from cellarbook.llm.tokenizing import tokenizer_file
from tests.llm import brute_force
from tests.support.compare import assert_rows_equal, assert_table_equal
from tests.support.tables import read_rows

COLUMNS = {
    "token_files": "start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "license_labels": "n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,"
    "labels:string,score:double",
    "repeated_passages": "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    "source_mix": "size:bigint,source_size:bigint,target:double,taken:bigint,source:string",
    "secret_spans": "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string,n_literal:bigint",
    "near_duplicates": "fingerprint:string,component_id:bigint",
    "paragraph_fingerprints": "fingerprint:string",
    "benchmark_contamination": "n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean",
}


def check(spark: SparkSession, data_dir: str, job: str) -> None:
    """Check the schema and compare the leading columns with the brute-force result. Operator tests cover the rest."""
    result_df = getattr(jobs, job)(spark, data_dir)
    expected_rows = list(getattr(brute_force, job)(data_dir))
    assert result_df.schema.simpleString() == f"struct<doc_id:bigint,{COLUMNS[job]}>"
    assert_rows_equal(
        result_df.select(
            result_df.columns[: max(map(len, expected_rows), default=None)]
        ),
        expected_rows,
    )


@pytest.fixture(scope="session")
def outcomes(
    request: pytest.FixtureRequest, spark: SparkSession, any_corpus: str
) -> dict[str, Future]:
    """Run the checks for the selected jobs concurrently, since a single small job leaves most cores idle."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.function is test_result
    }
    with ThreadPoolExecutor(3) as pool:
        return {
            job: pool.submit(check, spark, any_corpus, job) for job in selected_jobs
        }


@pytest.mark.parametrize("job", COLUMNS)
def test_result(outcomes, job):
    outcomes[job].result()


@pytest.mark.parametrize("job", ["benchmark_contamination", "repeated_passages"])
def test_job_matches_reference_sql(spark, awkward_corpus, job):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{awkward_corpus}/{table_name}.parquet"
            ).create_view(table_name)
        assert_table_equal(
            getattr(jobs, job)(spark, awkward_corpus),
            pa.table(connection.sql(load_sql(job))),
        )


def test_cli_writes_token_files(spark, awkward_corpus, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    cli.main(
        ["token_files", awkward_corpus, "--output", output, "--show", "0"],
        jobs.JOB_GROUPS,
    )
    assert TokenStore(spark, output).documents().count() == len(
        brute_force.documents(awkward_corpus)
    )


def test_token_counts_match_reference_tokenizer_and_sentence_totals(spark, any_corpus):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    counts = [
        (doc_id, len(tokenizer.encode(text)), len(text))
        for doc_id, text in brute_force.documents(any_corpus)
    ]
    result_df = jobs.sentence_token_counts(spark, any_corpus).selectExpr(
        "doc_id",
        "n_tokens",
        "nvl(array_max(sentence_ends), 0)",
        "bigint(reduce(sentence_tokens, 0D, (a, b) -> a + b))",
    )
    assert_rows_equal(result_df, [(*row, row[1]) for row in counts])


def test_detects_language_for_every_document_and_page(spark, any_corpus):
    result_df = jobs.languages(spark, any_corpus).filter(
        "language IS NOT NULL AND confidence BETWEEN 0 AND 1"
    )
    documents = [(doc_id, None) for doc_id, _ in brute_force.documents(any_corpus)]
    pages = [(None, page["page_id"]) for page in read_rows(any_corpus, "pages")]
    assert_rows_equal(result_df.select("doc_id", "page_id"), documents + pages)
