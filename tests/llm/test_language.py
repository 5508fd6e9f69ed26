"""Tests for language identification from text, declared language and hostname."""

import pytest
from pyspark.sql.functions import avg, col, lit, trim, xxhash64

from cellarbook.llm.documents import read_table
from cellarbook.llm.language import (
    identify_languages,
    filter_by_language,
    extract_language_features,
)
from cellarbook.llm.language_model import fit_language_model
from tests.llm.corpora import SYLLABLES, generate_text
from tests.support.compare import assert_rows_equal

# A word that is equally frequent in every language of the test model.
AMBIGUOUS = "zyx"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (f"{generate_text(i, 200, lang)[:500]} {AMBIGUOUS}", lang)
        for lang in SYLLABLES
        for i in range(20)
    ]
    return fit_language_model(
        spark.createDataFrame(
            [*training_rows, (None, "en"), ("x", None)], "text STRING, lang STRING"
        )
    )


def test_classifies_holdout_documents_and_pages_without_declared_language(
    spark, sample_dir
):
    documents_df = read_table(spark, sample_dir, "documents")
    is_holdout = xxhash64("text") % 2 == 0
    model = fit_language_model(documents_df.filter(~is_holdout), texts_per_language=40)
    pages_df = extract_language_features(read_table(spark, sample_dir, "pages")).select(
        "declared", "text", "host"
    )
    holdout_df = (
        documents_df.filter(is_holdout)
        .select("lang", "text", "source")
        .union(pages_df)
        .toDF("id", "text", "host")
    )
    result = identify_languages(holdout_df.withColumn("declared", lit("")), model)
    assert result.agg(avg((col("id") == col("language")).cast("int"))).first()[0] > 0.98


def test_falls_back_to_weaker_signals_when_stronger_ones_are_inconclusive(spark, model):
    def make_host_rows(host: str, language: str, count: int) -> list[tuple]:
        return [
            (None, generate_text((host, i), 30, language), None, host)
            for i in range(count)
        ]

    background_rows = [
        *make_host_rows("a.wine.com", "fr", 30),
        *make_host_rows("b.wine.com", "de", 15),
        *make_host_rows("news.com", "en", 45),
        *make_host_rows("shop.info", "de", 30),
    ]
    cases = {
        ("text", generate_text(1, 60, "en"), "fr", "a.wine.com"): "en",
        ("declaration", AMBIGUOUS, "FR-ca", "lone.org"): "fr",
        ("host", AMBIGUOUS, None, "B.wine.com"): "de",
        ("domain", AMBIGUOUS, "xx", "new.wine.com"): "fr",
        ("learned suffix", AMBIGUOUS, None, "other.info"): "de",
        ("country", AMBIGUOUS, None, "www.lone.co.uk"): "en",
        ("nothing", AMBIGUOUS, None, None): "und",
        (
            "other script",
            "Это совсем другой язык, и модель его не знает",
            "en",
            "news.com",
        ): "und",
        ("no words", "12 + 34", "en", "news.com"): "und",
        ("null", None, "en", "silent.com"): "und",
    }
    input_df = spark.createDataFrame(
        [*background_rows, *cases],
        "id STRING, text STRING, declared STRING, host STRING",
    )
    result = identify_languages(input_df, model, min_confidence=0.5).dropna(subset="id")
    assert dict(result.select("id", "language").collect()) == {
        case[0]: language for case, language in cases.items()
    }


def test_extracts_text_declared_language_and_host_from_pages(spark):
    html = '<HTML xml:lang="de-AT"><script>"<p>x"</script><nav>menu</nav><!-- <p> --><p>one&amp;two<footer>legal'
    pages = [
        (1, "https://user@www.shop.test:8443/a.b", html),
        (2, "no url", "1 < 2"),
        (3, None, None),
    ]
    result = extract_language_features(
        spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING")
    )
    expected = [
        (1, "one two", "de", "www.shop.test"),
        (2, "1 < 2", "", ""),
        (3, None, None, None),
    ]
    assert_rows_equal(result.withColumn("text", trim("text")), expected)


def test_filter_keeps_requested_languages_and_corrects_labels(spark, model):
    language_label_pairs = [
        ("en", "en"),
        ("de", "en"),
        ("de", None),
        ("fr", "fr"),
        ("fr", "de"),
    ]
    rows = [
        (i, generate_text(i, 50, language), label, "web")
        for i, (language, label) in enumerate(language_label_pairs)
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id LONG, text STRING, lang STRING, source STRING"
    )
    filtered_df = filter_by_language(documents_df, model, ["de", "en"])
    assert_rows_equal(
        filtered_df.select("doc_id", "lang"), [(0, "en"), (1, "de"), (2, "de")]
    )


def test_duplicates_do_not_skew_training_sample(spark):
    rows = [
        (generate_text(i, 30, language), language)
        for i, language in enumerate(["de", "en"] * 5)
    ]
    labelled_df = spark.createDataFrame(rows, "text STRING, lang STRING")
    duplicates_df = spark.range(20_000).select(*map(lit, rows[0]))
    baseline_model, model_with_duplicates = (
        fit_language_model(df, texts_per_language=5)
        for df in (labelled_df, labelled_df.union(duplicates_df))
    )
    assert (baseline_model.log_ratios == model_with_duplicates.log_ratios).all()
