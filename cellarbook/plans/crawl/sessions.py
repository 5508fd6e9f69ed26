"""Login outcomes and request parameters of crawl runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    max_by,
    posexplode,
    transform,
    when,
)

from cellarbook.functions.markup import (
    decode_attributes,
    extract_raw_attribute,
    extract_start_tags,
)
from cellarbook.functions.shop import LOGIN_PATH, is_login_attempt, is_signed_in
from cellarbook.functions.text import is_non_empty, is_full_match
from cellarbook.functions.urls import query_parameter
from cellarbook.plans.crawl.pages import filter_history_pages, prepare_for_parsing
from cellarbook.sources.tables import CRAWLED_PAGES


def extract_hidden_fields(pages: DataFrame) -> DataFrame:
    """Extract each login form's hidden inputs with a non-empty name and value, keeping the last value per name."""

    def extract_input_attribute(name: str) -> Column:
        return transform("inputs", lambda tag: extract_raw_attribute(tag, name)).alias(
            name
        )

    attributes = ("type", "name", "value")
    login_pages = pages.filter(
        (col("http_method") == "GET") & col("url").endswith(LOGIN_PATH)
    )
    return (
        prepare_for_parsing(login_pages)
        .select("fetch_id", extract_start_tags(col("html"), "input").alias("inputs"))
        .select("fetch_id", *map(extract_input_attribute, attributes))
        .withColumns({name: decode_attributes(col(name)) for name in attributes})
        .select(
            "fetch_id", posexplode(arrays_zip(*attributes)).alias("position", "input")
        )
        .filter(
            (col("input.type") == "hidden")
            & is_non_empty(col("input.name"))
            & is_non_empty(col("input.value"))
        )
        .groupBy("fetch_id", col("input.name").alias("field_name"))
        .agg(max_by("input.value", "position").alias("field_value"))
    )


def sign_in_succeeded() -> Column:
    """Return a boolean ``succeeded`` column for login attempts; null for all other fetches."""
    return when(
        is_login_attempt(col("http_method"), col("url")), is_signed_in(col("html"))
    ).alias("succeeded")


def summarise_runs(fetches: DataFrame) -> DataFrame:
    """Aggregate deduplicated fetches into each run's login attempts, login status, first login time and fetch count."""
    return fetches.groupBy("run_id").agg(
        count("succeeded").alias("attempts"),
        count_if(~col("succeeded")).alias("failed_attempts"),
        (count_if("succeeded") > 0).alias("signed_in"),
        F.min(when(col("succeeded"), col("fetched_at"))).alias("signed_in_at"),
        count("*").alias("fetches"),
    )


def parse_history_parameters(pages: DataFrame) -> DataFrame:
    """Parse each history page's URL query parameters into typed columns; null if missing or invalid."""

    def parse_int_parameter(name: str) -> Column:
        value = query_parameter(col("url"), name)
        return when(is_full_match(value, "[0-9]{1,9}"), value).cast("int")

    en_primeur = query_parameter(col("url"), "isEnPrimeur")
    return (
        filter_history_pages(pages)
        .select(
            "fetch_id",
            parse_int_parameter("page").alias("page_no"),
            parse_int_parameter("months").alias("months"),
            parse_int_parameter("epmonths").alias("ep_months"),
            when(is_full_match(en_primeur, "(?i)true|false"), en_primeur)
            .cast("boolean")
            .alias("is_en_primeur"),
        )
        .distinct()
    )


def login_form_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hidden fields that each saved login form would submit."""
    return extract_hidden_fields(CRAWLED_PAGES.read(spark, data_dir))


def login_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl run's login status, login time and number of attempts."""
    fetches = CRAWLED_PAGES.read(spark, data_dir).select(
        "fetch_id", "run_id", "fetched_at", sign_in_succeeded()
    )
    return summarise_runs(fetches.distinct())


def history_request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the page number and lookback windows from each history page's URL."""
    return parse_history_parameters(CRAWLED_PAGES.read(spark, data_dir))
