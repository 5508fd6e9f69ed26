"""Predict a wine's type, price and drinking start year to impute missing values in purchase lines.

Each job returns every product name with its known value, its prediction and a holdout flag,
so accuracy on unseen wines can be evaluated from the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    log,
    try_divide,
    when,
)

from cellarbook.functions import wine
from cellarbook.functions.money import to_pence
from cellarbook.functions.text import first_capture
from cellarbook.operators.ranking import most_frequent
from cellarbook.plans.models.learning import classify, is_held_out, name_terms, regress
from cellarbook.plans.purchases.cleaning import read_parsed, with_label
from cellarbook.sources.labels import read_type_labels
from cellarbook.sources.scratch import checkpoint

# Products with residuals above these thresholds (in log price and years, respectively) are downweighted.
_PRICE_HUBER_DELTA = 1.0
_YEARS_HUBER_DELTA = 5.0

# Range of natural logarithms of the positive values representable as a double.
_LOG_BOUNDS = (-744.0, 709.0)


def predict_types(purchases: DataFrame, type_labels: DataFrame) -> DataFrame:
    """Return each product's most frequent dictionary type and the type predicted from the words in its name."""
    name = col("product_name")
    products = (
        with_label(purchases.groupBy(name, "region_code").count(), type_labels)
        .groupBy(name, "label")
        .agg(F.sum("count").alias("count"))
        .groupBy(name)
        .agg(most_frequent("label", "count").alias("known_type"))
    )
    return classify(_prepare_features(products), "known_type", "predicted_type").drop(
        "terms"
    )


def predict_prices(purchases: DataFrame) -> DataFrame:
    """Return each product's mean positive price and a prediction from its name, region, age and drinking window.

    The model is linear in log price, so each term has a multiplicative effect on the price.
    """
    price_pence = when(col("purchase_price") > 0, to_pence(col("purchase_price")))
    dimensions = ("region_code", "drink_date")
    # Each row is counted in both grouping sets (region and drinking window). Both sums double, so the mean is the same.
    products = (
        purchases.groupingSets(
            [["product_name", dimension] for dimension in dimensions],
            "product_name",
            *dimensions
        )
        .agg(
            count("*").alias("count"),
            count(price_pence).alias("priced"),
            F.sum(price_pence).alias("pence"),
            F.min("purchase_year").alias("first_year"),
        )
        .groupBy("product_name")
        .agg(
            try_divide(F.sum("pence"), F.sum("priced") * 100).alias("actual_price"),
            most_frequent("region_code", "count").alias("region_code"),
            most_frequent("drink_date", "count").alias("drink_date"),
            F.min("first_year").alias("first_year"),
        )
    )
    harvest_year = _harvest_year(col("product_name"))
    drink_window = col("drink_date")
    features = _prepare_features(
        products,
        region=col("region_code"),
        first_sold=col("first_year"),
        age=col("first_year") - harvest_year,
        maturing=wine.drink_start_year(drink_window) - harvest_year,
        keeping=wine.drink_end_year(drink_window) - wine.drink_start_year(drink_window),
    )
    return regress(
        features, _clamp_logarithm(log("actual_price")), _PRICE_HUBER_DELTA
    ).select(
        "product_name",
        "actual_price",
        "held_out",
        exp(_clamp_logarithm(col("prediction"))).alias("predicted_price"),
    )


def predict_drink_starts(purchases: DataFrame) -> DataFrame:
    """Return each vintage wine's earliest known drinking year and a prediction from its name, region and price."""
    log_price = log("purchase_price")
    products = (
        purchases.groupBy("product_name", "region_code")
        .agg(
            count("*").alias("count"),
            count(log_price).alias("priced"),
            F.sum(log_price).alias("log_prices"),
            F.min("drink_start_year").alias("known_start"),
        )
        .groupBy("product_name")
        .agg(
            F.min(wine.vintage(col("product_name"))).alias("vintage"),
            F.min("known_start").alias("known_start"),
            most_frequent("region_code", "count").alias("region_code"),
            try_divide(F.sum("log_prices"), F.sum("priced")).alias("log_price"),
        )
        .dropna(subset="vintage")
        .withColumn("harvest", _harvest_year(col("product_name")))
    )
    features = _prepare_features(
        products, region=col("region_code"), price_level=floor(4 * col("log_price"))
    )
    predictions = regress(
        features, col("known_start") - col("harvest"), _YEARS_HUBER_DELTA
    )
    predicted_start = (
        (col("harvest") + F.round("prediction")).cast("int").alias("predicted_start")
    )
    return predictions.select(
        "product_name", "vintage", "known_start", "held_out", predicted_start
    )


def _clamp_logarithm(log_value: Column) -> Column:
    lower, upper = _LOG_BOUNDS
    return (
        when(log_value < lower, lower)
        .when(log_value > upper, upper)
        .otherwise(log_value)
    )


def _harvest_year(product_name: Column) -> Column:
    """Extract the last plausible year in the name, since ``wine.vintage`` returns a lot number if one comes first."""
    plausible_year = first_capture(
        product_name, "(?s)\\A.*(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])"
    ).cast("int")
    return coalesce(plausible_year, wine.vintage(product_name))


def _prepare_features(products: DataFrame, **facts: Column) -> DataFrame:
    name = col("product_name")
    return checkpoint(
        products.withColumns(
            {"held_out": is_held_out(name), "terms": name_terms(name, **facts)}
        )
    )


def type_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict product types from names, for use where the code is missing or not in the dictionary."""
    return predict_types(
        read_parsed(spark, data_dir), read_type_labels(spark, data_dir)
    )


def price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's typical price, to impute missing prices and detect outliers."""
    return predict_prices(read_parsed(spark, data_dir))


def drink_start_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the year from which a wine is ready to drink, for wines without a drinking window."""
    return predict_drink_starts(read_parsed(spark, data_dir))
