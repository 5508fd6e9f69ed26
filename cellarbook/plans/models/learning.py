"""Classification and regression on product ``terms``: name tokens and categorical features such as ``region=VZ``.

Models take one row per distinct product name, not per purchase, and apply no minimum term frequency.
"""

import math

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    percentile_approx,
    pmod,
    regexp_extract_all,
    size,
    stddev_pop,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from cellarbook.operators.joins import lookup
from cellarbook.sources.scratch import stage

HOLD_OUT_EVERY = 5

# Additive smoothing for naive Bayes: the pseudocount added to every (term, label) count.
_PRIOR_COUNT = 0.05
# Ridge penalty, expressed as the number of pseudo-observations that shrink each coefficient towards zero.
_PRIOR_NAMES = 3.0

# Number of feature hashing buckets, which bounds regression model size. Terms may collide, but none are dropped.
_HASH_BUCKETS = 1 << 22
_REWEIGHTING_ITERATIONS = 2


def is_held_out(product_name: Column) -> Column:
    """Return whether a name is in the holdout set. Splitting by length keeps all vintages of a wine in the same set."""
    return length(product_name) % HOLD_OUT_EVERY == 0


def name_terms(product_name: Column, **facts: Column) -> Column:
    """Return the name's distinct lowercase tokens plus one term per entry in ``facts``. The array is never empty."""
    tokens = regexp_extract_all(lower(product_name), lit(r"[\p{L}\p{M}]++"), 0)
    feature_terms = (
        concat_ws("=", lit(key), value.cast("string")) for key, value in facts.items()
    )
    return array_union(tokens, array(lit("(any)"), *feature_terms))


def classify(products: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Add a naive Bayes prediction of the string ``label_col`` as ``prediction_col``; null without training data.

    Term weights stay in a DataFrame that is joined to the products. Only per-label totals are collected to the driver.
    """
    training = products.filter(~col("held_out") & col(label_col).isNotNull())
    label_totals = sorted(
        training.groupBy(label_col).agg(F.count("*"), F.sum(size("terms"))).collect()
    )
    if not label_totals:
        return products.withColumn(prediction_col, lit(None).cast("string"))
    labels, name_counts, term_counts = (
        lit(list(column)) for column in zip(*label_totals)
    )

    term_label_counts = (
        training.withColumn("term", explode("terms")).groupBy("term", label_col).count()
    )
    counts_by_label = map_from_entries(collect_list(struct(label_col, "count"))).alias(
        "counts"
    )
    vocabulary = stage(term_label_counts.groupBy("term").agg(counts_by_label))
    smoothing = _PRIOR_COUNT * vocabulary.count()

    def term_log_likelihood(label: Column, total: Column) -> Column:
        return log(
            (coalesce(try_element_at("counts", label), lit(0)) + _PRIOR_COUNT)
            / (total + smoothing)
        )

    weights = stage(
        vocabulary.select(
            "term", zip_with(labels, term_counts, term_log_likelihood).alias("weights")
        )
    )
    terms = products.select("product_name", explode("terms").alias("term"))
    log_likelihoods = array(
        *(F.sum(col("weights")[index]) for index in range(len(label_totals)))
    )
    scored = (
        lookup(terms, weights, ["term"], spread_by=["product_name"])
        .groupBy("product_name")
        .agg(log_likelihoods.alias("scores"))
        .withColumn(
            "scores",
            zip_with(
                "scores",
                name_counts,
                lambda score, count: F.round(score + log(count), 9),
            ),
        )
    )
    best_label = labels[array_position("scores", array_max("scores")) - 1]
    return products.join(
        scored.select("product_name", best_label.alias(prediction_col)), "product_name"
    )


def regress(products: DataFrame, target: Column, huber_delta: float) -> DataFrame:
    """Add a ridge regression ``prediction`` of a numeric target; null without training data.

    Uses Huber loss via iteratively reweighted least squares, starting from the median. Residuals above
    ``huber_delta`` have their influence capped, so outliers such as typos can't dominate and no target is altered.
    """
    label = col("label")
    buckets = transform(
        "terms", lambda term: pmod(xxhash64(term), lit(_HASH_BUCKETS)).cast("string")
    )
    labelled = products.withColumns(
        {"label": when(~col("held_out"), target).cast("double"), "places": buckets}
    )
    training = labelled.dropna(subset="label")
    median, stddev = training.agg(
        percentile_approx(label, 0.5), stddev_pop(label)
    ).first()
    if not stddev:
        return products.withColumn("prediction", lit(median).cast("double"))

    vectorizer = CountVectorizer(
        inputCol="places", outputCol="features", vocabSize=_HASH_BUCKETS
    ).fit(training)
    vectors = vectorizer.transform(labelled)
    predictions = vectors.withColumn("prediction", lit(median))
    weight = huber_delta / greatest(F.abs(label - col("prediction")), lit(huber_delta))
    for _ in range(_REWEIGHTING_ITERATIONS):
        weighted = predictions.dropna(subset="label").select(
            "features", label, weight.alias("weight")
        )
        predictions = _fit_ridge(weighted).transform(vectors)
    return predictions.select(*products.columns, "prediction")


def _fit_ridge(training: DataFrame) -> LinearRegressionModel:
    """Fit a ridge model, undoing Spark's division of the penalty by label stddev and of the loss by total weight."""
    moments = (F.sum(col("weight") * col("label") ** power) for power in range(3))
    total_weight, weighted_sum, weighted_sum_sq = training.agg(*moments).first()
    stddev = math.sqrt(
        max(weighted_sum_sq / total_weight - (weighted_sum / total_weight) ** 2, 0.0)
    )
    penalty = _PRIOR_NAMES * stddev / total_weight
    regression = LinearRegression(
        solver="l-bfgs", weightCol="weight", regParam=penalty, standardization=False
    )
    return regression.setTol(1e-4).fit(training)
