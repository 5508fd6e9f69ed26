"""Tests for the ML models: holdout accuracy and absence of data leakage."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    lit,
    sequence,
    spark_partition_id,
    transform,
    when,
)

from cellarbook.definitions import load_sql
from cellarbook.plans.models import recommendations
from cellarbook.plans.models.attributes import (
    drink_start_estimate,
    price_estimate,
    type_from_name,
)
from cellarbook.plans.models.forecast import monthly_spend_forecast
from cellarbook.plans.models.learning import classify, regress
from cellarbook.plans.models.recommendations import member_recommendations
from cellarbook.plans.models.segments import member_taste_segments
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import Store
from tests.support.compare import assert_rows_equal, assert_table_equal, rows
from tests.support.tables import DataFolder, make_purchase, run_sql

CLEANED_PURCHASES_SUBQUERY = f"({load_sql('cleaned_purchases')})"
HOLDOUT_FLAG_EXPR = "length(product_name) % 5 = 0 AS held_out"
MEMBER_WINES_SUBQUERY = f"""(
    SELECT DISTINCT member_id, purchase_year < 2025 AS earlier, trim(regexp_replace(translate(
        product_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz'
    ), ' +', ' ', 'g'), ' ') AS wine
    FROM {CLEANED_PURCHASES_SUBQUERY} WHERE wine <> '' AND purchase_date IS NOT NULL
)"""


def test_known_types_match_sql_and_predictions_use_training_labels(spark, any_dir):
    result = type_from_name(spark, any_dir)
    expected_sql = f"""
        SELECT product_name, first(label ORDER BY n DESC, label) AS known_type, {HOLDOUT_FLAG_EXPR}
        FROM (SELECT product_name, label, count(label) AS n FROM {CLEANED_PURCHASES_SUBQUERY} NATURAL LEFT JOIN type_labels GROUP BY ALL)
        GROUP BY product_name
    """
    assert_table_equal(result.drop("predicted_type"), run_sql(any_dir, expected_sql))
    predictions = result.toPandas()
    assert set(predictions.predicted_type) <= set(
        predictions[~predictions.held_out].known_type.dropna()
    )


def test_type_classifier_meets_holdout_accuracy_threshold(spark, sample_dir):
    holdout = type_from_name(spark, sample_dir).where("held_out").dropna().toPandas()
    assert len(holdout) >= 500
    assert (holdout.predicted_type == holdout.known_type).mean() >= 0.6


def test_actual_prices_match_sql_and_predictions_are_positive(spark, any_dir):
    result = price_estimate(spark, any_dir)
    expected_sql = f"""
        SELECT product_name, avg(purchase_price) FILTER (purchase_price > 0) AS actual_price, {HOLDOUT_FLAG_EXPR}
        FROM {CLEANED_PURCHASES_SUBQUERY} GROUP BY product_name
    """
    assert_table_equal(result.drop("predicted_price"), run_sql(any_dir, expected_sql))
    assert all(
        0 < price < math.inf for (price,) in rows(result.select("predicted_price"))
    )


def test_price_model_beats_constant_baseline(spark, sample_dir):
    predictions = price_estimate(spark, sample_dir).dropna().toPandas()
    holdout = predictions[predictions.held_out]
    baseline = np.log(predictions[~predictions.held_out].actual_price).mean()
    error = np.log(holdout.predicted_price / holdout.actual_price).abs().mean()
    assert error <= 0.7 * (np.log(holdout.actual_price) - baseline).abs().mean()


def test_price_model_handles_extreme_outlier(spark, data):
    data.add(purchases=[make_purchase(), make_purchase("Birch 20", price="1e308")])
    assert all(
        0 < price < math.inf
        for (price,) in rows(price_estimate(spark, data.path).select("predicted_price"))
    )


def test_known_drink_starts_match_sql_and_predictions_are_not_null(spark, any_dir):
    result = drink_start_estimate(spark, any_dir)
    expected_sql = f"""
        SELECT product_name, vintage, min(drink_start_year) AS known_start, {HOLDOUT_FLAG_EXPR}
        FROM {CLEANED_PURCHASES_SUBQUERY} WHERE vintage IS NOT NULL GROUP BY product_name, vintage
    """
    assert_table_equal(result.drop("predicted_start"), run_sql(any_dir, expected_sql))
    assert result.where("predicted_start IS NULL").isEmpty()


def test_drink_start_model_beats_median_offset_baseline(spark, sample_dir):
    predictions = drink_start_estimate(spark, sample_dir).dropna().toPandas()
    holdout = predictions[predictions.held_out]
    training = predictions[~predictions.held_out]
    median_offset = (training.known_start - training.vintage).quantile(
        0.5, interpolation="lower"
    )

    def accuracy_within_one_year(estimates: pd.Series) -> float:
        return ((estimates - holdout.known_start).abs() <= 1).mean()

    assert (
        accuracy_within_one_year(holdout.predicted_start)
        >= accuracy_within_one_year(holdout.vintage + median_offset) + 0.1
    )


@pytest.mark.parametrize(
    ("job", "change"),
    [
        (type_from_name, {"code": "BB1"}),
        (price_estimate, {"price": "900"}),
        (drink_start_estimate, {"drink": "2040 - 2050"}),
    ],
)
def test_holdout_labels_do_not_leak_into_model(spark, tmp_path, job, change):
    labels = [{"region_code": code, "label": code.lower()} for code in ("AA", "BB")]
    training = [
        make_purchase("Alder Red 2016", "AA1", price="8", drink="2017 - 2020"),
        make_purchase("Birch White 2015", "BB1", price="30", drink="2021 - 2030"),
        make_purchase("Alder White 2012", "AA2", price="12", drink="2014 - 2019"),
    ]
    predictions = []
    for variant, fields in enumerate(
        [{"drink": "2019 - 2022"}, {"drink": "2019 - 2022", **change}]
    ):
        folder = DataFolder(tmp_path / str(variant))
        holdout = make_purchase("Alder Rose 2018", **fields)
        result = job(
            spark, folder.add(purchases=[*training, holdout], type_labels=labels)
        )
        predictions.append(result.select("product_name", result.columns[-1]))
    assert_rows_equal(predictions[0], rows(predictions[1]))


def test_holdout_drinking_windows_do_not_leak_into_region_feature(spark, tmp_path):
    training = [
        make_purchase("Ash 2016", "AA1", drink="2017 - 2040"),
        make_purchase("Box 2016", "BB1", drink="2031 - 2040"),
    ]
    predictions = []
    for variant, end_years in enumerate([(2030, 2030, 2030), (2030, 2031, 2032)]):
        holdout = [
            make_purchase("Cedar 2018", "AA2", drink=f"2019 - {end_year}")
            for end_year in end_years
        ]
        holdout += [make_purchase("Cedar 2018", "BB2", drink="2019 - 2030")] * 2
        data_dir = DataFolder(tmp_path / str(variant)).add(purchases=training + holdout)
        predictions.append(rows(drink_start_estimate(spark, data_dir)))
    assert predictions[0] == predictions[1]


def test_models_learn_rare_predictive_term_in_large_vocabulary(spark):
    row_id = col("id")
    is_rare = row_id >= 3000
    is_holdout = row_id == 3004
    common_terms = transform(
        sequence(lit(0), lit(99)),
        lambda term: (row_id % 600 * 100 + term).cast("string"),
    )
    terms = array_append(
        when(is_rare, array(lit("tawny"))).otherwise(common_terms), "(any)"
    )
    label = when(is_rare, "port").otherwise("wine")
    dataset = spark.range(3005, numPartitions=2).select(
        row_id, is_holdout, terms, label
    )
    dataset = stage(dataset.toDF("product_name", "held_out", "terms", "kind"))
    assert classify(dataset, "kind", "guess").where("held_out").first().guess == "port"
    assert (
        regress(dataset, (col("kind") == "port").cast("int"), 1.0)
        .where("held_out")
        .first()
        .prediction
        > 0.5
    )


def test_drink_start_model_learns_large_offsets_and_ignores_outliers(spark, data):
    def make_vintage_purchases(name: str, offset_years: int) -> list[dict]:
        return [
            make_purchase(f"{name} {year}", drink=f"{year + offset_years} - 9999")
            for year in range(1930, 2010)
        ]

    data.add(
        purchases=[
            *make_vintage_purchases("Port", 40),
            *make_vintage_purchases("Rose", 1),
            make_purchase("Rose 2015", drink="9016 - 9999"),
        ]
    )
    predictions = dict(
        drink_start_estimate(spark, data.path)
        .select("product_name", "predicted_start")
        .collect()
    )
    assert [predictions["Port 2000"], predictions["Rose 2000"]] == pytest.approx(
        [2040, 2001], abs=2
    )


@pytest.mark.parametrize("job", [type_from_name, price_estimate, drink_start_estimate])
def test_predictions_are_null_until_one_training_example_exists(spark, data, job):
    labels = [{"region_code": "AA", "label": "Aldshire"}]
    data.add(
        purchases=[make_purchase("Alder Rose 2018", drink="2019 - 2022")],
        type_labels=labels,
    )
    assert [row[-1] for row in rows(job(spark, data.path))] == [None]
    data.add(purchases=[make_purchase("2016", drink="2019 - 2022")])
    assert None not in [row[-1] for row in rows(job(spark, data.path))]


def test_recommends_up_to_ten_distinct_unpurchased_wines(spark, any_dir):
    training = run_sql(
        any_dir, f"FROM {MEMBER_WINES_SUBQUERY} WHERE earlier"
    ).to_pandas()
    recs_by_member: dict[int, list] = {}
    for member, position, wine in rows(member_recommendations(spark, any_dir)):
        recs_by_member.setdefault(member, []).append(wine)
        assert position == len(recs_by_member[member])
    assert set(recs_by_member) <= set(training.member_id)
    candidates = set(training.wine)
    for member, purchased in training.groupby("member_id").wine:
        eligible = candidates - set(purchased)
        recommended = recs_by_member.get(member, [])
        assert (
            len(eligible.intersection(recommended))
            == len(recommended)
            == min(10, len(eligible))
        )


def test_recommendations_beat_popularity_baseline_on_holdout_year(spark, sample_dir):
    wines = run_sql(sample_dir, f"FROM {MEMBER_WINES_SUBQUERY}").to_pandas()
    training = wines[wines.earlier]
    holdout = set(zip(wines[~wines.earlier].member_id, wines[~wines.earlier].wine))
    best_sellers = (
        training.groupby("wine")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_hits = sum(
        (member, wine) in holdout
        for member, purchased in training.groupby("member_id").wine
        for wine in best_sellers[~best_sellers.isin(purchased)][:10]
    )
    hits = sum(
        (member, wine) in holdout
        for member, _, wine in rows(member_recommendations(spark, sample_dir))
    )
    assert hits >= 1.25 * baseline_hits > 0


def test_recommendations_ignore_target_year_purchases(spark, data):
    data.add(
        purchases=[
            make_purchase("Alder 2016"),
            make_purchase("Birch", member=2),
            make_purchase("ALDER 2019", member=2),
        ]
    )
    data.add(
        purchases=[
            make_purchase("Birch", date="1/1/2025"),
            make_purchase("Cedar", date="1/1/2025", member=3),
        ]
    )
    assert_rows_equal(member_recommendations(spark, data.path), [(1, 1, "birch")])


def test_scoring_distributes_skewed_members_across_partitions(
    spark, data, as_if_large, monkeypatch
):
    names = ["".join(letters) for letters in itertools.product("abcdefgh", repeat=3)]
    data.add(
        purchases=[
            make_purchase(name, member=member)
            for member in (1, 2)
            for name in names[:-3]
        ]
    )
    data.add(purchases=[make_purchase(name, member=3) for name in names[-3:]])
    original_fn = recommendations._places_to_score
    partition_sizes = []

    def record_partition_sizes(*args):
        candidates = original_fn(*args)
        partition_sizes.extend(
            count
            for _, count in candidates.groupBy(spark_partition_id()).count().collect()
        )
        return candidates

    monkeypatch.setattr(recommendations, "_PLACES_PER_RUN", 10)
    monkeypatch.setattr(recommendations, "_places_to_score", record_partition_sizes)
    assert_rows_equal(
        member_recommendations(spark, data.path).where("member_id = 1").select("wine"),
        zip(names[-3:]),
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4


def _compute_segment_profiles(
    spark, data_dir: str, output: str
) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    purchases = run_sql(
        data_dir, f"SELECT member_id, product_type FROM {CLEANED_PURCHASES_SUBQUERY}"
    ).to_pandas()
    profiles = pd.crosstab(
        purchases.member_id, purchases.product_type, normalize="index"
    )
    members = (
        member_taste_segments(spark, data_dir, output=output)
        .toPandas()
        .set_index("member_id")
        .sort_index()
    )
    assert members.purchases.to_dict() == purchases.member_id.value_counts().to_dict()
    return members, profiles, profiles.groupby(members.segment).mean()


def test_segment_distances_match_persisted_centroids(spark, awkward_dir, output):
    members, profiles, centroids = _compute_segment_profiles(spark, awkward_dir, output)
    assert set(members.segment) <= set(range(8))
    np.testing.assert_allclose(
        members.distance,
        np.linalg.norm(profiles - centroids.loc[members.segment].values, axis=1),
    )
    persisted_segments = rows(Store(spark, output).read("segments"))
    assert {
        segment: size for segment, size, _ in persisted_segments
    } == members.segment.value_counts().to_dict()
    for segment, _, centroid in persisted_segments:
        assert dict(centroid) == pytest.approx(centroids.loc[segment].to_dict())


def test_segments_converge_and_meet_explained_variance_threshold(
    spark, sample_dir, output
):
    members, profiles, centroids = _compute_segment_profiles(spark, sample_dir, output)
    min_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values[None], axis=2
    ).min(axis=1)
    assert (members.distance <= min_distances + 1e-9).mean() >= 0.95
    assert (members.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_segments_handle_empty_input_and_identical_profiles(spark, data):
    assert member_taste_segments(spark, data.path).isEmpty()
    data.add(
        purchases=[
            make_purchase(member=1),
            make_purchase(member=2),
            make_purchase(member=2),
        ]
    )
    assert_rows_equal(
        member_taste_segments(spark, data.path), [(1, 1, 0, 0.0), (2, 2, 0, 0.0)]
    )


def test_forecast_has_twelve_months_per_known_type(spark, any_dir):
    result = monthly_spend_forecast(spark, any_dir)
    expected_sql = f"""
        SELECT product_type, purchase_month, coalesce(sum(purchase_price), 0) AS actual_spend
        FROM (SELECT DISTINCT product_type, unnest(range(1, 13))::INT AS purchase_month
              FROM {CLEANED_PURCHASES_SUBQUERY} WHERE purchase_year < 2025)
        LEFT JOIN (FROM {CLEANED_PURCHASES_SUBQUERY} WHERE purchase_year = 2025) USING (product_type, purchase_month)
        GROUP BY ALL
    """
    assert_table_equal(result.drop("forecast_spend"), run_sql(any_dir, expected_sql))
    assert all(
        0 <= spend < math.inf for (spend,) in rows(result.select("forecast_spend"))
    )


def test_forecast_beats_prior_year_monthly_average(spark, sample_dir):
    baseline_sql = f"SELECT product_type, sum(purchase_price) / 12 FROM {CLEANED_PURCHASES_SUBQUERY} WHERE purchase_year = 2024 GROUP BY ALL"
    forecast = monthly_spend_forecast(spark, sample_dir).toPandas()
    baseline = forecast.product_type.map(
        dict(rows(run_sql(sample_dir, baseline_sql)))
    ).fillna(0)
    error = (forecast.forecast_spend - forecast.actual_spend).abs().sum()
    assert error <= 0.9 * (baseline - forecast.actual_spend).abs().sum()


def test_forecast_extrapolates_trend_without_target_year_leakage(spark, data):
    data.add(
        purchases=[
            make_purchase(date=f"3/1/{year}", price=price)
            for year, price in [(2023, "10"), (2024, "20")]
        ]
    )
    data.add(purchases=[make_purchase(date="3/1/2025", price="500")])
    assert_rows_equal(
        monthly_spend_forecast(spark, data.path).where("forecast_spend > 0"),
        [("AA", 3, 500.0, 30.0)],
    )
