"""Tests that check model fits against dense or brute-force solutions and evaluate predictions on held-out rows."""

import json
import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from gevel.equivalent_sql import load_sql_statement
from gevel.functions.homes import ENERGY_CLASSES
from gevel.models import energy, forecast, indices, robust_line, segments, valuation
from gevel.sources.tables import LISTINGS
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    run_duckdb_query,
)
from tests.made_up import make_df, listing


@pytest.fixture(scope="module")
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


def solve_dense_levels(equations: list[dict], targets: list[float], base) -> dict:
    """Solve by least squares with the base level fixed at 0.

    Return 100 * exp(level) for each identifiable unknown and None for the others.
    """
    design = pd.DataFrame(equations).fillna(0).drop(columns=[base])
    pinv = np.linalg.pinv(design.to_numpy(float), rcond=1e-10)
    levels = pinv @ targets
    identifiable_mask = np.isclose(np.diag(pinv @ design.to_numpy(float)), 1)
    solution = zip(design.columns, levels, identifiable_mask)
    return {base: 100.0} | {
        name: 100 * math.exp(level) if identifiable else None
        for name, level, identifiable in solution
    }


def quarter_start(day: date) -> date:
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def test_repeat_sales_index_matches_least_squares_solution(result_of, data_dir):
    equations, targets = [], []
    for pair in run_duckdb_query(data_dir, load_sql_statement("repeat_sales")):
        buy_quarter = quarter_start(pair["sell_date"] - timedelta(pair["held_days"]))
        sell_quarter = quarter_start(pair["sell_date"])
        if buy_quarter != sell_quarter:
            equations.append({buy_quarter: -1, sell_quarter: 1})
            targets.append(math.log(pair["price_ratio"]))
    levels = (
        solve_dense_levels(equations, targets, min(map(min, equations)))
        if equations
        else {}
    )
    expected = (
        {
            "quarter_start": quarter,
            "pairs": sum(quarter in equation for equation in equations),
            "price_index": level,
        }
        for quarter, level in levels.items()
    )
    assert_same_rows(result_of(indices.repeat_sales_index), expected)


def test_mix_adjusted_trend_matches_least_squares_solution(result_of, data_dir):
    valid_sales_sql = f"FROM ({load_sql_statement('sales')}) WHERE last_asking_price > 0 AND surface_area > 0 AND neighborhood NOTNULL"
    all_sales = run_duckdb_query(data_dir, valid_sales_sql)
    expected = []
    for city in {sale["city"] for sale in all_sales}:
        sales = [sale for sale in all_sales if sale["city"] == city]
        months = sorted(sale["sell_month"] for sale in sales)
        levels = solve_dense_levels(
            [{sale["sell_month"]: 1, sale["neighborhood"]: 1} for sale in sales],
            [
                math.log(sale["last_asking_price"] / sale["surface_area"])
                for sale in sales
            ],
            base=max(months, key=months.count),
        )
        for month in set(months):
            row = {
                "city": city,
                "sell_month": month,
                "sales": months.count(month),
                "price_index": levels[month],
            }
            expected.append(row)
    assert_same_rows(result_of(indices.mix_adjusted_price_trend), expected)


def test_index_is_null_for_months_disconnected_from_base(spark):
    sales = [
        ("Oost", 1, 100),
        ("Oost", 1, 100),
        ("Oost", 2, 110),
        ("West", 2, 200),
        ("West", 3, 240),
        ("Zuid", 4, 500),
    ]
    rows = [
        listing(
            i,
            neighborhood=neighborhood,
            sell_date=date(2024, month, 9),
            last_asking_price=price,
        )
        for i, (neighborhood, month, price) in enumerate(sales)
    ]
    index_rows = collect_rows(
        indices.index_by_neighborhood(make_df(spark, LISTINGS, rows)).orderBy(
            "sell_month"
        )
    )
    assert [row["price_index"] for row in index_rows] == [
        100,
        pytest.approx(110),
        pytest.approx(132),
        None,
    ]


def least_absolute_error(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum mean absolute error of any line, found by brute force.

    At least one optimal line passes through a data point, and the best slope through a point is a weighted median.
    """
    errors = []
    for x0, y0 in zip(x, y):
        x_differs = x != x0
        slopes = (y - y0)[x_differs] / (x - x0)[x_differs]
        weights = np.abs(x - x0)[x_differs]
        slope = np.quantile(slopes, 0.5, weights=weights, method="inverted_cdf")
        errors.append(np.abs(y - y0 - slope * (x - x0)).mean())
    return min(errors)


def test_robust_line_error_is_within_tolerance_of_optimum(result_of, data_dir):
    sales = connect_duckdb(data_dir).sql(load_sql_statement("sales")).df()
    sales_by_city = {
        city: rows
        for city, rows in sales.groupby("city")
        if rows.surface_area.nunique() > 1
    }
    lines = collect_rows(result_of(robust_line.robust_price_area_line))
    assert sorted(line["city"] for line in lines) == sorted(sales_by_city)
    for line in lines:
        x, y = (
            sales_by_city[line["city"]][["surface_area", "last_asking_price"]]
            .to_numpy(float)
            .T
        )
        assert line["sales"] == len(x)
        assert line["mean_abs_error"] == pytest.approx(
            np.abs(y - line["intercept"] - line["slope"] * x).mean()
        )
        assert line["mean_abs_error"] <= 1.0005 * least_absolute_error(x, y) + 1e-6


def test_robust_line_fits_collinear_points_exactly_and_requires_two_distinct_areas(
    spark,
):
    points = [
        ("Den", 100_000, 7),
        ("Den", 100_001, 10),
        ("Utrecht", 80, 1),
        ("Utrecht", 80, 2),
    ]
    rows = [
        listing(n, city=city, surface_area=x, last_asking_price=y)
        for n, (city, x, y) in enumerate(points)
    ]
    (line,) = collect_rows(robust_line.fit_robust_lines(make_df(spark, LISTINGS, rows)))
    assert (line["city"], line["slope"]) == ("Den", pytest.approx(3))
    assert line["mean_abs_error"] == pytest.approx(0, abs=1e-6)


def test_valuation_beats_median_unit_price_baseline_and_saves_model(
    spark, large_dir, tmp_path
):
    homes = (
        connect_duckdb(large_dir)
        .sql(f"FROM ({load_sql_statement('priced_listings')}) WHERE sell_date NOTNULL")
        .df()
    )
    is_test = (homes.sell_date.max() - homes.sell_date).dt.days < 365
    predictions = valuation.value_homes(
        LISTINGS.load(spark, large_dir), str(tmp_path)
    ).toPandas()
    assert sorted(predictions.listing_id) == sorted(homes[is_test].listing_id)

    test_set = homes.merge(predictions, on="listing_id")
    error = (test_set.predicted_price / test_set.last_asking_price - 1).abs().median()
    baseline = (
        (homes[~is_test].unit_price.median() / test_set.unit_price - 1).abs().median()
    )
    assert error <= 0.4 * baseline
    metrics = json.loads((tmp_path / "test_errors.json").read_text())
    assert (metrics["model_error"], metrics["baseline_error"]) == pytest.approx(
        (error, baseline), rel=0.01
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_quick_sale_probabilities_beat_base_rate(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.01")
    homes = (
        connect_duckdb(data_dir)
        .sql("FROM listings WHERE sell_date NOTNULL AND sell_duration_days >= 0")
        .df()
    )
    is_test = (homes.sell_date.max() - homes.sell_date).dt.days < 365
    predictions = valuation.rate_quick_sales(
        LISTINGS.load(spark, data_dir), str(tmp_path)
    ).toPandas()
    assert sorted(predictions.listing_id) == sorted(homes[is_test].listing_id)

    test_set = homes.merge(predictions, on="listing_id")
    assert (test_set.sold_quickly == (test_set.sell_duration_days <= 30)).all()
    brier_score = ((test_set.probability - test_set.sold_quickly) ** 2).mean()
    baseline = (
        ((homes[~is_test].sell_duration_days <= 30).mean() - test_set.sold_quickly) ** 2
    ).mean()
    assert brier_score <= 0.95 * baseline
    metrics = json.loads((tmp_path / "test_errors.json").read_text())
    assert (metrics["model_error"], metrics["baseline_error"]) == pytest.approx(
        (brier_score, baseline)
    )


@pytest.mark.parametrize(
    "predict, outcome, other_value, prediction",
    [
        (valuation.value_homes, "last_asking_price", 123_456, "predicted_price"),
        (valuation.rate_quick_sales, "sell_duration_days", 500, "probability"),
    ],
)
def test_predictions_are_independent_of_test_labels_and_row_order(
    spark, samples, tmp_path, predict, outcome, other_value, prediction
):
    listings_df = LISTINGS.load(spark, str(samples / "sf0.01"))
    in_last_year = (
        datediff(lit(listings_df.agg(F.max("sell_date")).first()[0]), "sell_date") < 360
    )
    altered_label = when(in_last_year & (col(outcome) > 0), other_value).otherwise(
        col(outcome)
    )
    altered_df = listings_df.withColumn(outcome, altered_label)
    first = predict(listings_df, str(tmp_path / "a"))
    second = predict(altered_df.repartition(5), str(tmp_path / "b"))
    assert_same_rows(
        first.select("listing_id", prediction), second.select("listing_id", prediction)
    )


def test_predictions_stay_in_range(result_of):
    prices = collect_rows(result_of(valuation.predict_asking_price))
    assert all(0 < row["predicted_price"] < math.inf for row in prices)
    assert all(
        0 <= row["probability"] <= 1
        for row in collect_rows(result_of(valuation.predict_quick_sale))
    )
    assert all(
        1 <= row["predicted_rank"] <= 11
        for row in collect_rows(result_of(energy.impute_energy_label))
    )
    forecasts = collect_rows(result_of(forecast.forecast_monthly_sales))
    assert all(0 <= row["forecast_sales"] < math.inf for row in forecasts)


def test_energy_label_imputation_beats_median_baseline(spark, samples):
    data_dir = str(samples / "sf0.01")
    homes = connect_duckdb(data_dir).sql("FROM listings").df()
    ranks = homes.energy_label.str.lower().map(
        {label: rank for rank, label in enumerate(ENERGY_CLASSES, 1)}
    )
    is_test = ranks.notna() & ((homes.sell_date.max() - homes.sell_date).dt.days < 365)
    predictions = energy.impute_energy_label(spark, data_dir).toPandas()
    test_set = predictions[predictions.role == "test"]
    unlabeled = predictions[predictions.role == "unknown"]
    assert sorted(test_set.listing_id) == sorted(homes[is_test].listing_id)
    assert sorted(unlabeled.listing_id) == sorted(homes[ranks.isna()].listing_id)
    baseline = (test_set.known_rank - ranks[~is_test].median()).abs().mean()
    assert (
        test_set.known_rank - test_set.predicted_rank
    ).abs().mean() <= 0.45 * baseline


def test_forecast_beats_monthly_mean_baseline(spark, large_dir):
    counts = (
        connect_duckdb(large_dir).sql(load_sql_statement("monthly_sales_by_city")).df()
    )
    monthly_sales = (
        counts.pivot(index="sell_month", columns="city", values="sales")
        .asfreq("MS")
        .fillna(0)
    )
    forecasts = (
        forecast.forecast_monthly_sales(spark, large_dir)
        .toPandas()
        .pivot(index="sell_month", columns="city")
    )
    assert (forecasts.actual_sales.to_numpy() == monthly_sales[-12:].to_numpy()).all()
    error = (forecasts.forecast_sales - forecasts.actual_sales).abs().to_numpy().sum()
    assert (
        error
        <= 0.55
        * (monthly_sales[-12:] - monthly_sales[:-12].mean()).abs().to_numpy().sum()
    )


@pytest.mark.parametrize("training_months", [13, 18, 23, 24, 40])
@pytest.mark.parametrize("growth, swing", [(12, 0.0), (12, 0.2), (0, 0.2)])
def test_forecast_handles_short_and_long_histories(
    spark, training_months, growth, swing
):
    months = np.arange(training_months + 12)
    counts = np.random.default_rng(1).poisson(
        (800 + growth * months) * (1 + swing * np.sin(months * math.tau / 12))
    )
    rows = [
        ("Den", date(2020 + month // 12, month % 12 + 1, 1), int(count))
        for month, count in enumerate(counts)
    ]
    sales_df = spark.createDataFrame(rows, ["city", "sell_date", "n"]).selectExpr(
        "*", "explode(sequence(1, n))"
    )
    backtest = forecast.backtest_forecast(sales_df).toPandas()
    error = (backtest.forecast_sales - backtest.actual_sales).abs().sum()
    assert (
        len(backtest) == 12
        and error <= 0.7 * np.abs(counts[-12:] - counts[:-12].mean()).sum()
    )


def test_price_outliers_are_counted_and_filtering_can_be_disabled(spark, tmp_path):
    train_rows = [listing(i, sell_date=date(2020, 1, 1)) for i in range(9)]
    listings_df = make_df(
        spark,
        LISTINGS,
        [
            *train_rows,
            train_rows[0] | {"listing_id": "x", "surface_area": 1005},
            listing(10),
        ],
    )
    for factor, outliers in ((4, 1), (math.inf, 0)):
        valuation.value_homes(listings_df, str(tmp_path / str(factor)), factor, factor)
        metrics = json.loads((tmp_path / str(factor) / "test_errors.json").read_text())
        assert (
            metrics["training"],
            metrics["misread_prices"],
            metrics["misread_features"],
        ) == (10, outliers, outliers)


def test_neighborhood_profiles_are_exact_medians(result_of, data_dir):
    expected = run_duckdb_query(data_dir, load_sql_statement("neighborhood_profiles"))
    assert_same_rows(
        result_of(segments.neighborhood_segments).drop_columns("segment"), expected
    )


def test_five_neighborhoods_yield_five_segments_despite_near_duplicates(spark):
    prices = [1000.0, 1000.001, 1000.002, 1001.0, 90_000.0]
    columns = ["city", "neighborhood", "median_per_m2", "median_area", "median_days"]
    profiles_df = spark.createDataFrame(
        [("Den", str(price), price, 0.1, 30.0) for price in prices], columns
    )
    segments_df = segments.segment_neighborhoods(profiles_df).orderBy("median_per_m2")
    assert [row.segment for row in segments_df.collect()] == [1, 2, 3, 4, 5]


def test_segments_are_converged_ordered_and_deterministic(spark, large_dir):
    segments_df = segments.neighborhood_segments(spark, large_dir)
    shuffled_df = LISTINGS.load(spark, large_dir).repartition(3)
    assert_same_rows(
        segments.segment_neighborhoods(segments.profile_neighborhoods(shuffled_df)),
        segments_df,
    )

    neighborhoods = segments_df.toPandas()
    features = neighborhoods[["median_per_m2", "median_area", "median_days"]]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(neighborhoods.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.median_per_m2.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) + 1 == neighborhoods.segment).all()
    assert (distances.min(axis=1) ** 2).sum() <= (z_scores**2).to_numpy().sum() / 2
