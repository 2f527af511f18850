"""Tests for the models against dense reference solutions, invariants and holdout data."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockloom import tables
from stockloom.models.demand import predict_demand
from stockloom.models.effects import store_product_effects
from stockloom.models.price_response import promo_price_response
from stockloom.models.segments import store_segments
from stockloom.models.stockout_risk import predict_stockouts
from stockloom.operators.shapes import cast_decimals_to_double
from stockloom.operators.silver import filter_complete_keys, to_silver
from stockloom.plans import analytics
from stockloom.queries import common, estimates
from stockloom.sources.dataset import read_bronze
from tests.helpers import (
    assert_same_rows,
    make_observation,
    count_shuffled_rows,
    make_silver_df,
    values,
    week_start,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_max_sale_date(silver_df):
    return silver_df.agg(F.max("sale_date")).first()[0]


class TestEffects:
    def assert_equals_dense_solution(self, silver_df):
        rates_by_pair = defaultdict(list)
        for row in (
            filter_complete_keys(silver_df)
            .filter("sell_through_rate IS NOT NULL")
            .collect()
        ):
            pair = ("store", row.store_id), ("product", row.product_id)
            rates_by_pair[pair].append(float(row.sell_through_rate))
        entities = sorted({entity for pair in rates_by_pair for entity in pair})
        design = np.array(
            [[entity in pair for entity in entities] for pair in rates_by_pair],
            dtype=float,
        )
        y = np.array([np.mean(rates) for rates in rates_by_pair.values()])
        normal_matrix = design.T @ design + 5 * np.eye(len(entities))
        adjusted_rates = y.mean() + np.linalg.solve(
            normal_matrix, design.T @ (y - y.mean())
        )
        counts = design.sum(axis=0)
        expected = zip(entities, zip(counts, design.T @ y / counts, adjusted_rates))
        result = {row[:2]: row[2:] for row in values(store_product_effects(silver_df))}
        assert result == {
            key: pytest.approx(row, rel=1e-10, abs=1e-4) for key, row in expected
        }

    def test_matches_dense_solution(self, spark, data_dir):
        self.assert_equals_dense_solution(common.silver_of(spark, data_dir))

    def test_converges_when_chains_share_no_products(self, spark):
        rows = [
            make_observation(
                store_id=f"S{size}-{store}",
                product_id=f"P{size}-{product}",
                inventory_level=size * 3 + store * product % 17,
            )
            for size in (3, 20, 60)
            for store in range(size)
            for product in range(size)
        ]
        self.assert_equals_dense_solution(make_silver_df(spark, rows))


class TestPriceResponse:
    def test_matches_least_squares_with_store_product_fixed_effects(
        self, spark, data_dir
    ):
        silver_df = cast_decimals_to_double(common.silver_of(spark, data_dir))
        rows_by_category = defaultdict(list)
        for row in (
            filter_complete_keys(silver_df)
            .dropna(subset=["discount", "competitor_price"])
            .collect()
        ):
            all_positive = (
                min(row.units_sold, row.inventory_level, row.competitor_price) > 0
            )
            if all_positive and row.is_promotion in (0, 1):
                rows_by_category[row.category].append(row)
        expected = {}
        for category, rows in rows_by_category.items():
            pair_keys = [f"{r.store_id}|{r.product_id}|" for r in rows]
            _, pair_ids = np.unique(pair_keys, return_inverse=True)
            features = [
                (r.is_promotion, r.discount / 100, np.log(r.price / r.competitor_price))
                for r in rows
            ]
            design = np.hstack([features, np.eye(pair_ids.max() + 1)[pair_ids]])
            solution, _, rank, _ = np.linalg.lstsq(
                design, np.log([r.units_sold for r in rows])
            )
            is_solvable = (
                len(rows) - pair_ids.max() - 1 >= 30 and rank == design.shape[1]
            )
            coefficients = [
                pytest.approx(c, rel=1e-6) if is_solvable else None
                for c in solution[:3]
            ]
            expected[category] = (len(rows), pair_ids.max() + 1, *coefficients)
        result = values(estimates.promo_price_response(spark, data_dir))
        assert {row[0]: row[1:] for row in result} == expected

    def test_no_estimate_for_small_or_rank_deficient_categories(self, spark):
        def make_rows(category, count, discount_fn, competitor_price_fn):
            return [
                make_observation(
                    category=category,
                    units_sold=10 + n % 7,
                    holiday_promotion=n % 2,
                    discount=discount_fn(n),
                    competitor_pricing=competitor_price_fn(n),
                )
                for n in range(count)
            ]

        silver_df = make_silver_df(
            spark,
            make_rows("Enough", 31, lambda n: n % 3, lambda n: 1.0 + n % 5)
            + make_rows("Thin", 30, lambda n: n % 3, lambda n: 1.0 + n % 5)
            + make_rows("Constant", 99, lambda n: n % 3, lambda n: 3.3)
            + make_rows(
                "Collinear", 99, lambda n: 3 + n % 2 * 10, lambda n: 1.0 + n % 5
            ),
        )
        fitted_df = promo_price_response(silver_df.repartition(7)).filter(
            "promo_effect IS NOT NULL"
        )
        assert values(fitted_df, "category") == [("Enough",)]


class TestSegments:
    def assert_sound(self, segments):
        rows = sorted(segments, key=lambda row: (row.avg_sell_through, row.store_id))
        features = np.array(
            [(r.total_revenue, r.avg_inventory, r.avg_sell_through) for r in rows]
        )
        features[:, :2] = np.arcsinh(features[:, :2])
        points = (features - features.mean(axis=0)) / np.where(
            np.ptp(features, axis=0), features.std(axis=0), np.inf
        )
        labels = np.array([row.segment - 1 for row in rows])
        distinct_points = set(map(tuple, points))
        assert set(labels) == set(range(min(4, len(distinct_points))))
        assert len(set(zip(map(tuple, points), labels))) == len(distinct_points)

        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
        )
        assert all(np.diff(centroids[:, 2]) <= 1e-9)
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
        assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.95
        quartiles = [q for q in np.array_split(points, 4) if len(q)]
        assert (
            assigned_sq_distances.sum()
            <= sum(((q - q.mean(axis=0)) ** 2).sum() for q in quartiles) + 1e-9
        )

    def test_segments_are_valid_and_deterministic(self, spark, data_dir):
        segments = estimates.store_segments(spark, data_dir).collect()
        self.assert_sound(segments)
        assert_same_rows(estimates.store_segments(spark, data_dir), segments)

    @pytest.mark.parametrize(
        "revenues",
        [
            [7.0],
            [0.1] * 9,
            [1.0, 9.0] * 6,
            [1.0, 2.0, 3.0],
            [5.0] * 40 + [6.0, 80.0, 9000.0],
        ],
        ids=["one", "equal", "two_kinds", "three", "crowd_and_outliers"],
    )
    def test_handles_few_distinct_stores(self, spark, revenues):
        store_metrics_df = spark.createDataFrame(
            [
                (f"S{n:02d}", revenue, 33.3, 10.0)
                for n, revenue in enumerate([*revenues, None])
            ],
            "store_id string, total_revenue double, avg_sell_through double, avg_inventory double",
        )
        segments = store_segments(store_metrics_df).collect()
        assert len(segments) == len(revenues)
        self.assert_sound(segments)


class TestDemand:
    def test_outperforms_planner_forecast_and_reports_both_rmsle_scores(
        self, spark, warehouse, sample_dir
    ):
        silver_df = common.silver_of(spark, sample_dir)
        predictions_df = cast_decimals_to_double(
            analytics.refresh_demand_forecast(warehouse, silver_df)
        )
        eval_df = predictions_df.filter("units_sold >= 0 AND demand_forecast >= 0")
        log_actuals, *log_predictions = np.log1p(
            values(eval_df, "units_sold", "predicted_units", "demand_forecast")
        ).T
        model_rmsle, planner_rmsle = (
            np.sqrt(np.mean((pred - log_actuals) ** 2)) for pred in log_predictions
        )
        assert len(log_actuals) > 2000 and model_rmsle < 0.9 * planner_rmsle
        reported_scores = values(warehouse.read(tables.DEMAND_SCORES))
        assert reported_scores == [
            pytest.approx((len(log_actuals), model_rmsle, planner_rmsle))
        ]

    def test_predicts_every_holdout_row_without_target_leakage(self, spark, odd_dir):
        bronze_df = read_bronze(spark, odd_dir)
        silver_df = to_silver(bronze_df)
        holdout_start = get_max_sale_date(silver_df) - timedelta(days=55)
        predictions_df = predict_demand(silver_df)
        passthrough_df = predictions_df.drop("predicted_units")
        expected_df = silver_df.filter(F.col("sale_date") >= holdout_start)
        assert_same_rows(passthrough_df, expected_df.select(*passthrough_df.columns))
        assert all(
            0 <= units < np.inf
            for (units,) in values(predictions_df, "predicted_units")
        )

        outcome_cols = ("units_sold", "inventory_level", "units_ordered")
        is_holdout = F.col("obs_date") >= holdout_start
        perturbed_df = bronze_df.withColumns(
            {
                c: F.when(is_holdout, F.col(c) % 5 - 1).otherwise(F.col(c))
                for c in outcome_cols
            }
        )
        rerun_df = predict_demand(to_silver(perturbed_df))
        assert_same_rows(rerun_df.drop("units_sold"), predictions_df.drop("units_sold"))

    def test_shuffles_each_training_row_once(self, spark, as_if_large):
        rows = [
            make_observation(obs_date=week_start(n % 100), units_sold=n % 7)
            for n in range(5000)
        ]
        silver_df = make_silver_df(spark, rows)
        assert (
            sum(count_shuffled_rows(spark, lambda: predict_demand(silver_df).collect()))
            < 5500
        )

    def test_falls_back_to_planner_forecast_without_history(self, spark):
        rows = [
            make_observation(demand_forecast=forecast)
            for forecast in (12.5, -3.0, None)
        ]
        predictions_df = predict_demand(make_silver_df(spark, rows)).select(
            "predicted_units"
        )
        assert_same_rows(predictions_df, [(12.5,), (0.0,), (0.0,)])

    @pytest.mark.parametrize("units", [0, 9])
    def test_fits_constant_sales_history(self, spark, units):
        rows = [make_observation(units_sold=units)] * 3 + [
            make_observation(obs_date=week_start(20))
        ]
        assert values(
            predict_demand(make_silver_df(spark, rows)), "predicted_units"
        ) == [(units,)]


class TestStockoutRisk:
    def test_outperforms_baseline_and_reports_both_auc_scores(
        self, spark, warehouse, sample_dir
    ):
        risk_df = analytics.refresh_stockout_risk(
            warehouse, common.silver_of(spark, sample_dir)
        )
        labeled_df = risk_df.filter("out_next_week IS NOT NULL")
        labels, *scores = np.array(
            values(labeled_df, "out_next_week", "risk", "out_now")
        ).T
        model_auc, baseline_auc = (
            np.mean(np.sign(score[labels == 1, None] - score[labels == 0]) + 1) / 2
            for score in scores
        )
        assert len(labels) > 2000 and model_auc > baseline_auc + 0.05
        reported_scores = values(warehouse.read(tables.STOCKOUT_RISK_SCORES))
        assert reported_scores == [
            pytest.approx((len(labels), model_auc, baseline_auc))
        ]

    def test_scores_every_store_product_week_in_last_nine_weeks(self, spark, odd_dir):
        silver_df = common.silver_of(spark, odd_dir)
        had_stockout = defaultdict(bool)
        for row in filter_complete_keys(silver_df).collect():
            week = row.sale_date - timedelta(days=row.sale_date.weekday())
            had_stockout[row.store_id, row.product_id, week] |= (
                row.inventory_status == "Stockout"
            )
        cutoff_date = get_max_sale_date(silver_df) - timedelta(weeks=9)
        expected = [
            (
                store,
                product,
                week,
                out_now,
                had_stockout.get((store, product, week + timedelta(weeks=1))),
            )
            for (store, product, week), out_now in had_stockout.items()
            if week > cutoff_date
        ]
        risk_df = predict_stockouts(silver_df)
        assert_same_rows(risk_df.drop("risk"), expected)
        assert all(0 <= risk <= 1 for (risk,) in values(risk_df, "risk"))

    def test_risk_is_unaffected_by_future_data_or_duplicates(self, spark, odd_dir):
        bronze_df = read_bronze(spark, odd_dir)
        risk_df = predict_stockouts(to_silver(bronze_df))
        first_week = risk_df.agg(F.min("sales_week")).first()[0]
        stock = F.col("inventory_level")
        is_future = F.col("obs_date") >= first_week + timedelta(weeks=1)
        perturbed_df = bronze_df.withColumn(
            "inventory_level", F.when(is_future, stock % 2).otherwise(stock)
        )
        rerun_df = predict_stockouts(
            to_silver(perturbed_df.unionAll(perturbed_df.filter("units_sold > 5")))
        )
        is_first_week = F.col("sales_week") == first_week
        assert_same_rows(
            *(
                df.filter(is_first_week).drop("out_next_week")
                for df in (rerun_df, risk_df)
            )
        )

    def test_raises_when_fit_does_not_converge(self, spark, odd_dir):
        with pytest.raises(RuntimeError, match="did not converge"):
            predict_stockouts(common.silver_of(spark, odd_dir), max_iterations=3)

    def test_higher_max_iterations_does_not_change_risk(self, spark, sample_dir):
        silver_df = common.silver_of(spark, sample_dir)
        assert_same_rows(
            predict_stockouts(silver_df),
            predict_stockouts(silver_df, max_iterations=5000),
        )

    def test_predicts_low_risk_without_historical_stockouts(self, spark):
        rows = [make_observation(obs_date=week_start(week)) for week in range(28)]
        assert (
            values(predict_stockouts(make_silver_df(spark, rows)), "risk")
            == [(0.05,)] * 9
        )
