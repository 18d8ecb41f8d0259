import math
import random
from datetime import date, timedelta

import pytest

from tests.support import (
    get_data_dir,
    connect_duckdb,
    sort_rows,
    products,
    collect_rows,
    sale,
    table,
    collect_formatted_rows,
)
from tillhouse import Inputs
from tillhouse.jobs.sales import Sales
from tillhouse.models import anomalies, categories, demand
from tillhouse.models.scores import report_scores
from tillhouse.sources.catalog import (
    DIM_PRODUCT,
    MASTER_CODES,
    MODEL_SCORES,
    STG_INVENTORY,
    STG_PRODUCTS,
    STG_SALES,
)

HISTORY_FROM = date(2024, 1, 1)
FIRST_WEEK = date(2025, 5, 26)


def detect_anomalies(stg_sales, stg_inventory):
    return anomalies.unusual_records(
        anomalies.build_observations(
            stg_sales, stg_inventory, HISTORY_FROM, date(2025, 6, 30)
        )
    )


def run_forecast(spark, sales_rows):
    sales = Sales.staged(table(spark, STG_SALES, sales_rows), products(spark, 1, 2, 3))
    return demand.forecast_demand(sales, HISTORY_FROM, FIRST_WEEK)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_both_baselines_on_holdout_weeks(spark, scale):
    inputs = Inputs(spark, get_data_dir(scale))
    forecasts_df = demand.forecast_demand(
        Sales.staged(inputs.stg_sales, inputs.dim_product), HISTORY_FROM, FIRST_WEEK
    )
    errors = demand.compute_forecast_errors(forecasts_df)
    assert errors["model_error"] < 0.75 * min(
        errors["zero_error"], errors["last_week_error"]
    )
    assert all(
        0 <= units < math.inf
        for (units,) in collect_rows(forecasts_df, "forecast_units")
    )
    expected_actuals = connect_duckdb(inputs.folder).sql(
        """SELECT product_id, week, coalesce(sum(quantity) FILTER (date_trunc('week', sale_date) = week), 0)
        FROM (SELECT *, DATE '2025-05-26' + unnest([0, 7, 14, 21]) AS week FROM stg_sales)
        WHERE quantity > 0 AND product_id IN (SELECT product_id FROM dim_product) GROUP BY ALL
        HAVING bool_or(sale_date >= DATE '2024-01-01' AND sale_date < DATE '2025-05-26')"""
    )
    assert collect_rows(
        forecasts_df, "product_id", "week_start", "actual_units"
    ) == sort_rows(expected_actuals.fetchall())


def test_forecast_extrapolates_constant_demand_and_ignores_out_of_window_or_invalid_sales(
    spark,
):
    steady_sales = [
        sale(n, sale_date=str(HISTORY_FROM + timedelta(weeks=n)), quantity=20)
        for n in range(73)
    ]
    ignored_sales = [
        sale(1, sale_date="2025-05-26", quantity=900),
        sale(2, sale_date="2025-05-26", product_id=2),
        sale(3, sale_date="2023-12-31", product_id=3),
        sale(4, sale_date="2025-05-20", quantity=-5),
        sale(5, sale_date=None),
    ]
    result = collect_rows(
        run_forecast(spark, steady_sales + ignored_sales),
        "week_start",
        "product_id",
        "actual_units",
        "forecast_units",
    )
    assert [row[1:] for row in result] == [
        (1, actual, pytest.approx(20)) for actual in (900, 0, 0, 0)
    ]


def test_single_recent_sale_produces_small_forecast(spark):
    result = collect_rows(
        run_forecast(spark, [sale(1, sale_date="2025-05-25 23:59:59")]),
        "forecast_units",
    )
    assert len(result) == 4 and all(0 < units < 1 for (units,) in result)


@pytest.mark.parametrize(("scale", "at_least"), [("sf0.01", 0.7), ("sf0.1", 0.8)])
def test_predicted_categories_agree_with_held_out_staged_labels(spark, scale, at_least):
    inputs = Inputs(spark, get_data_dir(scale))
    scores = categories.agreement(
        categories.propose_categories(
            inputs.dim_product, inputs.stg_products, inputs.master_codes
        )
    )
    assert scores["compared"] > 50 and scores["agreement"] >= at_least


def test_staged_names_are_assigned_categories_seen_in_training(spark):
    dimension_rows = [
        (1, "Red Kite", "TOYS "),
        (2, "Blue Kite", "Toys"),
        (3, "Red Pan", "Kitchen"),
        (4, "Pan", "Misc"),
    ]
    columns = ("product_id", "product_name", "category")
    dimension_df = table(
        spark,
        DIM_PRODUCT,
        [{**dict(zip(columns, row)), "is_current": True} for row in dimension_rows],
    )
    staged_rows = [
        (1, "Pan", None),
        (4, "Big PAN ", "Toys"),
        (4, "Big PAN ", "garden"),
        (5, "", "Misc"),
        (6, "軽量", None),
    ]
    staged_df = table(
        spark,
        STG_PRODUCTS,
        [dict(zip(columns, row)) for row in (*staged_rows, (None, "Pan"), (7, None))],
    )
    codes_df = table(
        spark,
        MASTER_CODES,
        [(code, "category") for code in ("Toys", "toys", "Kitchen", "Garden", None)],
    )
    assert collect_rows(
        categories.propose_categories(dimension_df, staged_df, codes_df)
    ) == [
        (4, "Big PAN ", "garden", "kitchen"),
        (5, "", None, "toys"),
        (6, "軽量", None, "toys"),
    ]
    assert categories.propose_categories(
        dimension_df.where("product_id = 4"), staged_df, codes_df
    ).isEmpty()


def test_flags_only_injected_anomalies(spark):
    rng = random.Random(0)
    baselines = {1: ("2.50", 1), 2: ("900.00", 1), 3: ("0.10", 200)}
    sales = [
        sale(n, product_id=product_id, price=price, quantity=units * rng.randint(1, 3))
        for n in range(300)
        for product_id, (price, units) in baselines.items()
    ]
    inventory = [(n, 1, 1, "2025-06-01", rng.randint(0, 30), None) for n in range(500)]
    # Inject synthetic outliers; the last three sales also violate a static validation rule.
    sales += [
        sale(-1, quantity=200),
        sale(-2, price="250.00"),
        sale(-3, product_id=2, price="9.00"),
    ]
    sales += [
        sale(-4, quantity=-200),
        sale(-5, quantity=200, price=None),
        sale(-6, quantity=200, product_id=None),
    ]
    inventory.append((-7, 1, 1, "2025-06-01", 3000, None))
    flagged_df = detect_anomalies(
        table(spark, STG_SALES, sales), table(spark, STG_INVENTORY, inventory)
    )
    assert collect_rows(flagged_df, "record_id", "measure") == [
        (-7, "stock_counted"),
        (-3, "unit_price"),
        (-2, "unit_price"),
        (-1, "quantity_sold"),
    ]


def test_scores_all_observations_for_sparse_and_unseen_products(spark):
    def make_observations(*sales):
        return anomalies.build_observations(
            table(spark, STG_SALES, sales), table(spark, STG_INVENTORY), day, day
        )

    day = date(2025, 6, 30)
    train_sales = [
        sale(1),
        sale(2),
        sale(3),
        sale(4, price="2500.00"),
        sale(5, product_id=2, price="80.00"),
    ]
    model = anomalies.AnomalyModel.train(
        make_observations(
            *train_sales, *[sale(n, product_id=3) for n in range(10, 300)]
        )
    )
    scored_df = model.score(
        make_observations(*train_sales, sale(6, product_id=4))
    ).where("anomaly_score IS NOT NULL")
    assert scored_df.count() == 12
    assert collect_rows(
        scored_df.where("anomaly_score >= 1.5"), "record_id", "measure"
    ) == [(4, "unit_price")]
    assert collect_rows(
        anomalies.unusual_records(make_observations(*train_sales[:4])), "record_id"
    ) == [(4,)]


def test_flags_all_extreme_inventory_counts_with_low_overall_flag_rate(spark):
    inputs = Inputs(spark, get_data_dir("sf0.01"))
    flagged = collect_rows(
        detect_anomalies(inputs.stg_sales, inputs.stg_inventory),
        "table_name",
        "record_id",
    )
    outliers = collect_rows(
        inputs.stg_inventory.where("quantity >= 1000").selectExpr(
            "'stg_inventory'", "inventory_id"
        )
    )
    assert outliers and set(outliers) <= set(flagged)
    assert len(flagged) < 0.01 * (
        inputs.stg_sales.count() + inputs.stg_inventory.count()
    )


def test_scores_are_logged_and_stored(warehouse, caplog):
    with caplog.at_level("INFO", logger="tillhouse"):
        report_scores(warehouse, "guess", {"error": 0.5, "unknown": None})
    assert "guess: error = 0.5" in caplog.text
    assert collect_formatted_rows(warehouse.read(MODEL_SCORES), "measure", "value") == [
        ("error", 0.5),
        ("unknown", None),
    ]
