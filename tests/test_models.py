"""Validate models against brute-force results and holdout periods."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.support import create_input_df, millis_at, run_duckdb_sql, collect_tuples
from tillflow.models import (
    clicks,
    forecast,
    page_flow,
    recommendations,
    returns,
    segments,
)
from tillflow.models.classifier import with_probability
from tillflow.operators.logs import label_impression_clicks
from tillflow.plans import shared_sql
from tillflow.plans.derived import read_orders
from tillflow.sources.inputs import read_input

CUTOFF = date(2025, 3, 1)
SESSION_PATHS_SQL = f"""
WITH {shared_sql.SESSIONS_CTE}
SELECT first(channel ORDER BY step) AS channel, list(page_id ORDER BY step) AS pages
FROM steps GROUP BY mid, session_no
"""
PURCHASES_SQL = f"""
WITH {shared_sql.ORDERS_CTE}, {shared_sql.LINES_CTE}
SELECT user_id, sku_id, o.dt FROM placed o JOIN lines ON order_id = o.id
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL
"""


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.1")


def area_under_roc(scores_pdf, label_col):
    num_positives = scores_pdf[label_col].sum()
    rank_sum = scores_pdf["probability"].rank()[scores_pdf[label_col]].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(scores_pdf) - num_positives)
    )


def test_payment_probabilities_match_iterative_markov_chain_solution(
    spark, messy_dir, as_if_huge
):
    transitions = defaultdict(list)
    for session in run_duckdb_sql(SESSION_PATHS_SQL, messy_dir).to_pylist():
        pages = [page for page in session["pages"] if page is not None]
        pages = pages[: pages.index("payment") + 1] if "payment" in pages else pages
        states = [(session["channel"], page) for page in pages]
        for state, successors in zip(states, [*states[1:], "left"]):
            transitions[state].append(successors)
    expected_probabilities = Counter()
    for _ in range(500):
        for state, successors in transitions.items():
            mean = sum(
                expected_probabilities[next_state] for next_state in successors
            ) / len(successors)
            expected_probabilities[state] = 1 if state[1] == "payment" else mean

    actual = page_flow.compute_payment_probabilities(
        read_input(spark, messy_dir, "page_log")
    ).collect()
    assert len(actual) == len(transitions)
    for channel, page, view_count, probability in actual:
        assert view_count == len(transitions[channel, page])
        assert probability == pytest.approx(
            expected_probabilities[channel, page], rel=1e-9, abs=0
        )


@pytest.mark.parametrize("block_pages", [100, 2, 1])
def test_payment_probabilities_are_independent_of_block_size(spark, block_pages):
    session_paths = [
        ["home", "cart", "payment", "home"],
        ["home", "help", "help"],
        ["cart", None],
        ["home"],
    ]
    views = [
        {"mid": str(device_id), "ts": 1, "last_page_id": "", "page_id": page}
        for device_id, path in enumerate(session_paths)
        for page in path
    ]
    result_df = page_flow.compute_payment_probabilities(
        create_input_df(spark, "page_log", views), block_pages
    )
    assert collect_tuples(result_df, "page_id", "views", "chance") == [
        ("cart", 2, 0.5),
        ("help", 2, 0.0),
        ("home", 3, pytest.approx(1 / 6)),
        ("payment", 1, 1.0),
    ]


def check_recommendations(spark, data_dir, output_dir):
    """Validate recommendations against purchase history, then verify and return the hit metrics."""
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    for row in run_duckdb_sql(PURCHASES_SQL, data_dir).to_pylist():
        (train_skus if row["dt"] < CUTOFF else holdout_skus)[row["user_id"]].add(
            row["sku_id"]
        )
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    tables = (
        read_input(spark, data_dir, name) for name in ("order_info", "order_detail")
    )
    recommendations_by_user = defaultdict(list)
    for row in (
        recommendations.recommend_items(*tables, CUTOFF, output_dir)
        .orderBy("rank")
        .collect()
    ):
        recommendations_by_user[row.user_id].append(row)
    assert recommendations_by_user.keys() == train_skus.keys()

    expected_metrics = Counter(test_users=0, hits=0, best_seller_hits=0)
    for user_id, rows in recommendations_by_user.items():
        candidate_skus = [sku for sku in best_sellers if sku not in train_skus[user_id]]
        recommended = {row.sku_id for row in rows}
        assert len(recommended) == len(rows) == min(
            10, len(candidate_skus)
        ) and recommended <= set(candidate_skus)
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        expected_metrics["test_users"] += bool(
            holdout_skus[user_id] - train_skus[user_id]
        )
        expected_metrics["hits"] += bool(holdout_skus[user_id] & recommended)
        expected_metrics["best_seller_hits"] += bool(
            holdout_skus[user_id] & set(candidate_skus[:10])
        )
    assert (
        spark.read.parquet(f"{output_dir}/quality").first().asDict() == expected_metrics
    )
    return expected_metrics


def test_recommendations_outperform_best_seller_baseline(spark, sample, tmp_path):
    metrics = check_recommendations(spark, sample, str(tmp_path))
    assert (
        metrics["test_users"] >= 500
        and metrics["hits"] >= 1.5 * metrics["best_seller_hits"]
    )


def test_recommendations_are_complete_on_dirty_data(
    spark, messy_dir, tmp_path, as_if_huge
):
    check_recommendations(spark, messy_dir, str(tmp_path))


def test_return_model_meets_quality_thresholds_on_holdout_week(spark, sample, tmp_path):
    views_df = read_input(spark, sample, "page_log")
    scores_pdf = returns.predict_returns(views_df, CUTOFF, str(tmp_path)).toPandas()
    labels_sql = f"""
        SELECT mid, bool_or(ts >= {millis_at()} AND ts < {millis_at(days=7)}) AS returned FROM page_log
        WHERE mid IS NOT NULL GROUP BY mid HAVING min(ts) < {millis_at()}"""
    expected = run_duckdb_sql(labels_sql, sample).to_pydict()
    assert dict(zip(scores_pdf.mid, scores_pdf.returned)) == dict(
        zip(*expected.values())
    )
    auc = area_under_roc(scores_pdf, "returned")
    assert (
        auc >= 0.72
        and abs(scores_pdf.probability.mean() - scores_pdf.returned.mean()) <= 0.1
    )
    reported_metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert reported_metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_return_model_does_not_leak_holdout_data(spark, messy_dir, tmp_path):
    views_df = read_input(spark, messy_dir, "page_log")
    full_df = returns.predict_returns(views_df, CUTOFF, f"{tmp_path}/whole")
    pre_cutoff_df = returns.predict_returns(
        views_df.where(col("ts") < millis_at()), CUTOFF, f"{tmp_path}/past"
    )
    expected = pytest.approx(
        dict(collect_tuples(pre_cutoff_df, "mid", "probability")), abs=1e-6
    )
    assert dict(collect_tuples(full_df, "mid", "probability")) == expected


def test_click_model_meets_holdout_thresholds_and_can_be_reloaded(
    spark, sample, tmp_path
):
    impressions_df = label_impression_clicks(read_input(spark, sample, "app_log"))
    scores_pdf = clicks.predict_clicks(
        impressions_df, date(2025, 3, 13), str(tmp_path)
    ).toPandas()
    holdout_sql = f"WITH {shared_sql.LOGS_CTE} SELECT seq FROM display_logs WHERE ts >= {millis_at(days=12)}"
    assert sorted(scores_pdf.seq) == sorted(
        run_duckdb_sql(holdout_sql, sample)["seq"].to_pylist()
    )
    assert area_under_roc(scores_pdf, "clicked") >= 0.65
    assert abs(scores_pdf.probability.mean() - scores_pdf.clicked.mean()) <= 0.02

    unseen_features = [("new page", None, None, 10**12, None)]
    unseen_features = spark.createDataFrame(
        unseen_features, impressions_df.select(clicks.FEATURE_COLUMNS).schema
    )
    model = PipelineModel.load(f"{tmp_path}/model")
    assert 0 < with_probability(unseen_features, model).first().probability < 1


def test_segments_are_compact_and_assign_buyers_to_nearest_centroid(
    spark, sample, tmp_path
):
    buyers = segments.segment_buyers(
        read_orders(spark, sample), date(2025, 3, 8), str(tmp_path)
    )
    rfm_sql = f"""
        WITH {shared_sql.ORDERS_CTE}
        SELECT user_id, DATE '2025-03-08' - max(dt), count(*), {shared_sql.total("total_amount")}
        FROM placed WHERE user_id IS NOT NULL AND dt < DATE '2025-03-08' GROUP BY 1 ORDER BY 1"""
    expected = list(zip(*run_duckdb_sql(rfm_sql, sample).to_pydict().values()))
    assert collect_tuples(buyers, "user_id", *segments.RFM_COLUMNS) == expected

    buyers = buyers.toPandas()
    features = np.log1p(buyers[list(segments.RFM_COLUMNS)].clip(lower=0).to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(buyers.segment) == set(range(5))
    centroids = np.array(
        [features[buyers.segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert ((features - centroids[buyers.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_identical_buyers_share_one_segment(spark, tmp_path):
    orders_df = spark.range(3).selectExpr(
        "id AS user_id", "DATE '2025-02-01' AS create_date", "-5D AS total_amount"
    )
    assert (
        collect_tuples(
            segments.segment_buyers(orders_df, CUTOFF, str(tmp_path)), "segment"
        )
        == [(0,)] * 3
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample, tmp_path):
    views_df = read_input(spark, sample, "page_log")
    forecast_pdf = forecast.forecast_traffic(views_df, CUTOFF, str(tmp_path)).toPandas()
    view_hours_sql = (
        f"SELECT channel, floor((ts - {millis_at()}) / 3600000) AS hour FROM page_log"
    )
    hourly_counts = Counter(
        zip(*run_duckdb_sql(view_hours_sql, sample).to_pydict().values())
    )
    channel_hours = [
        (row.channel, (row.dt - CUTOFF).days * 24 + int(row.hr))
        for row in forecast_pdf.itertuples()
    ]
    assert (
        len(set(channel_hours))
        == len(forecast_pdf)
        == 168 * forecast_pdf.channel.nunique()
    )
    assert list(forecast_pdf.actual) == [hourly_counts[key] for key in channel_hours]

    baseline = [hourly_counts[channel, hour - 168] for channel, hour in channel_hours]
    rmses = [
        np.sqrt(((forecast_pdf.actual - y_pred) ** 2).mean())
        for y_pred in (forecast_pdf.forecast, baseline)
    ]
    assert rmses[0] <= 0.95 * rmses[1]
    assert list(spark.read.parquet(f"{tmp_path}/quality").first()[:2]) == pytest.approx(
        rmses
    )


def test_forecast_does_not_leak_holdout_data(spark, messy_dir, tmp_path):
    views_df = read_input(spark, messy_dir, "page_log")
    full_df = forecast.forecast_traffic(views_df, CUTOFF, f"{tmp_path}/whole")
    pre_cutoff_df = forecast.forecast_traffic(
        views_df.where(f"ts < {millis_at()}"), CUTOFF, f"{tmp_path}/past"
    )
    assert collect_tuples(full_df.drop("actual")) == collect_tuples(
        pre_cutoff_df.drop("actual")
    )
