"""Model tests: label correctness, holdout accuracy, data leakage, and edge-case inputs."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_event, make_events_df
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb, collect_rows
from tillstream.functions.time import day_start_epoch, parse_event_time
from tillstream.jobs.live_recommendations import refresh_recommendations
from tillstream.models.anomalies import score_sessions
from tillstream.models.cart_conversion import predict_cart_conversion
from tillstream.models.categories import assign_categories
from tillstream.models.clusters import cluster_users
from tillstream.models.customers import predict_churn, predict_spend
from tillstream.models.demand import forecast_demand
from tillstream.models.pricing import propose_prices
from tillstream.models.recommendations import (
    fit_popularity_rankings,
    filter_interactions,
    recommend,
    recommend_as_of,
    get_user_products,
)
from tillstream.queries import predictions
from tillstream.queries.predictions import CUTOFF, FORECAST_TRAINING_DAYS
from tillstream.sources.messages import encode_events
from tillstream.sources.tables import shop_events
from tillstream.sources.topics import FolderTopic


@pytest.fixture(params=["large_data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_realistic(folder, awkward_dir):
    """Return False for the edge-case dataset, whose random rows have no signal to learn."""
    return folder != awkward_dir


def table(df):
    return df.toArrow().to_pandas()


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def before(events, cutoff_date):
    return events.where(
        F.unix_seconds(parse_event_time()) < day_start_epoch(cutoff_date)
    )


def test_churn_prediction(spark, folder, is_realistic):
    result = predictions.churn_prediction(spark, folder)
    expected_sql = """
        SELECT user_id, count(*) FILTER (ts < '2024-03-04') AS recent_events,
               max(ts) FILTER (ts < '2024-03-04') AS last_seen_at, max(ts) < '2024-03-04' AS churned
        FROM history WHERE user_id <> '' AND ts >= '2024-02-05' AND ts < '2024-04-01'
        GROUP BY user_id HAVING recent_events > 0
    """
    assert_matches_sql(result.drop("churn_probability"), expected_sql, folder)
    users = table(result)
    assert users.churn_probability.between(0, 1).all()
    if is_realistic:
        assert roc_auc(users.churned, users.churn_probability) >= 0.68
        assert abs(users.churn_probability.mean() - users.churned.mean()) <= 0.1


def test_spend_prediction(spark, folder, is_realistic):
    result = predictions.lifetime_value_prediction(spark, folder)
    expected_sql = """
        SELECT user_id, coalesce(sum(paid) FILTER (ts < '2024-03-04'), 0) AS past_spend,
               coalesce(sum(paid) FILTER (ts >= '2024-03-04'), 0) AS actual_spend
        FROM (SELECT *, if(event_type = 'purchase' AND amount > 0, amount, 0) AS paid FROM history)
        WHERE user_id <> '' AND ts < '2024-04-01' GROUP BY user_id HAVING min(ts) < '2024-03-04'
    """
    assert_matches_sql(result.drop("predicted_spend"), expected_sql, folder)
    users = table(result).sort_values("predicted_spend", ascending=False)
    assert users.predicted_spend.between(0, np.inf, inclusive="left").all()
    if is_realistic:
        total_spend = users.actual_spend.sum()
        assert (
            users.actual_spend.head(math.ceil(len(users) / 5)).sum()
            >= 0.5 * total_spend
        )
        assert 0.5 * total_spend <= users.predicted_spend.sum() <= 2 * total_spend


def test_spend_prediction_is_independent_of_price_unit(spark, data_dir, output):
    def predict_with_price_scale(scale):
        events = shop_events(spark, data_dir).withColumn(
            "price", F.col("price") * scale
        )
        predicted = predict_spend(events, CUTOFF, output)
        return predicted.select("user_id", F.col("predicted_spend") / scale)

    expected = collect_rows(predict_with_price_scale(1))
    for scale in (100, 0.01):
        assert_rows(predict_with_price_scale(scale), expected, tolerance=1e-6)


def test_cart_conversion(spark, folder, is_realistic):
    result = predictions.cart_conversion_model(spark, folder)
    expected_sql = """
        SELECT user_session, min(ts) FILTER (event_type = 'cart') AS carted_at,
               coalesce(max(ts) FILTER (event_type = 'purchase') >= carted_at, false) AS purchased
        FROM history WHERE user_session <> '' GROUP BY user_session HAVING carted_at >= '2024-03-04'
    """
    assert_matches_sql(result.drop("probability"), expected_sql, folder)
    sessions = table(result)
    assert sessions.probability.between(0, 1).all()
    if is_realistic:
        assert roc_auc(sessions.purchased, sessions.probability) >= 0.6
        assert abs(sessions.probability.mean() - sessions.purchased.mean()) <= 0.05


def test_cart_conversion_ignores_events_after_first_cart(spark, data_dir, output):
    cart_second = 10 * 86400
    ids = {"user_session": "probe", "user_id": "probe"}
    past_events = [
        make_event("view", cart_second - 5, **ids),
        make_event("cart", cart_second, **ids),
    ]
    future_events = [
        make_event("view", cart_second, **ids),
        make_event("purchase", cart_second, **ids),
    ]
    future_events += [make_event("cart", cart_second + 1, price=900.0, **ids)]

    def score_session(rows):
        events = shop_events(spark, data_dir).union(make_events_df(spark, rows))
        scored = predict_cart_conversion(events, CUTOFF, output)
        return scored.where("user_session = 'probe'").first()

    past_only = score_session(past_events)
    with_future = score_session(past_events + future_events)
    assert (past_only.purchased, with_future.purchased) == (False, True)
    assert with_future.probability == pytest.approx(past_only.probability, rel=1e-6)


@pytest.mark.parametrize(
    ("model", "hindsight"),
    [
        (predict_churn, "churned"),
        (predict_spend, "actual_spend"),
        (recommend_as_of, "is_hit"),
    ],
)
def test_predictions_ignore_events_on_or_after_cutoff(
    spark, data_dir, output, model, hindsight
):
    events = shop_events(spark, data_dir)
    expected = collect_rows(
        model(before(events, CUTOFF), CUTOFF, output).drop(hindsight)
    )
    assert_rows(model(events, CUTOFF, output).drop(hindsight), expected, tolerance=1e-6)


def test_recommendations(spark, folder, is_realistic):
    seen = defaultdict(set)
    holdout = defaultdict(set)
    user_counts = defaultdict(int)
    with connect_duckdb(folder) as connection:
        interactions = connection.sql(
            "SELECT DISTINCT user_id, product_id, ts < '2024-03-04' FROM history "
            "WHERE user_id <> '' AND product_id <> '' AND ts NOT NULL "
            "AND event_type IN ('view', 'cart', 'purchase')"
        ).fetchall()
    for user, product, is_before_cutoff in interactions:
        (seen if is_before_cutoff else holdout)[user].add(product)
        user_counts[product] += is_before_cutoff
    popular = sorted(
        (p for p in user_counts if user_counts[p]), key=lambda p: (-user_counts[p], p)
    )

    recommendations = defaultdict(list)
    for user, *entry in sorted(
        collect_rows(predictions.product_recommendations(spark, folder))
    ):
        recommendations[user].append(entry)
    assert set(recommendations) == {
        user for user in seen if len(seen[user]) < len(popular)
    }

    hits = baseline_hits = 0
    for user, entries in recommendations.items():
        ranks, products, scores, is_hit = zip(*entries)
        assert ranks == tuple(range(1, min(10, len(popular) - len(seen[user])) + 1))
        assert len(set(products) - seen[user]) == len(ranks)
        assert all(user_counts[product] for product in products)
        assert list(scores) == sorted(scores, reverse=True) and math.isfinite(scores[0])
        assert is_hit == tuple(product in holdout[user] for product in products)
        unseen = [p for p in popular[: len(seen[user]) + 10] if p not in seen[user]]
        hits += sum(is_hit)
        baseline_hits += len(holdout[user].intersection(unseen[:10]))
    if is_realistic:
        assert hits >= 1.5 * baseline_hits


def test_recommendations_match_brute_force_top_k(spark, data_dir):
    user_products = get_user_products(filter_interactions(shop_events(spark, data_dir)))
    rankings = fit_popularity_rankings(user_products)
    model = (
        table(rankings).sort_values("shelf").drop_duplicates("product_id", keep="last")
    )
    interactions = table(user_products)
    seen = pd.crosstab(interactions.user_id, interactions.product_id)[model.product_id]
    affinity = seen.values @ (model.shelf.values[:, None] == model.shelf.values).astype(
        float
    )
    scores = affinity * model.category_share.values + 10 * model.shop_share.values
    top_scores = -np.sort(-np.where(seen, -1, scores), axis=1)[:, :10]

    actual = table(recommend(rankings, user_products)).pivot(
        index="user_id", columns="place"
    )
    assert np.allclose(actual.score.loc[seen.index], top_scores)


def test_user_clustering(spark, folder, is_realistic, output):
    result = cluster_users(shop_events(spark, folder), output)
    expected_sql = """
        SELECT user_id, count(*) FILTER (event_type = 'view') AS views,
               count(*) FILTER (event_type = 'cart') AS carts,
               count(*) FILTER (event_type = 'purchase') AS purchases,
               count(DISTINCT nullif(user_session, '')) AS sessions
        FROM history WHERE user_id <> '' GROUP BY user_id
    """
    assert_matches_sql(result.drop("cluster_id"), expected_sql, folder)
    users = table(result)
    feature_cols = ["views", "carts", "purchases", "sessions"]
    assert (users.groupby(feature_cols).cluster_id.nunique() == 1).all()
    features = np.log1p(users[feature_cols])
    centroids = features.groupby(users.cluster_id).mean()
    saved_df = spark.read.parquet(f"{output}/user_clusters")
    saved_clusters = table(saved_df).set_index("cluster_id").sort_index()
    assert saved_clusters.users.to_dict() == users.cluster_id.value_counts().to_dict()
    assert np.allclose(saved_clusters.drop(columns="users"), centroids)
    if is_realistic:
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(users)), users.cluster_id]
        assert (
            assigned_sq_distances.sum()
            <= 0.3 * ((features - features.mean()) ** 2).values.sum()
        )
        assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


def test_identical_users_share_one_cluster(spark, output):
    events = make_events_df(spark, [make_event(user_id="a"), make_event(user_id="b")])
    assert_rows(
        cluster_users(events, output), [("a", 1, 0, 0, 1, 0), ("b", 1, 0, 0, 1, 0)]
    )


def test_demand_forecast(spark, folder, is_realistic):
    result = predictions.demand_forecast(spark, folder)
    expected_sql = """
        WITH units AS (
            SELECT top_category, ts::DATE AS day FROM history
            WHERE event_type = 'purchase' AND top_category NOT NULL
        )
        SELECT top_category, DATE '2024-03-18' + n::INT AS forecast_date,
               count(*) FILTER (day = DATE '2024-03-18' + n::INT) AS actual_units,
               count(*) FILTER (day = DATE '2024-03-11' + n::INT % 7) AS baseline_units
        FROM (SELECT *, unnest(range(14)) AS n FROM units) GROUP BY top_category, n
        HAVING bool_or(day BETWEEN '2024-01-01' AND '2024-03-17')
    """
    assert_matches_sql(result.drop("forecast_units"), expected_sql, folder)
    forecast = table(result)
    assert forecast.forecast_units.between(0, np.inf, inclusive="left").all()
    if is_realistic:
        absolute_error = (forecast.forecast_units - forecast.actual_units).abs().sum()
        assert (
            absolute_error
            <= (forecast.baseline_units - forecast.actual_units).abs().sum()
        )

    training_events = before(shop_events(spark, folder), date(2024, 3, 18))
    past_only_forecast = forecast_demand(training_events, *FORECAST_TRAINING_DAYS)
    assert_rows(
        past_only_forecast.drop("actual_units"),
        collect_rows(result.drop("actual_units")),
    )


def test_demand_forecast_preserves_weekly_seasonality_and_ignores_promotion_spike(
    spark,
):
    start = datetime(2024, 1, 1)
    daily_units = [
        400 if day == 30 else 80 if day % 7 == 5 else 40 for day in range(35)
    ]
    sales = [
        make_event("purchase", event_time=f"{start + timedelta(day)} UTC")
        for day, count in enumerate(daily_units)
        for _ in range(count)
    ]
    forecast = forecast_demand(
        make_events_df(spark, sales), start.date(), date(2024, 2, 4), 7
    )
    actual = [row.forecast_units for row in forecast.orderBy("forecast_date").collect()]
    assert actual == pytest.approx([40, 40, 40, 40, 40, 80, 40], rel=0.05)


def test_category_assignment(spark, folder, is_realistic, output):
    result = assign_categories(shop_events(spark, folder), output)
    expected_sql = """
        SELECT product_id, first(top_category ORDER BY top_category IS NULL, n DESC, top_category)
                   AS known_category
        FROM (SELECT product_id, top_category, count(*) AS n FROM history GROUP BY ALL)
        WHERE product_id <> '' GROUP BY product_id
    """
    assert_matches_sql(result.drop("predicted_category"), expected_sql, folder)
    products = table(result)
    labeled = products.dropna(subset="known_category")
    assert set(products.predicted_category) <= set(labeled.known_category)
    saved_df = spark.read.parquet(f"{output}/category_assignments")
    assert saved_df.count() == len(products) - len(labeled)
    if is_realistic:
        majority_share = labeled.known_category.value_counts(normalize=True).max()
        assert (
            labeled.predicted_category == labeled.known_category
        ).mean() >= majority_share + 0.3


def test_category_prediction_excludes_own_label(spark, output):
    events = [make_event(product_id="odd", category_code="garden")] * 50 + [
        make_event(product_id="other")
    ]
    assigned = assign_categories(make_events_df(spark, events), output)
    assert_rows(assigned, [("odd", "garden", "home"), ("other", "home", "garden")])


def test_price_proposals_follow_demand_curve(spark):
    cart_counts = {
        "elastic": {10.0: 300, 12.0: 100},
        "inelastic": {12.0: 195, 10.0: 200},
    }
    events = [
        make_event(product_id="fixed"),
        make_event(product_id="inelastic", price=1000.0),
    ]
    for product, carts_by_price in cart_counts.items():
        for extra_views, (price, carts) in enumerate(carts_by_price.items()):
            events += [make_event("view", product_id=product, price=price)] * (
                1000 + extra_views
            )
            events += [make_event("cart", product_id=product, price=price)] * carts
    events = [{**row, "category_code": row["product_id"]} for row in events]
    proposals = propose_prices(make_events_df(spark, events))
    assert_rows(
        proposals.select(
            "product_id", "usual_price", "proposed_price", F.col("expected_gain") > 0
        ),
        [
            ("elastic", 12.0, 10.0, True),
            ("inelastic", 10.0, 12.0, True),
            ("fixed", 10.0, 10.0, False),
        ],
    )


def test_price_proposals_stay_within_observed_range(spark, folder):
    result = predictions.price_optimization(spark, folder)
    viewed_products_sql = """
        SELECT DISTINCT product_id FROM history
        WHERE event_type = 'view' AND product_id <> '' AND amount > 0
    """
    assert_matches_sql(result.select("product_id"), viewed_products_sql, folder)
    products = table(result)
    assert products.proposed_price.between(
        products.lowest_price, products.highest_price
    ).all()
    assert (products.expected_gain.dropna() >= 0).all()


def test_every_session_gets_a_finite_anomaly_score(spark, folder):
    result = predictions.fraud_anomaly_scores(spark, folder)
    expected_sql = """
        SELECT user_session, count(*) AS event_count, count(DISTINCT nullif(user_id, '')) AS users
        FROM history WHERE user_session <> '' GROUP BY user_session
    """
    assert_matches_sql(
        result.select("user_session", "event_count", "users"), expected_sql, folder
    )
    assert table(result).anomaly_score.between(0, 1000).all()


def test_card_testing_session_ranks_among_top_anomalies(spark, data_dir, output):
    fraud_events = [
        make_event("purchase", n, product_id=str(n), user_session="tester")
        for n in range(25)
    ]
    events = shop_events(spark, data_dir).union(make_events_df(spark, fraud_events))
    top_anomalies = (
        score_sessions(events, output).orderBy(F.desc("anomaly_score")).take(3)
    )
    assert "tester" in [row.user_session for row in top_anomalies]


def test_outlier_timestamp_does_not_lower_bot_event_rate(spark, output):
    bot_events = [make_event(second=n // 5, product_id=str(n)) for n in range(300)]
    events = make_events_df(
        spark, [*bot_events, make_event(event_time="1970-01-01 00:00:00 UTC")]
    )
    assert score_sessions(events, output).first().events_per_minute == 300


def test_isolated_product_falls_back_to_most_common_category_of_other_products(
    spark, output
):
    categories = {"1": "home", "2": "home", "3": "garden", "4": None}
    null_keys = {"brand": None, "user_session": None}
    events = [
        make_event(product_id=p, category_code=code, **null_keys)
        for p, code in categories.items()
    ]
    assigned = assign_categories(make_events_df(spark, events), output).drop(
        "known_category"
    )
    assert_rows(
        assigned, [("1", "garden"), ("2", "garden"), ("3", "home"), ("4", "home")]
    )


def test_live_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, large_data_dir, output
):
    events = shop_events(spark, large_data_dir)
    topic = FolderTopic(f"{output}/topic")
    stream_start = CUTOFF - timedelta(14)
    past_events = before(events, CUTOFF)
    is_live = F.unix_seconds(parse_event_time()) >= day_start_epoch(stream_start)
    topic.publish(encode_events(past_events.where(is_live)))
    recommendations = table(
        refresh_recommendations(before(events, stream_start), topic, output)
    )
    seen, all_time = (
        table(get_user_products(filter_interactions(df)))
        for df in (past_events, events)
    )
    popular = seen.product_id.value_counts().index.tolist()
    seen, all_time = (
        pairs.groupby("user_id").product_id.agg(set) for pairs in (seen, all_time)
    )
    hits = baseline_hits = 0
    for user, products in (
        recommendations.groupby("user_id").product_id.agg(set).items()
    ):
        assert not products & seen[user]
        unseen = [p for p in popular[: len(seen[user]) + 10] if p not in seen[user]]
        hits += len(products & all_time[user])
        baseline_hits += len(all_time[user].intersection(unseen[:10]))
    assert hits >= 1.3 * baseline_hits > 0
