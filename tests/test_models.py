"""Test that the models outperform simple baselines on held-out data and handle insufficient training data."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_dataframe, line, product, run, values, write_dataset
from tillhouse.entities import CARTS, PRODUCTS
from tillhouse.models import queries
from tillhouse.models.anomalies import CartBaseline
from tillhouse.models.categorizer import impute_categories
from tillhouse.models.demand import forecast_items
from tillhouse.models.holdout import hold_out_latest
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import FEATURES, segment_buyers
from tillhouse.sources.dataset import Dataset


def day(day_offset):
    return run(4 * day_offset)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def converged_k_means_cost(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 5, replace=False)
    ]
    previous_centroids = None
    while not np.array_equal(centroids, previous_centroids):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids, previous_centroids = (
            np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            ),
            centroids,
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_holdout_covers_exactly_last_thirty_days(spark):
    load_timestamps = {1: run(3), 2: day(1), 3: run(4 * 30 + 3)}
    lines = [
        line(cart_id, load_timestamp=timestamp)
        for cart_id, timestamp in load_timestamps.items()
    ]
    split = hold_out_latest(make_dataframe(spark, CARTS.table, lines))
    assert (values(split.history, "cart_id"), values(split.held_out, "cart_id")) == (
        [1],
        [2, 3],
    )


def test_segmentation_cost_is_close_to_best_of_ten_k_means_runs(spark, shop_data):
    buyers_pdf = queries.user_segments(spark, shop_data).toPandas()
    points = buyers_pdf[list(FEATURES)].to_numpy()
    points = points / points.std(axis=0)
    assert sorted(buyers_pdf.segment.unique()) == [0, 1, 2, 3, 4]
    distances = squared_distances(
        points,
        np.array(
            [points[buyers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
        ),
    )
    assert (distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.97
    cost = distances[np.arange(len(points)), buyers_pdf.segment].sum()
    assert cost <= 1.05 * min(
        converged_k_means_cost(points, seed) for seed in range(10)
    )


def test_identical_buyers_form_one_segment(spark):
    lines_df = make_dataframe(
        spark, CARTS.table, [line(user_id, user_id, quantity=-1) for user_id in (1, 2)]
    )
    assert values(segment_buyers(lines_df), "log_revenue", "segment") == [
        (0.0, 0),
        (0.0, 0),
    ]


def test_repeat_purchase_model_outperforms_recency_baseline_without_leakage(
    spark, shop_data
):
    split = hold_out_latest(Dataset(spark, shop_data).lines)
    predictions_pdf = predict_repeat_purchases(split).orderBy("user_id").toPandas()
    labels = predictions_pdf.bought_again
    assert (
        roc_auc(predictions_pdf.probability, labels)
        > roc_auc(-predictions_pdf.recency_days, labels) + 0.02
    )
    assert ((predictions_pdf.probability - labels) ** 2).mean() < 0.8 * labels.var(
        ddof=0
    )

    no_holdout_pdf = (
        predict_repeat_purchases(split._replace(held_out=split.held_out.limit(0)))
        .orderBy("user_id")
        .toPandas()
    )
    assert np.allclose(no_holdout_pdf.probability, predictions_pdf.probability)


def test_repeat_purchase_model_predicts_even_odds_without_training_examples(spark):
    lines_df = make_dataframe(
        spark, CARTS.table, [line(1, 1), line(2, 2), line(3, 1, load_timestamp=day(31))]
    )
    assert values(predict_repeat_purchases(hold_out_latest(lines_df))) == [
        (1, 2, 1, True, 0.5),
        (2, 2, 1, False, 0.5),
    ]


def test_recommendations_are_unseen_ranked_and_outperform_popularity_baseline(
    spark, shop_data
):
    split = hold_out_latest(Dataset(spark, shop_data).lines)
    train_pairs, holdout_pairs = (
        set(values(lines_df, "user_id", "product_id"))
        for lines_df in (split.history, split.held_out)
    )
    buyer_counts = Counter(product_id for _, product_id in train_pairs)
    best_sellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    recommendations_by_user = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, shop_data).collect()):
        recommendations_by_user[row.user_id].append(row)

    assert recommendations_by_user.keys() == {user_id for user_id, _ in train_pairs}
    hits = best_seller_hits = 0
    for user_id, rows in recommendations_by_user.items():
        assert [row.position for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        recommended_pairs = {
            (user_id, row.product_id) for row in rows if row.product_id in buyer_counts
        } - train_pairs
        assert len(recommended_pairs) == 10
        hits += len(recommended_pairs & holdout_pairs)
        unseen_pairs = (
            (user_id, product_id)
            for product_id in best_sellers
            if (user_id, product_id) not in train_pairs
        )
        best_seller_hits += len(holdout_pairs.intersection(islice(unseen_pairs, 10)))
    assert hits >= 1.3 * best_seller_hits


def test_recommends_all_unseen_products_in_small_catalogue(spark):
    purchases = [(1, 10), (1, 11), (1, 12), (2, 10), (2, 11), (3, 10)]
    recommendations_df = recommend_products(
        make_dataframe(
            spark, CARTS.table, [line(1, *purchase) for purchase in purchases]
        )
    )
    assert values(recommendations_df, "user_id", "position", "product_id") == [
        (2, 1, 12),
        (3, 1, 11),
        (3, 2, 12),
    ]


def test_recommends_long_tail_products_in_large_catalogue(spark):
    # Twelve wholesalers make 3,000 products the best sellers. Eight cohorts of ten users each buy only their own long-tail products.
    wholesale_purchases = [
        (-1 - buyer_index, -1 - product_index)
        for buyer_index in range(12)
        for product_index in range(3000)
    ]
    cohort_purchases = [
        (user_id, product_id)
        for user_id in range(80)
        for product_id in range(80)
        if user_id // 10 == product_id // 10
    ]
    leave_one_out_purchases = [
        (user_id, product_id)
        for user_id, product_id in cohort_purchases
        if user_id != product_id
    ]
    history_df = make_dataframe(
        spark,
        CARTS.table,
        [
            line(1, *purchase)
            for purchase in wholesale_purchases + leave_one_out_purchases
        ],
    )
    top_recommendations = values(
        recommend_products(history_df, per_user=1).where("user_id >= 0"),
        "user_id",
        "product_id",
        "score",
    )
    assert (
        sum(
            user_id == product_id and score > 0.4
            for user_id, product_id, score in top_recommendations
        )
        >= 60
    )


def test_forecast_matches_least_squares_fit(spark):
    quantities = np.random.default_rng(0).integers(0, 9, size=24)
    lines = [
        line(n, quantity=int(quantities[n]), load_timestamp=day(n))
        for n in range(24)
        if quantities[n] or n in (0, 23)
    ]
    days = np.arange(24 + 14)
    design_matrix = np.column_stack([days, np.eye(7)[days % 7]])
    expected = design_matrix[24:] @ np.linalg.lstsq(design_matrix[:24], quantities)[0]

    products_df = make_dataframe(spark, PRODUCTS.table, [product(10, None)])
    forecast = values(
        forecast_items(make_dataframe(spark, CARTS.table, lines), products_df),
        "forecast_date",
        "forecast_items",
    )
    assert dict(forecast) == pytest.approx(
        {day(24 + offset).date(): value for offset, value in enumerate(expected)}
    )
    assert forecast_items(
        make_dataframe(spark, CARTS.table, [line(1), line(2, load_timestamp=day(12))]),
        products_df,
    ).isEmpty()


def test_category_imputation_meets_accuracy_threshold_on_test_set(spark, shop_data):
    products_pdf = queries.product_category_imputation(spark, shop_data).toPandas()
    test_pdf = products_pdf[products_pdf.role == "test"]
    assert products_pdf.product_id.is_unique
    assert set(products_pdf.predicted_category) <= set(
        products_pdf[products_pdf.role == "train"].label
    )
    assert (test_pdf.predicted_category == test_pdf.label).mean() >= 0.85


def test_category_imputation_learns_only_training_labels(spark):
    products = [
        product(1, " Audio", name="Loud SPEAKER", brand=None),
        product(2, "kitchen"),
        product(3, "kitchen"),
        product(-5, "toys", name="speaker", brand=""),
        product(10, " ", name=None, brand=None),
    ]
    assert values(
        impute_categories(make_dataframe(spark, PRODUCTS.table, products * 2))
    ) == [
        (-5, "toys", "test", "audio"),
        (1, "audio", "train", "audio"),
        (2, "kitchen", "train", "kitchen"),
        (3, "kitchen", "train", "kitchen"),
        (10, None, "unlabelled", "kitchen"),
    ]
    assert values(
        impute_categories(make_dataframe(spark, PRODUCTS.table, products[3:])),
        "predicted_category",
    ) == [None, None]


def test_flags_injected_anomalies_among_staged_carts(spark, shop_data):
    dataset = Dataset(spark, shop_data)
    reference_line = dataset.lines.orderBy("cart_id", "product_id").first()
    normal_fields = {
        "product_id": reference_line.product_id,
        "price": reference_line.price,
        "total_cart_value": reference_line.price,
    }
    # Each synthetic cart contains one type of anomaly.
    anomalies = [
        line(-1, **normal_fields | {"total_cart_value": reference_line.price / 20}),
        line(-2, **normal_fields | {"price": 0.01, "total_cart_value": 0.01}),
        line(-3, product_id=-1, quantity=500, price=0.2, total_cart_value=100.0),
    ]
    scores_df = CartBaseline.fit(dataset.lines).score(
        dataset.staged(CARTS).unionByName(make_dataframe(spark, CARTS.table, anomalies))
    )
    flagged = dict(values(scores_df.where("is_unusual"), "cart_id", "main_reason"))
    assert [flagged.get(cart_id) for cart_id in (-1, -2, -3)] == [
        "total_off_lines",
        "price_off_usual",
        "large_quantity",
    ]
    assert len(flagged) < 0.02 * scores_df.count()


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.user_segments, []),
        (queries.repeat_purchase_model, []),
        (queries.product_recommendations, []),
        (queries.product_category_imputation, []),
        (queries.unusual_cart_scores, [(1, 0.0, None, False)]),
    ],
)
def test_models_handle_empty_training_data(spark, tmp_path, query, expected):
    assert (
        values(query(spark, write_dataset(tmp_path, {"staging_carts": [line(1)]})))
        == expected
    )


def test_cart_fit_and_score_parallelism_scales_with_input(spark_at_scale, most_tasks):
    lines_df = make_dataframe(
        spark_at_scale, CARTS.table, [line(n // 2, 1, n) for n in range(300)]
    ).coalesce(2)
    fitted_models = []
    assert most_tasks(lambda: fitted_models.append(CartBaseline.fit(lines_df))) >= 30
    assert most_tasks(lambda: fitted_models[0].score(lines_df).collect()) >= 30
