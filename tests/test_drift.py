from tests.builders import make_dataframe, user, values
from tillhouse.quality.drift import compute_distribution_drift


def test_drift_distances_and_null_rates_match_hand_computed_values(spark):
    target_rows = [(10, "Oakton"), (20, "Oakton"), (30, "Elmby"), (40, "oakton")] * 2
    staging_rows = [(30, "Oakton"), (50, "Oakton "), (None, None), (None, None)]
    drift = compute_distribution_drift(
        make_dataframe(
            spark,
            "users_table",
            [user(2**62, age=age, city=city) for age, city in target_rows],
        ),
        make_dataframe(
            spark,
            "staging_users",
            [
                user(2**62 + 1, age=age, city=city, gender=None)
                for age, city in staging_rows
            ],
        ),
        ["age", "city", "gender", "last_name", "user_id"],
    )
    assert values(drift) == [
        ("age", 0, 0.5, 0.5),
        ("city", 0, 0.5, 0.5),
        ("gender", 0, 1, None),
        ("last_name", 0, 0, 0),
        ("user_id", 0, 0, 1),
    ]
