from datetime import date

from clickloom.analytics.drift import compute_daily_drift
from clickloom.functions.time import epoch_ms
from tests.compare import create_df


def test_daily_drift_handles_case_changes_ties_and_missing_baselines(spark):
    actions_by_day = {
        1: ["view", "view", "view", "buy"],
        2: ["view", "view", "view", "buy"],
        3: ["VIEW", "View", "view", "buy"],
        6: [None, "b"],
        7: ["", "b"],
        9: ["é", "z"],
    }
    rows = [
        (epoch_ms(date(2024, 1, day)), a)
        for day, actions in actions_by_day.items()
        for a in actions
    ]
    events = create_df(
        spark, [*rows, (None, "view"), (0, "view")], "ts_ms long, action string"
    )
    actual = (
        compute_daily_drift(events, ["action"], baseline_days=2)
        .orderBy("day")
        .collect()
    )
    assert [(row.day.day, *row[2:]) for row in actual] == [
        (2, 4, 4, 0, 0.0, "buy", 0.0),
        (3, 4, 8, 2, 0.5, "view", -0.5),
        (7, 2, 2, 1, 0.5, None, -0.5),
        (9, 2, 2, 2, 1.0, "", -0.5),
    ]
