import random
from collections import Counter

import pandas as pd
import pytest

from clickloom import schemas
from clickloom.functions.time import DAY_MS, HOUR_MS, epoch_ms
from clickloom.models import anomalies, bots
from clickloom.queries import predictions
from clickloom.sources.tables import watched_events
from tests.compare import count_rows, create_df

START_MS = epoch_ms(predictions.CUTOFF)


def _roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    u_statistic = scores.rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    return u_statistic / (labels.sum() * (~labels).sum())


def _generate_synthetic_traffic() -> list[tuple]:
    """Generate human and hourly bot events; 75% of the bots and three humans hit the honeypot."""
    rng, rows = random.Random(0), []
    for i in range(300):
        is_bot = i < 60
        visitor = f"{'bot' if is_bot else 'person'}-{i}"
        ts_ms = START_MS + rng.randrange(DAY_MS)
        for _ in range(20):
            ts_ms += HOUR_MS if is_bot else int(rng.lognormvariate(10, 2))
            page = f"Page-{rng.randrange(9)}"
            product = f"p{rng.randrange(9)}"
            rows.append(
                (len(rows), ts_ms, "Search", "page_view", " ", page, visitor, product)
            )
        if (is_bot and i % 4) or i % 100 == 99:
            rows.append(
                (
                    len(rows),
                    ts_ms,
                    "Internal",
                    "x",
                    " ",
                    bots.HONEYPOT_PAGE,
                    visitor,
                    "p0",
                )
            )
    return rows


def test_classifies_bots_correctly_despite_noisy_honeypot_labels(spark):
    rows = _generate_synthetic_traffic()
    scores = bots.bot_scores(
        create_df(spark, rows + rows[:50], schemas.EVENTS)
    ).collect()
    assert {row.visitor for row in scores if row.is_bot} == {
        f"bot-{n}" for n in range(60)
    }
    assert sum(row.followed_link for row in scores) == 48
    assert {row.event_count for row in scores} == {20}


def test_held_out_honeypot_visitors_rank_above_other_visitors(spark, large_sample_dir):
    scored = (
        predictions.hidden_link_bots(spark, large_sample_dir)
        .toPandas()
        .set_index("visitor")
    )
    events = watched_events(spark, large_sample_dir).where(
        f"page != '{bots.HONEYPOT_PAGE}'"
    )
    anomaly_scores = (
        anomalies.unusual_visitor_scores(events).toPandas().set_index("visitor").score
    )
    classifier_auc, anomaly_auc, volume_auc = (
        _roc_auc(score.reindex(scored.index, fill_value=0), scored.followed_link)
        for score in (scored.score, anomaly_scores, scored.event_count)
    )
    assert classifier_auc > 0.9 and classifier_auc > anomaly_auc > volume_auc
    assert 0.04 < scored.is_bot.mean() < 0.1


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_honeypot_visitors_have_high_unsupervised_anomaly_scores(
    spark, request, folder
):
    scored = predictions.unusual_visitor_scores(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert scored.visitor.is_unique and scored.score.between(0, 1e300).all()
    assert _roc_auc(scored.score, scored.followed_link) > 0.95
    in_top_decile = scored.score.rank(method="min") - 1 >= 0.9 * len(scored)
    assert in_top_decile[scored.followed_link].mean() > 0.85


def test_honeypot_events_do_not_affect_anomaly_scores(spark):
    def compute_scores(rows: list[tuple]):
        return anomalies.scores_with_honeypot_label(
            create_df(spark, rows, schemas.EVENTS), bots.HONEYPOT_PAGE
        )

    rows = _generate_synthetic_traffic() + [
        (-1, START_MS, "r", "x", " ", bots.HONEYPOT_PAGE, "only there", "p"),
        (-2, None, "r", "x", " ", bots.HONEYPOT_PAGE, "pageless", "p"),
        (-3, START_MS, "r", "x", " ", None, "pageless", "p"),
    ]
    honeypot_df = compute_scores(rows)
    baseline_df = compute_scores([row for row in rows if row[5] != bots.HONEYPOT_PAGE])
    assert count_rows(honeypot_df.select("followed_link")) == {
        (True,): 48,
        (False,): 253,
    }
    assert count_rows(honeypot_df.drop("followed_link")) == count_rows(
        baseline_df.drop("followed_link")
    )


def test_flags_no_bots_without_positive_labels(spark, as_if_large):
    rows = [
        (0, START_MS, None, None, None, None, "sparse", None),
        (1, None, "Search", "page_view", " ", "Page-0", "undated", "p"),
        (2, START_MS, "Search", "page_view", " ", bots.HONEYPOT_PAGE, None, "p"),
    ]
    scores = bots.bot_scores(create_df(spark, rows, schemas.EVENTS))
    assert count_rows(scores) == Counter([("sparse", 1, False, 0.0, False)])
    assert bots.bot_scores(create_df(spark, [], schemas.EVENTS)).count() == 0


def test_bot_inflation_deduplicates_events(spark):
    actions = zip(["bot", "bot", None, "person"], ["purchase", "page_view"] * 2)
    rows = [
        (n, START_MS, "r", action, " ", "p", visitor, "x")
        for n, (visitor, action) in enumerate(actions)
    ]
    scores = create_df(
        spark, [("bot", True), ("person", False)], "visitor string, is_bot boolean"
    )
    inflation = bots.bot_inflation(
        create_df(spark, rows + rows[:1], schemas.EVENTS), scores
    )
    assert count_rows(inflation) == Counter([("x", 2, 0, 2, 1, 0, 1)])
