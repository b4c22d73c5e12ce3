"""The imbalanced-classification flow as a chain, and the price of its reductions."""

from threading import Barrier

import pytest
from pyspark.ml.classification import RandomForestClassifier

from sparkmine.plans import particles


def test_each_stage_takes_the_rows_of_the_one_before(spark, small):
    train, test = particles.select_features(spark, small, "chi2")
    assert len(train.first()["features"]) == 9 == len(test.first()["features"])
    sizes = {r["class"]: r["count"] for r in train.groupBy("class").count().collect()}
    more = particles.rebalance(train, "ros")
    assert {r["class"]: r["count"] for r in more.groupBy("class").count().collect()} == {0: sizes[0], 1: (sizes[0] + 1) // 2}
    assert more.select("event_id").distinct().count() == more.count()
    kept = particles.filter_noise(more, "ncn")
    chosen = particles.select_instances(kept, "fcnn")
    assert 0 < chosen.count() < kept.count() < more.count()
    assert chosen.join(kept, "event_id", "left_anti").count() == kept.join(more, "event_id", "left_anti").count() == 0


@pytest.mark.parametrize("learner", ["tree", "knn", "pcard"])
def test_settings_reach_the_learner(spark, small, learner):
    rows = [particles.imbalance_experiment(spark, small, "none", b, learner=learner).first() for b in ("none", "rus")]
    assert rows[0]["tp"] + rows[0]["fn"] == rows[1]["tp"] + rows[1]["fn"] and rows[0]["tn"] + rows[0]["fp"] == rows[1]["tn"] + rows[1]["fp"]
    # Balanced training rows make every learner call class 1 more often.
    assert rows[1]["tp"] + rows[1]["fp"] > rows[0]["tp"] + rows[0]["fp"]


def test_reductions(spark, small):
    rows = particles.reduction_tradeoff(spark, small).collect()
    assert len({(r["feature_selection"], r["instance_selection"]) for r in rows}) == 9
    assert len({(r["tp"] + r["fn"], r["fp"] + r["tn"]) for r in rows}) == 1
    for r in rows:
        assert r["rows_out"] <= r["rows_filtered"] <= r["rows_in"]
        assert r["instance_selection"] != "none" or r["rows_out"] == r["rows_filtered"]


def test_forests_of_all_folds_grow_at_once(spark, small, monkeypatch):
    fit, together = RandomForestClassifier.fit, Barrier(4, timeout=60)

    def wait_and_fit(forest, rows):
        together.wait()
        return fit(forest, rows)

    monkeypatch.setattr(RandomForestClassifier, "fit", wait_and_fit)
    train, _ = particles.select_features(spark, small, "none")
    flags = particles.forest_votes(train, trees=3, depth=3)
    assert sorted(r["event_id"] for r in flags.collect()) == sorted(r["event_id"] for r in train.collect())
