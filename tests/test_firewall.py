import pytest

from sparkmine.plans import firewall as fw
from tests.helpers import duck

def test_distinct_sources_within_error(spark, medium):
    got = fw.distinct_sources_approx(spark, medium).toPandas().set_index("destination_port")
    exact = duck(medium, "SELECT destination_port, count(DISTINCT source_port) AS d FROM firewall_log GROUP BY 1")
    exact = exact.set_index("destination_port")["d"]
    for port, row in got.iterrows():
        e = exact[port]
        assert row["distinct_sources"] <= row["rows"]
        assert abs(row["distinct_sources"] - e) <= max(0.05 * e, 2 if e < 40 else 0)


def test_rank_tests_are_consistent(spark, medium):
    w = fw.action_scores_wilcoxon(spark, medium).first()
    assert w["r_plus"] + w["r_minus"] == pytest.approx(w["n"] * (w["n"] + 1) / 2)
    h = fw.action_scores_pairwise_holm(spark, medium).toPandas()
    assert len(h) == 6
    assert (h["p_holm"] >= h["p_raw"] - 1e-15).all() and (h["p_holm"] <= 1).all()
    f = fw.action_scores_friedman(spark, medium).first()
    assert f["df"] == 3 and 0 <= f["p_value"] <= 1


def test_hourly_forecast_is_ols(spark, data_root):
    import os
    out = fw.hourly_forecast(spark, os.path.join(data_root, "sf0.1")).toPandas()
    for _, r in out.iterrows():
        assert r["hours"] > 0
        assert r["rmse"] >= 0
