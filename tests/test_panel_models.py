"""PCA and logistic reports on the panel features against NumPy."""

import numpy as np
import pytest

from revsight.operators.stats import PANEL_FEATURES
from revsight.plans import modelling
from revsight.plans.common import modelling_rows


@pytest.fixture(scope="module")
def panel(spark, sf001):
    feats = list(PANEL_FEATURES)
    rows = modelling_rows(spark, sf001).select("year_month", "sales_drop_risk", *feats).collect()
    x = np.array([[r[f] for f in feats] for r in rows if all(r[f] is not None for f in feats)
                  and r["year_month"] <= "2017-12"], dtype=float)
    y = np.array([r["sales_drop_risk"] for r in rows if all(r[f] is not None for f in feats)
                  and r["year_month"] <= "2017-12"], dtype=float)
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd == 0, 1.0, sd)
    return z, y


def test_pca_variance_and_loadings_match_eigh(spark, sf001, panel):
    z, _ = panel
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    ratios = vals / vals.sum()
    got = sorted(modelling.pca_variance_job(spark, sf001).collect(), key=lambda r: r["component"])
    assert [r["explained_ratio"] for r in got] == pytest.approx(list(ratios), abs=1e-6)
    assert got[-1]["cumulative"] == pytest.approx(1.0)
    kept = [r["kept"] for r in got]
    assert kept == [i < next(i for i, c in enumerate(np.cumsum(ratios)) if c >= 0.95 - 1e-9) + 1
                    for i in range(len(kept))]
    loadings = {(r["component"], r["feature"]): r["loading"] for r in modelling.pca_loadings_job(spark, sf001).collect()}
    for j in (0, 1):
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        assert [loadings[(j + 1, f)] for f in PANEL_FEATURES] == pytest.approx(list(v), abs=1e-6)


def test_logistic_fit_gradient_is_near_zero(spark, sf001, panel):
    z, y = panel
    got = {r["feature"]: r["coefficient"] for r in modelling.logistic_fit_job(spark, sf001).collect()}
    w = np.array([got[f] for f in PANEL_FEATURES])
    b = got["(intercept)"]
    p = 1 / (1 + np.exp(-(z @ w + b)))
    grad_w = z.T @ (p - y) + w
    grad_b = np.sum(p - y)
    assert np.max(np.abs(grad_w)) < 1e-2 * len(y) ** 0.5 and abs(grad_b) < 1e-2 * len(y) ** 0.5
