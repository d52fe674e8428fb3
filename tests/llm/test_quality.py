import os

import numpy as np

from revsight.llm import quality, queries


def test_ranks_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(root + "/labels.parquet").collect()}
    rows = [r for r in queries.quality_job(spark, root).collect() if r["held_out"] and r["doc_id"] in labels]
    truth, score = np.array([labels[r["doc_id"]] for r in rows]), np.array([r["score"] for r in rows])
    above = (score[truth == 1][:, None] > score[truth == 0]).mean()
    decided = np.array([r["predicted"] for r in rows])
    assert above > 0.97
    assert (decided == truth).mean() > 0.95


def test_shrunk_covariance_and_cached_factor(spark):
    rng = np.random.default_rng(0)
    size = len(quality.STATISTICS)
    good, low = rng.normal(0, 1, (200, size)), rng.normal(1, 3, (100, size))
    rows = [(row.tolist(), 1) for row in good] + [(row.tolist(), 0) for row in low]
    model = quality.fit(spark.createDataFrame(rows, "statistics array<double>, quality int"))
    both = np.concatenate([good, low])
    expected = []
    cov = {k: np.cov(x.T, bias=True) for k, x in ((1, good), (0, low))}
    pooled = (200 * cov[1] + 100 * cov[0]) / 300
    for k, x, weight in ((1, good, 2 / 3), (0, low, 1 / 3)):
        mixed = 0.9 * cov[k] + 0.1 * pooled
        mixed = 0.98 * mixed + 0.02 * np.trace(mixed) / size * np.eye(size)
        away = both - x.mean(axis=0)
        expected.append(np.log(weight) - np.linalg.slogdet(mixed)[1] / 2 - (away @ np.linalg.inv(mixed) * away).sum(axis=1) / 2)
    assert np.allclose(model.score(both), 1 / (1 + np.exp(expected[1] - expected[0])))


def test_odd_texts_and_missing_labels(spark, odd_documents, odd_rows, make_documents):
    def labels(rows):
        return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")

    scores = quality.score_quality(odd_documents, labels([(1, 1, 0), (4, 1, 0), (4, 0, 0), (7, 0, 0), (None, 1, 0), (10, None, 0)]))
    found = scores.collect()
    assert len(found) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in found)
    assert {r["score"] for r in quality.score_quality(odd_documents, labels([])).collect()} == {1.0}
    assert {r["score"] for r in quality.score_quality(odd_documents, labels([(1, 0, 0)])).collect()} == {0.0}
    assert quality.score_quality(make_documents([]), labels([(1, 1, 0)])).count() == 0
