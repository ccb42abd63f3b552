"""The quality classifier: held-out accuracy, odd texts and degenerate labels."""

import numpy as np
from pyspark.sql import functions as F

from tillpoint.llm.quality import FEATURES, fit_quality_model, score_documents


def test_held_out_accuracy_on_labelled_documents(spark, data_root):
    read = lambda name: spark.read.parquet(str(data_root / "sf0.1" / f"{name}.parquet"))
    docs, labels = read("documents"), read("labels")
    scored = score_documents(docs, labels).join(labels, "doc_id").where("held_out")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98


def test_odd_texts_and_missing_labels(spark, documents, odd_texts):
    docs = documents([(i, t, "s") for i, t in enumerate(odd_texts)] + [(None, "no id", "s")])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_documents(docs, none).collect()} == {1.0}
    some = spark.createDataFrame([(i, i % 2) for i in range(9)] + [(2, None), (99, 1)], "doc_id long, quality int")
    got = score_documents(docs, some).collect()
    assert len(got) == len(odd_texts) + 1 and all(0 <= r.score <= 1 for r in got)
    assert score_documents(documents([]), some).count() == 0


def test_score_is_the_posterior_of_two_gaussians(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 4)) * [1, 2, 1, 0.5]
    label = (rng.random(400) < 0.3).astype(int)
    x[label == 1] += [2, 0, 1, 0]
    schema = f"statistics struct<{', '.join(f'{f}: double' for f in FEATURES)}>, label int"
    rows = spark.createDataFrame([(tuple(map(float, a)), int(b)) for a, b in zip(x, label)], schema)
    got = [r[0] for r in rows.select(fit_quality_model(rows, shrinkage=0.2).score(F.col("statistics"))).collect()]

    def density(k):
        own = x[label == k]
        cov = 0.8 * np.cov(own.T, bias=True) + 0.2 * np.diag(np.diag(np.cov(x.T, bias=True)))
        away = x - own.mean(0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away)
        return len(own) * np.exp(-distance / 2) / np.sqrt(np.linalg.det(cov))

    np.testing.assert_allclose(got, density(1) / (density(0) + density(1)), atol=1e-3)
