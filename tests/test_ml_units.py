"""Invariants of the clustering, projection, forest explanations and anomaly scores."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from finlake.operators import ml

FEATS = ("roe_pct", "roa_pct", "debt_to_equity", "gross_margin_pct", "net_margin_pct")


def companies(spark, n=40, seed=7, outlier=False):
    # made-up ratio profiles for the test: two groups and an optional planted outlier
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        centre = [0.0, 0.0, 0.0, 0.0, 0.0] if i % 2 else [3.0, 2.0, -1.0, 1.0, 2.0]
        rows.append((f"T{i:03d}", *[float(c + rng.normal(0, 0.3)) for c in centre]))
    if outlier:
        rows.append(("ZZZ", 40.0, -30.0, 25.0, -20.0, 35.0))
    return spark.createDataFrame(rows, "ticker string, " + ", ".join(f"{f} double" for f in FEATS))


def test_standardize_uses_population_std_and_needs_three(spark):
    snap = companies(spark, 10)
    z = ml.standardize_features(snap).toPandas()
    raw = snap.toPandas()
    for f in FEATS:
        expect = (raw[f] - raw[f].mean()) / raw[f].std(ddof=0)
        assert np.allclose(sorted(z[f"z_{f}"]), sorted(expect))
    assert ml.standardize_features(snap.limit(2)).count() == 0


def test_kmeans_is_a_fixed_point_with_k_clusters(spark):
    z = ml.standardize_features(companies(spark)).cache()
    labels = ml.kmeans_clusters(z, 3).toPandas()
    pts = z.toPandas().merge(labels, on="ticker")
    assert sorted(pts["cluster"].unique()) == ["Cụm 1", "Cụm 2", "Cụm 3"]
    cols = [f"z_{f}" for f in FEATS]
    means = pts.groupby("cluster")[cols].mean()
    for _, row in pts.iterrows():
        d = ((means - row[cols].astype(float)) ** 2).sum(axis=1)
        assert d[row["cluster"]] <= d.min() + 1e-9
    order = means["z_roe_pct"].sort_values().index.tolist()
    assert order == ["Cụm 1", "Cụm 2", "Cụm 3"]


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        same = (lab == lab[i]) & (np.arange(len(x)) != i)
        if not same.any():
            s.append(0.0)
            continue
        a = d[i, same].mean()
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_exact_and_estimate(spark):
    z = ml.standardize_features(companies(spark)).cache()
    labels = ml.kmeans_clusters(z, 3).cache()
    pts = z.toPandas().merge(labels.toPandas(), on="ticker")
    ref = _brute_silhouette(pts[[f"z_{f}" for f in FEATS]].to_numpy(), pts["cluster"].to_numpy())
    exact = ml.silhouette(z, labels).first()
    assert exact.n == 40 and math.isclose(exact.score, ref, rel_tol=1e-9)
    approx = ml.silhouette_approx(z, labels, sample_size=25, reference_size=30).first()
    assert approx.n == 25 and abs(approx.score - ref) < 0.1


def test_pca_matches_numpy(spark):
    z = ml.standardize_features(companies(spark)).cache()
    pts = z.toPandas()
    x = pts[[f"z_{f}" for f in FEATS]].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    v = vecs[:, np.argsort(vals)[::-1][:2]]
    for c in range(2):
        if v[np.argmax(np.abs(v[:, c])), c] < 0:
            v[:, c] *= -1
    proj = ml.pca_projection(z).toPandas().set_index("ticker").loc[pts["ticker"]]
    assert np.allclose(proj[["pca_1", "pca_2"]].to_numpy(), x @ v, atol=1e-9)


def test_forest_predictions_in_range_and_shap_is_additive(spark):
    rng = np.random.default_rng(1)
    rows = [(f"T{i}", "RATIO_YEAR", "2024-Năm", *[float(v) for v in rng.normal(size=5)]) for i in range(60)]
    df = spark.createDataFrame(rows, "ticker string, ratio_type string, report_period string, "
                               + ", ".join(f"{f} double" for f in FEATS))
    df = df.withColumn("net_income", F.col("roe_pct") * 3 + F.col("debt_to_equity") ** 2)
    model, scored = ml.profit_model(df)
    sc = scored.toPandas()
    assert sc["prediction"].between(sc["net_income"].min(), sc["net_income"].max()).all()
    shap = ml.shap_values(model, df).toPandas()
    total = shap.groupby("ticker").agg(c=("contribution", "sum"), b=("base", "first"))
    merged = total.join(sc.set_index("ticker"))
    assert np.allclose(merged["c"] + merged["b"], merged["prediction"], rtol=1e-6, atol=1e-6)
    imp = ml.shap_importance(ml.shap_values(model, df)).toPandas()
    assert list(imp["importance"]) == sorted(imp["importance"])
    assert set(imp["feature"].tail(2)) == {"roe_pct", "debt_to_equity"}
    small_model, small = ml.profit_model(df.limit(4))
    assert small_model is None and small.count() == 0


def test_isolation_flags_planted_outlier_with_exact_count(spark):
    z = ml.standardize_features(companies(spark, 40, outlier=True)).cache()
    out = ml.isolation_anomalies(z, 0.05).toPandas()
    assert out["is_anomaly"].sum() == round(41 * 0.05)
    assert out.sort_values("score").iloc[-1]["ticker"] == "ZZZ"
    assert bool(out.set_index("ticker").loc["ZZZ", "is_anomaly"])
    assert ml.isolation_anomalies(z.limit(5)).count() == 0
    with pytest.raises(ValueError):
        ml.isolation_anomalies(z, 0.5)


def test_credit_importances_sum_to_one(spark):
    snap = companies(spark, 40)
    imp = ml.credit_feature_importance(snap).toPandas()
    assert math.isclose(imp["importance"].sum(), 1.0, rel_tol=1e-9) and (imp["importance"] >= 0).all()
    assert ml.credit_feature_importance(snap.limit(10)).count() == 0


def test_exact_silhouette_is_the_same_in_many_reference_chunks(spark):
    z = ml.standardize_features(companies(spark)).cache()
    labels = ml.kmeans_clusters(z, 3).cache()
    points = z.join(labels, "ticker").cache()
    one = ml._silhouette_from(points, points, ml.Z_FEATURES).first()
    many = ml._silhouette_from(points, points, ml.Z_FEATURES, chunk_rows=7).first()
    assert one.n == many.n == 40 and math.isclose(one.score, many.score, rel_tol=1e-9)


def test_kmeans_gives_k_clusters_when_companies_share_profiles(spark):
    rows = [(f"T{i}", *[float(i % 2)] * 5) for i in range(6)]
    z = spark.createDataFrame(rows, "ticker string, " + ", ".join(f"z_{f} double" for f in FEATS))
    found = {r.ticker: r.cluster for r in ml.kmeans_clusters(z, 4).collect()}
    assert set(found.values()) == {"Cụm 1", "Cụm 2", "Cụm 3", "Cụm 4"} and len(found) == 6
    assert not {c for t, c in found.items() if int(t[1]) % 2} & {c for t, c in found.items() if not int(t[1]) % 2}


def test_tree_shap_equals_all_coalitions_and_takes_many_features():
    # node, value, weight, left, right, feature, threshold; feature 0 splits twice on one way
    nodes = pd.DataFrame([(0, 0.0, 10.0, 1, 2, 0, 5.0), (1, 0.0, 6.0, 3, 4, 13, 1.0), (2, 7.0, 4.0, -1, -1, -1, np.nan),
                          (3, 0.0, 4.0, 5, 6, 0, 2.0), (4, 2.0, 2.0, -1, -1, -1, np.nan), (5, 0.0, 3.0, 7, 8, 4, 0.0),
                          (6, -4.0, 1.0, -1, -1, -1, np.nan), (7, 1.0, 1.0, -1, -1, -1, np.nan), (8, 9.0, 2.0, -1, -1, -1, np.nan)],
                         columns=["node", "value", "weight", "left", "right", "feature", "threshold"])
    table = nodes.set_index("node")

    def expected(x, known, node=0):
        at = table.loc[node]
        if at.left < 0:
            return at.value
        if at.feature in known:
            return expected(x, known, at.left if x[int(at.feature)] <= at.threshold else at.right)
        return sum(table.loc[n].weight * expected(x, known, n) for n in (at.left, at.right)) / at.weight

    x = np.random.default_rng(3).uniform(-2, 8, (6, 20))
    phi, base = ml.tree_shap([ml.tree_leaves(nodes)], x)
    used = (0, 4, 13)
    for row, got in zip(x, phi):
        want = np.zeros(20)
        for order in itertools.permutations(used):
            for i, f in enumerate(order):
                want[f] += (expected(row, order[:i + 1]) - expected(row, order[:i])) / 6
        assert np.allclose(got, want) and math.isclose(base + got.sum(), expected(row, used))
