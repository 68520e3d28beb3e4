"""Machine learning over company ratio profiles: scaling, clustering, projection,
forests with exact Tree SHAP explanations, and isolation-forest anomalies.

Inputs are per-company feature rows (one row per ticker) or per-period rows.
Spark does the data work: moments and covariances are aggregates, k-means and
random forests are MLlib, explanations, silhouettes and anomaly scores run in
``mapInPandas`` over Arrow batches against broadcast tables. What reaches the
driver is bounded: model parameters (centroids, a 5 × 5 covariance, tree node
tables) and one-row statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.operators.corporate import FEATURES
from finlake.session import new_output_dir, stored

SEED = 42
Z_FEATURES = tuple(f"z_{f}" for f in FEATURES)
SILHOUETTE_BLOCK = 8_192  # companies on either side of a tile of distances
FOREST_PARTS = 16


# ---------------------------------------------------------------- scaling


def standardize_features(snapshot: DataFrame, features: Sequence[str] = FEATURES,
                         min_rows: int = 3) -> DataFrame:
    """z = (x − mean) / population std across companies (x − mean when the std is 0).

    The moments are one aggregate row joined back on a constant key (a one-row
    broadcast). Fewer than ``min_rows`` companies give no rows.
    """
    stats = snapshot.agg(F.count(F.lit(1)).alias("_n"),
                         *[F.avg(f).alias(f"_m_{f}") for f in features],
                         *[F.stddev_pop(f).alias(f"_s_{f}") for f in features]).withColumn("_k", F.lit(1))
    joined = snapshot.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k")
    zs = []
    for f in features:
        centred = F.col(f) - F.col(f"_m_{f}")
        sd = F.col(f"_s_{f}")
        zs.append(F.when(sd == 0, centred).otherwise(centred / sd).alias(f"z_{f}"))
    return joined.filter(F.col("_n") >= min_rows).select("ticker", *zs)


def _assembled(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


# ---------------------------------------------------------------- k-means


def kmeans_clusters(z: DataFrame, k: int = 3, cols: Sequence[str] = Z_FEATURES,
                    seed: int = SEED) -> DataFrame:
    """k-means labels 'Cụm 1'..'Cụm k', numbered by ascending mean z_roe_pct then z_roa_pct.

    k is capped at n − 1; fewer than 3 companies give no rows. Lloyd iterations
    run to a fixed point (tolerance 0), so every company is nearest its own
    cluster mean. With fewer than k different profiles, companies that share one
    are put in clusters of their own until there are k.
    """
    if not 2 <= k <= 6:
        raise ValueError("k must lie in 2..6")
    n = z.count()
    if n < 3:
        return z.sparkSession.createDataFrame([], "ticker string, cluster string")
    k = min(k, n - 1)
    data = stored(_assembled(z, cols))
    profiles = min(k, z.select(*cols).distinct().limit(k).count())
    for attempt in range(10):  # an unlucky start can leave a cluster empty
        model = KMeans(k=k, seed=seed + attempt, maxIter=300, tol=0.0, featuresCol="features",
                       predictionCol="_c").fit(data)
        labelled = model.transform(data).select("ticker", "_c", *cols)
        firsts = [r["first"] for r in labelled.groupBy("_c").agg(F.min("ticker").alias("first")).collect()]
        if len(firsts) >= profiles:
            break
    if len(firsts) < k:
        spare = labelled.filter(~F.col("ticker").isin(firsts)).orderBy("ticker").limit(k - len(firsts)).collect()
        own = F.col("_c")
        for i, r in enumerate(spare):
            own = F.when(F.col("ticker") == r["ticker"], k + i).otherwise(own)
        labelled = labelled.withColumn("_c", own)
    order = (labelled.groupBy("_c").agg(F.avg(cols[0]).alias("_a"), F.avg(cols[1]).alias("_b"))
             .withColumn("_rank", F.row_number().over(Window.orderBy("_a", "_b", "_c"))))
    return (labelled.join(F.broadcast(order.select("_c", "_rank")), "_c")
            .select("ticker", F.concat(F.lit("Cụm "), F.col("_rank").cast("string")).alias("cluster")))


# ---------------------------------------------------------------- silhouette


def _tile_sums(cols: Sequence[str], chunk: int = 256):
    """For a tile of points and members: per point and cluster, the sum of distances and the members counted.

    A point never counts itself. Memory stays at ``chunk`` points × the tile's members.
    """
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.assign(code=pd.factorize(tile["ticker"])[0])
        points, members = tile[tile["scored"]], tile[~tile["scored"]]
        at, labels = pd.factorize(members["cluster"])
        member_of = np.eye(len(labels))[at]
        there = members[list(cols)].to_numpy(dtype=float)
        found = [pd.DataFrame({"ticker": [], "label": [], "sum_d": [], "n": []})]
        for start in range(0, len(points) if len(members) else 0, chunk):
            part = points.iloc[start:start + chunk]
            here = part[list(cols)].to_numpy(dtype=float)
            squares = (here ** 2).sum(axis=1)[:, None] + (there ** 2).sum(axis=1) - 2.0 * here @ there.T
            other = part["code"].to_numpy()[:, None] != members["code"].to_numpy()
            found.append(pd.DataFrame({
                "ticker": np.repeat(part["ticker"].to_numpy(), len(labels)), "label": np.tile(labels, len(part)),
                "sum_d": (np.sqrt(np.maximum(squares, 0.0)) * other @ member_of).ravel(),
                "n": (other.astype(float) @ member_of).ravel()}))
        return pd.concat(found[1:] or found, ignore_index=True)
    return run


def _silhouette_from(points: DataFrame, reference: DataFrame, cols: Sequence[str],
                     chunk_rows: int = SILHOUETTE_BLOCK) -> DataFrame:
    """Mean silhouette of ``points`` against ``reference`` members, exact for that reference.

    Both sides fall into blocks of about ``chunk_rows`` by a hash, and each pair of
    blocks is one group whose distances are summed on an executor. Spark adds the
    sums of all tiles; no pair of companies ever becomes a row.
    """
    pts = points.select("ticker", "cluster", *cols)
    blocks = [max(1, math.ceil(df.count() / chunk_rows)) for df in (points, reference)]

    def side(df: DataFrame, own: int, scored: bool) -> DataFrame:
        return df.select("ticker", "cluster", *cols, F.lit(scored).alias("scored"),
                         F.pmod(F.xxhash64("ticker"), F.lit(blocks[own])).alias(f"block{own}"),
                         F.explode(F.expr(f"sequence(0L, {blocks[1 - own] - 1}L)")).alias(f"block{1 - own}"))

    partials = (side(pts, 0, True).unionByName(side(reference, 1, False)).groupBy("block0", "block1")
                .applyInPandas(_tile_sums(cols), "ticker string, label string, sum_d double, n double"))
    totals = partials.groupBy("ticker", "label").agg(F.sum("sum_d").alias("sum_d"), F.sum("n").alias("n"))
    mean = F.when(F.col("n") > 0, F.col("sum_d") / F.col("n"))
    per = (totals.join(pts.select("ticker", "cluster"), "ticker")
                 .groupBy("ticker").agg(
                     F.max(F.when(F.col("label") == F.col("cluster"), mean)).alias("a"),
                     F.max(F.when(F.col("label") == F.col("cluster"), F.col("n"))).alias("n_same"),
                     F.min(F.when(F.col("label") != F.col("cluster"), mean)).alias("b")))
    top = F.greatest(F.col("a"), F.col("b"))
    s = F.when((F.col("n_same") > 0) & F.col("b").isNotNull() & (top > 0),
               (F.col("b") - F.col("a")) / top).otherwise(F.lit(0.0))
    return per.agg(F.avg(s).alias("score"), F.count(F.lit(1)).alias("n"))


def silhouette(z: DataFrame, clusters: DataFrame, cols: Sequence[str] = Z_FEATURES) -> DataFrame:
    """Mean Euclidean silhouette of the clustering (0 when n ≤ 3), with n; exact at any size."""
    spark = z.sparkSession
    points = stored(z.join(clusters, "ticker"))
    n = points.count()
    if n <= 3:
        return spark.createDataFrame([(0.0, n)], "score double, n bigint")
    return _silhouette_from(points, points, cols)


def silhouette_approx(z: DataFrame, clusters: DataFrame, cols: Sequence[str] = Z_FEATURES,
                      sample_size: int = 2000, reference_size: int = 5000, seed: int = SEED) -> DataFrame:
    """The silhouette estimated from a uniform sample of companies.

    Up to ``sample_size`` companies are scored against a uniform reference
    sample of up to ``reference_size`` members (both chosen by a seeded hash,
    so the estimate does not depend on partitioning). With fewer companies the
    score is exact.
    """
    spark = z.sparkSession
    points = stored(z.join(clusters, "ticker").withColumn("_h", F.xxhash64(F.lit(seed), F.col("ticker"))))
    n = points.count()
    if n <= 3:
        return spark.createDataFrame([(0.0, n)], "score double, n bigint")
    scored = points.orderBy("_h").limit(sample_size)
    reference = (points.withColumn("_h2", F.xxhash64(F.lit(seed + 1), F.col("ticker")))
                 .orderBy("_h2").limit(reference_size))
    return _silhouette_from(scored, reference, cols, chunk_rows=max(reference_size, 1))


# ---------------------------------------------------------------- PCA


def principal_axes(z: DataFrame, cols: Sequence[str] = Z_FEATURES, k: int = 2) -> np.ndarray:
    """Unit eigenvectors of the covariance for the k largest eigenvalues, as columns.

    The covariance is one aggregate row (d × d products). Each sign is fixed so
    the entry of largest absolute value is positive.
    """
    d = len(cols)
    means = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    prods = [F.avg(F.col(a) * F.col(b)).alias(f"p{i}_{j}")
             for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = z.agg(*means, *prods).first()
    m = np.array([row[f"m{i}"] or 0.0 for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = (row[f"p{i}_{j}"] or 0.0) - m[i] * m[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    axes = vecs[:, order]
    for c in range(axes.shape[1]):
        if axes[np.argmax(np.abs(axes[:, c])), c] < 0:
            axes[:, c] = -axes[:, c]
    return axes


def pca_projection(z: DataFrame, cols: Sequence[str] = Z_FEATURES) -> DataFrame:
    """Companies projected on the first two principal components (column arithmetic)."""
    if z.limit(1).count() == 0:
        return z.select("ticker", F.lit(None).cast("double").alias("pca_1"),
                        F.lit(None).cast("double").alias("pca_2"))
    axes = principal_axes(z, cols)
    proj = []
    for c in range(2):
        expr = F.lit(0.0)
        for i, name in enumerate(cols):
            expr = expr + F.col(name) * F.lit(float(axes[i, c]))
        proj.append(expr.alias(f"pca_{c + 1}"))
    return z.select("ticker", *proj)


# ---------------------------------------------------------------- forests


def fit_profit_forest(rows: DataFrame, features: Sequence[str] = FEATURES, label: str = "net_income",
                      seed: int = SEED):
    """100-tree regression forest of depth ≤ 5 considering every feature at each split."""
    data = _assembled(rows, features)
    rf = RandomForestRegressor(numTrees=100, maxDepth=5, featureSubsetStrategy="all", seed=seed,
                               labelCol=label, featuresCol="features", predictionCol="prediction")
    return rf.fit(data)


def complete_rows(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return rows.filter(cond)


def profit_model(attached: DataFrame, features: Sequence[str] = FEATURES, min_rows: int = 5,
                 keys: Sequence[str] = ("ticker", "ratio_type", "report_period")):
    """(model, scored training rows) of the profit forest; (None, empty rows) below ``min_rows``."""
    # A fixed layout of the rows, whatever the session's settings: the forest samples by partition.
    rows = complete_rows(attached, features)
    rows = stored(rows.repartition(FOREST_PARTS, "ticker").sortWithinPartitions(*rows.columns))
    out_cols = [*keys, "net_income"]
    if rows.count() < min_rows:
        empty = rows.select(*out_cols, F.lit(None).cast("double").alias("prediction")).limit(0)
        return None, empty
    model = fit_profit_forest(rows, features)
    scored = model.transform(_assembled(rows, features)).select(*out_cols, "prediction")
    return model, scored


def forest_nodes(model, spark: SparkSession) -> pd.DataFrame:
    """The forest's node table (tree, node, split feature, threshold, children, weight, value).

    Written by MLlib's own model writer to the shared working folder and read
    back; its size is bounded by trees × 2^(depth+1) nodes.
    """
    path = new_output_dir(spark, "forest")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"),
        F.col("nodeData.prediction").alias("value"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("weight"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"))
    return nodes.toPandas()


# A leaf's value and, per feature that splits on the way to it, the share of the
# training weight that follows these splits and the values (above, up to) that do.
Leaf = tuple[float, dict[int, tuple[float, float, float]]]


def tree_leaves(nodes: pd.DataFrame) -> list[Leaf]:
    """The leaves of one tree's node table."""
    rows = {int(r.node): r for r in nodes.itertuples(index=False)}
    found, waiting = [], [(rows[0], {})]
    while waiting:
        node, way = waiting.pop()
        if node.left < 0:
            found.append((float(node.value), way))
            continue
        left, right, f = rows[int(node.left)], rows[int(node.right)], int(node.feature)
        share, above, upto = way.get(f, (1.0, -math.inf, math.inf))
        part = left.weight / (left.weight + right.weight)
        waiting.append((left, way | {f: (share * part, above, min(upto, node.threshold))}))
        waiting.append((right, way | {f: (share * (1 - part), max(above, node.threshold), upto)}))
    return found


def tree_shap(trees: Sequence[Sequence[Leaf]], x: np.ndarray) -> tuple[np.ndarray, float]:
    """Exact path-dependent Shapley values averaged over trees, and the base value.

    A leaf adds value × the product over its features of 1 or 0 (known: does the row
    follow?) or the training share (unknown). The Shapley value of such a product is
    the integral over t in 0..1 of the other features' factors, each known with
    chance t. It is a polynomial in t, so Gauss-Legendre points give it exactly, and
    the work grows with the features on a path, not with their subsets.
    """
    phi, base = np.zeros(x.shape), 0.0
    for value, way in (leaf for tree in trees for leaf in tree):
        features = list(way)
        share, above, upto = np.array(list(way.values()), dtype=float).reshape(-1, 3).T
        base += value * share.prod()
        follows = (x[:, features] > above) & (x[:, features] <= upto)
        for t, weight in zip(*np.polynomial.legendre.leggauss(len(features) // 2 + 1)):
            t = (t + 1) / 2
            factors = (1 - t) * share + t * follows
            others = factors.prod(axis=1, keepdims=True) / factors
            phi[:, features] += weight / 2 * value * (follows - share) * others
    return phi / len(trees), base / len(trees)


def shap_values(model, rows: DataFrame, features: Sequence[str] = FEATURES,
                keys: Sequence[str] = ("ticker", "ratio_type", "report_period")) -> DataFrame:
    """Per training row and feature, its exact Tree SHAP contribution and the forest's base value.

    The node table is collected once (bounded by the forest size) and captured
    by the scoring function; rows are scored in Arrow batches on executors.
    """
    spark = rows.sparkSession
    nodes = forest_nodes(model, spark)
    trees = [tree_leaves(own) for _, own in nodes.groupby("tree")]
    feats = list(features)
    key_cols = list(keys)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feats].to_numpy(dtype=float)
            phi, base = tree_shap(trees, x)
            out = []
            for j, f in enumerate(feats):
                part = pdf[key_cols].copy()
                part["feature"] = f
                part["contribution"] = phi[:, j]
                part["base"] = base
                out.append(part)
            yield pd.concat(out, ignore_index=True)

    schema = ", ".join(f"{k} string" for k in key_cols) + ", feature string, contribution double, base double"
    return complete_rows(rows, features).select(*key_cols, *feats).mapInPandas(score, schema)


def shap_importance(shap: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature, ascending."""
    return (shap.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("importance"))
                .orderBy("importance", "feature"))


def credit_label(roe: str = "roe_pct", de: str = "debt_to_equity") -> F.Column:
    r = F.col(roe)
    scaled = F.when((r >= -1) & (r <= 1), r * 100).otherwise(r)
    return ((scaled > 12) & (F.col(de) < 2)).cast("double")


def credit_feature_importance(snapshot: DataFrame, features: Sequence[str] = FEATURES,
                              min_rows: int = 11, seed: int = SEED) -> DataFrame:
    """Impurity importances of a 100-tree classifier of the good-credit label."""
    spark = snapshot.sparkSession
    data = stored(_assembled(snapshot.withColumn("label", credit_label()), features))
    if data.count() < min_rows:
        return spark.createDataFrame([], "feature string, importance double")
    model = RandomForestClassifier(numTrees=100, maxDepth=30, seed=seed, featureSubsetStrategy="all",
                                   labelCol="label", featuresCol="features").fit(data)
    imp = model.featureImportances.toArray()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)],
                                 "feature string, importance double")


# ---------------------------------------------------------------- isolation forest


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow_tree(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """Nodes (id, feature, split, left, right, size) of one isolation tree."""
    nodes: list[tuple] = []

    def grow(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append(None)
        pts = x[idx]
        spread = pts.max(axis=0) - pts.min(axis=0) if len(idx) else np.zeros(x.shape[1])
        usable = np.flatnonzero(spread > 0)
        if depth >= limit or len(idx) <= 1 or usable.size == 0:
            nodes[me] = (me, -1, 0.0, -1, -1, len(idx))
            return me
        f = int(rng.choice(usable))
        lo, hi = pts[:, f].min(), pts[:, f].max()
        split = float(rng.uniform(lo, hi))
        left = grow(idx[pts[:, f] < split], depth + 1)
        right = grow(idx[pts[:, f] >= split], depth + 1)
        nodes[me] = (me, f, split, left, right, len(idx))
        return me

    grow(np.arange(x.shape[0]), 0)
    return nodes


def isolation_forest(z: DataFrame, cols: Sequence[str] = Z_FEATURES, trees: int = 100,
                     max_samples: int = 256, seed: int = SEED) -> tuple[pd.DataFrame, int]:
    """Grow the trees on executors: each tree takes its own seeded-hash sample of companies.

    Returns the node table (bounded by trees × 2 × sample size) and the sample size.
    """
    n = z.count()
    psi = min(max_samples, n)
    limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    # Each company gets one seeded-hash rank per tree; the psi lowest form that tree's sample.
    # About 4 * psi companies lie below the bound, and only these are sorted.
    bound = min(-2 ** 63 + 2 ** 64 * 4 * psi // max(n, 1), 2 ** 63 - 1)
    ranked = (z.select("ticker", *cols)
              .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
              .withColumn("_h", F.xxhash64(F.lit(seed), F.col("tree"), F.col("ticker")))
              .where(F.col("_h") <= bound))
    w = Window.partitionBy("tree").orderBy("_h", "ticker")
    sample = ranked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi)
    feats = list(cols)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["_h", "ticker"])
        rng = np.random.default_rng([seed, t])
        nodes = _grow_tree(pdf[feats].to_numpy(dtype=float), rng, limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "split", "left", "right", "size"])
        out.insert(0, "tree", t)
        return out

    schema = "tree int, node int, feature int, split double, left int, right int, size long"
    node_table = sample.groupBy("tree").applyInPandas(build, schema).toPandas()
    return node_table, psi


def isolation_scores(z: DataFrame, node_table: pd.DataFrame, psi: int,
                     cols: Sequence[str] = Z_FEATURES) -> DataFrame:
    """Anomaly score 2^(−E[h(x)] / c(psi)) per company, scored in Arrow batches."""
    feats = list(cols)
    tables = {t: g.sort_values("node").reset_index(drop=True) for t, g in node_table.groupby("tree")}
    norm = average_path(psi)

    def path_length(tree: pd.DataFrame, x: np.ndarray) -> np.ndarray:
        """Path lengths of all rows at once, one tree level per step."""
        feat, split = tree["feature"].to_numpy(), tree["split"].to_numpy()
        left, right = tree["left"].to_numpy(), tree["right"].to_numpy()
        leaf_adjust = np.array([average_path(n) for n in tree["size"].to_numpy()])
        node = np.zeros(x.shape[0], dtype=int)
        depth = np.zeros(x.shape[0])
        rows = np.arange(x.shape[0])
        active = feat[node] >= 0
        while active.any():
            idx = rows[active]
            f = feat[node[idx]]
            go_left = x[idx, f] < split[node[idx]]
            node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
            depth[idx] += 1
            active = feat[node] >= 0
        return depth + leaf_adjust[node]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            mean_h = np.mean([path_length(t, x) for t in tables.values()], axis=0) if tables else 0.0
            s = np.power(2.0, -mean_h / norm) if norm > 0 else np.full(len(pdf), 0.5)
            yield pdf.assign(score=s)

    schema = "ticker string, " + ", ".join(f"{c} double" for c in feats) + ", score double"
    return z.select("ticker", *feats).mapInPandas(score, schema)


def isolation_anomalies(z: DataFrame, contamination: float = 0.05, cols: Sequence[str] = Z_FEATURES,
                        min_rows: int = 6) -> DataFrame:
    """Isolation-forest scores; the round(n × contamination) highest (at least 1) are flagged."""
    if not 0.01 <= contamination <= 0.15:
        raise ValueError("contamination must lie in 0.01..0.15")
    n = z.count()
    out_schema = "ticker string, score double, is_anomaly boolean, " + ", ".join(f"{c} double" for c in cols)
    if n < min_rows:
        return z.sparkSession.createDataFrame([], out_schema)
    nodes, psi = isolation_forest(z, cols)
    scored = stored(isolation_scores(z, nodes, psi, cols))
    k = max(1, int(math.floor(n * contamination + 0.5)))
    top = scored.orderBy(F.col("score").desc(), F.col("ticker")).limit(k).select(
        "ticker", F.lit(True).alias("_flag"))
    return scored.join(top, "ticker", "left").select(
        "ticker", "score", F.coalesce(F.col("_flag"), F.lit(False)).alias("is_anomaly"), *cols)
