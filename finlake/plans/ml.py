"""Plans for clustering, projection, profit models, explanations and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlake.operators import ml
from finlake.plans.analytics import attached, features
from finlake.session import stored


def standardized(spark: SparkSession, base: str) -> DataFrame:
    return ml.standardize_features(features(spark, base))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Ratio features standardized across companies."""
    return standardized(spark, base)


def kmeans_clusters(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """k-means clusters of companies' standardized ratio profiles."""
    return ml.kmeans_clusters(stored(standardized(spark, base)), k)


def _z_and_clusters(spark: SparkSession, base: str, k: int = 3):
    z = stored(standardized(spark, base))
    return z, stored(ml.kmeans_clusters(z, k))


def silhouette(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Mean silhouette of the company clustering."""
    z, clusters = _z_and_clusters(spark, base, k)
    return ml.silhouette(z, clusters)


def silhouette_approx(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Sample-based estimate of the silhouette for large markets."""
    z, clusters = _z_and_clusters(spark, base, k)
    return ml.silhouette_approx(z, clusters)


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """Companies on the first two principal components."""
    return ml.pca_projection(stored(standardized(spark, base)))


def _profit(spark: SparkSession, base: str):
    rows = stored(attached(spark, base))
    model, scored = ml.profit_model(rows)
    return rows, model, scored


def profit_model(spark: SparkSession, base: str) -> DataFrame:
    """Random-forest predictions of net income for every complete ratio row."""
    _, _, scored = _profit(spark, base)
    return scored


def shap_values(spark: SparkSession, base: str) -> DataFrame:
    """Per-feature Tree SHAP contributions of every profit prediction."""
    rows, model, scored = _profit(spark, base)
    if model is None:
        return spark.createDataFrame([], "ticker string, ratio_type string, report_period string, "
                                         "feature string, contribution double, base double")
    return ml.shap_values(model, rows)


def shap_importance(spark: SparkSession, base: str) -> DataFrame:
    """Features ranked by mean absolute contribution."""
    return ml.shap_importance(shap_values(spark, base))


def isolation_anomalies(spark: SparkSession, base: str, contamination: float = 0.05) -> DataFrame:
    """Companies whose standardized ratio profile is easy to isolate."""
    return ml.isolation_anomalies(stored(standardized(spark, base)), contamination)


def credit_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Random-forest importance of each feature for the good-credit label."""
    return ml.credit_feature_importance(features(spark, base))




_Z = ("CASE WHEN stddev_pop({f}) OVER () = 0 THEN {f} - avg({f}) OVER () "
      "ELSE ({f} - avg({f}) OVER ()) / stddev_pop({f}) OVER () END AS z_{f}")
