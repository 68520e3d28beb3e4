"""Gold values worked out by hand, and jobs that run again over changed or partial input."""

import pytest
from pyspark.sql import functions as F

from finlake.operators import ml, statements, universe
from finlake.plans import jobs
from finlake.plans import statements as plans
from finlake.sources import sinks


def _lines(spark, rows):
    """Silver statement lines of one invented company and year."""
    return spark.createDataFrame(
        [("AAA", "year", "2024-Năm", item, code, value) for item, code, value in rows],
        "ticker string, period string, report_period string, item string, item_id string, value double")


def test_gold_ratios_by_hand(spark):
    silver = _lines(spark, [
        ("Doanh thu thuần", "x", 200.0), ("Khác", "10", 150.0), ("Lợi nhuận gộp", "20", 50.0),
        ("Lợi nhuận sau thuế", "60", 25.0), ("TỔNG TÀI SẢN", "270", 400.0), ("Nợ phải trả", "300", 150.0),
        ("Vốn chủ sở hữu", "400", 250.0)])
    row = statements.gold_ratios(silver).first()
    assert (row.net_revenue, row.total_assets, row.total_equity) == (200.0, 400.0, 250.0)
    assert (row.roe_pct, row.roa_pct, row.debt_to_equity) == (10.0, 6.25, 0.6)
    assert (row.gross_margin_pct, row.net_margin_pct) == (25.0, 12.5)


def test_gold_ratios_without_divisor_or_measures(spark):
    row = statements.gold_ratios(_lines(spark, [("a", "270", 5.0), ("b", "400", 0.0), ("c", "60", 1.0)])).first()
    assert row.roe_pct is None and row.net_revenue is None and row.roa_pct == 20.0
    assert statements.gold_ratios(_lines(spark, [("b", "400", 3.0)])).count() == 0


def test_result_follows_changed_input(spark, sf0001, tmp_path):
    payloads = spark.read.parquet(f"{sf0001}/statement_payloads.parquet")
    some = payloads.select("ticker").distinct().orderBy("ticker").limit(2)
    target = str(tmp_path / "statement_payloads.parquet")
    payloads.join(some, "ticker").write.parquet(target)
    few = plans.build_gold_ratios(spark, str(tmp_path)).select("ticker").distinct().count()
    payloads.write.mode("overwrite").parquet(target)
    assert plans.build_gold_ratios(spark, str(tmp_path)).select("ticker").distinct().count() > few


def test_partial_bronze_batches_keep_other_requests(spark, tmp_path):
    rows = lambda *x: spark.createDataFrame(x, "ticker string, value int, day string")
    write = lambda df: sinks.write_requests(df, str(tmp_path / "bronze"), ["day"], ["ticker"])
    write(rows(("AAA", 1, "d1"), ("AAA", 2, "d2")))
    write(rows(("BBB", 3, "d1")))
    write(rows(("AAA", 4, "d1"), ("AAA", 5, "d1")))
    found = spark.read.parquet(str(tmp_path / "bronze")).select("ticker", "value", "day").collect()
    assert sorted(map(tuple, found)) == [("AAA", 2, "d2"), ("AAA", 4, "d1"), ("AAA", 5, "d1"), ("BBB", 3, "d1")]


def test_first_upsert_batch_is_checked_and_file_roots_work(spark, tmp_path):
    batch = spark.createDataFrame([(1, "a"), (1, "b")], "id int, name string")
    root = f"file:{tmp_path}/table"
    with pytest.raises(universe.DuplicateBatchKeyError):
        jobs.upsert_snapshot(spark, root, batch, ["id"])
    jobs.upsert_snapshot(spark, root, batch.limit(1), ["id"])
    path, _ = jobs.upsert_snapshot(spark, root, batch.limit(1).withColumn("id", F.lit(2)), ["id"])
    assert spark.read.parquet(path).count() == 2


def test_profit_forest_does_not_depend_on_shuffle_settings(spark):
    rows = spark.range(300).selectExpr(
        "concat('T', id % 60) AS ticker", "'RATIO_YEAR' AS ratio_type", "cast(2000 + id div 60 AS string) AS report_period",
        *[f"cast(pmod(hash(id, {k}), 1000) AS double) AS {name}" for k, name in enumerate(ml.FEATURES)],
        "cast(pmod(hash(id, 99), 1000) AS double) AS net_income")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        scored = ml.profit_model(rows.repartition(int(parts)))[1]
        found.append(sorted(map(tuple, scored.select("ticker", "report_period", "prediction").collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
