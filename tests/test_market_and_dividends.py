"""Dividends, market comparisons, merged listings and streamed ratios, by hand-worked rows.

All tickers, prices and announcements here are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from finlake.operators import market, quality, statements
from finlake.operators import universe as u
from finlake.plans import universe as universe_plans
from finlake.session import new_output_dir
from finlake.streaming import gold_ratios

BARS = "ticker string, retrieved_at string, time timestamp_ntz, close double"
EVENTS = "event_id long, ticker string, event_type string, ex_date date, announced_at timestamp, terms string"


def announcement(per_share, note="None"):
    return f"{{'cash': {{'per_share': {per_share}, 'currency': 'VND'}}, 'record_date': None, 'payment_date': '2024-03-01', 'interim': True, 'note': {note}}}"


def events(spark):
    seen = datetime(2024, 1, 1)
    return spark.createDataFrame([
        (1, "AAA", "cash_dividend", date(2024, 1, 4), seen, announcement(1000.0)),
        (2, "AAA", "cash_dividend", date(2024, 1, 4), seen + timedelta(1), announcement(2000, "\"it's 'final'\"")),
        (3, "AAA", "cash_dividend", date(2024, 1, 4), seen + timedelta(2), announcement(9)[:40]),  # cut off
        (4, "AAA", "cash_dividend", date(2024, 1, 6), seen, announcement(500)),
        (5, "BBB", "cash_dividend", date(2024, 1, 4), seen, None),
        (6, "BBB", "cash_dividend", date(2024, 1, 2), seen, announcement("'7'")),
        (7, "BBB", "shareholder_meeting", date(2024, 1, 5), seen, "{'place': 'x', 'online': False}")], EVENTS)


GOLD = "ticker string, period string, report_period string, roe_pct double, roa_pct double, debt_to_equity double, gross_margin_pct double, net_margin_pct double"


def test_peers_share_ranks_and_an_even_sector_has_a_mean_median(spark):
    rows = [(t, "year", p, roe, None, None, None, None) for t, p, roe in [
        ("A", "2023-Năm", 99.0), ("A", "2024-Q1", 5.0), ("B", "2024-Năm", 7.0), ("C", "2024-Năm", 7.0), ("D", "2024-Năm", 1.0), ("E", "2024-Năm", 3.0), ("F", "2024-Năm", None)]]
    dim = spark.createDataFrame([(t, "banks") for t in "ABCDF"] + [("E", None)], "ticker string, sector_level1 string")
    found = {r.ticker: (r.metric, r.sector, r.value, r.sector_median, r.position, r.peers) for r in market.sector_peer_ranks(spark.createDataFrame(rows, GOLD), dim).collect()}
    assert found == {"A": ("roe_pct", "banks", 5.0, 6.0, 3, 4), "B": ("roe_pct", "banks", 7.0, 6.0, 1, 4), "C": ("roe_pct", "banks", 7.0, 6.0, 1, 4),
                     "D": ("roe_pct", "banks", 1.0, 6.0, 4, 4), "E": ("roe_pct", market.NO_SECTOR, 3.0, 3.0, 1, 1)}


def test_backtest_groups_reports_with_the_following_year(spark):
    gold = [(t, "year", "2022-Năm", roe, None, None, None, None) for t, roe in zip("ABCDEFG", [5.0, 1.0, 1.0, 9.0, 7.0, 3.0, 50.0])]
    gold += [("A", "year", "2023-Năm", 5.0, None, None, None, None), ("A", "quarter", "2022-Q4", 5.0, None, None, None, None)]
    first, last = datetime(2023, 4, 1), datetime(2024, 3, 31)
    prices = [(t, d, c) for n, t in enumerate("ABCDEF") for d, c in [
        (first - timedelta(1), 1000.0), (first, 10.0), (first + timedelta(9), None), (last - timedelta(1), 10.0 + n), (last, 0.0), (last + timedelta(1), 1000.0)]]
    prices += [("G", first, 10.0), ("G", last, 0.0)]  # one positive close only
    found = market.roe_backtest(spark.createDataFrame(gold, GOLD), spark.createDataFrame(prices, "ticker string, time timestamp_ntz, close double"))
    rows = {r.roe_group: (r.fiscal_year, r.companies, r.mean_roe, r.mean_return) for r in found.collect()}
    near = lambda x: pytest.approx(x)
    # by return on equity: B, C, F, A, E, D; the first two share the lowest fifth
    assert rows == {1: (2022, 2, 1.0, near(0.15)), 2: (2022, 1, 3.0, near(0.5)), 3: (2022, 1, 5.0, near(0.0)),
                    4: (2022, 1, 7.0, near(0.4)), 5: (2022, 1, 9.0, near(0.3))}


@pytest.mark.parametrize("block", [256, 4])
def test_correlations_equal_those_of_each_pair(spark, monkeypatch, block):
    monkeypatch.setattr(market, "BLOCK_COMPANIES", block)
    rng, start = random.Random(3), datetime(2024, 1, 1)
    own = {f"T{n}": {d: rng.gauss(0, 0.01) for d in rng.sample(range(40), rng.randrange(1, 40))} for n in range(9)}
    own |= {"FLAT": {d: 0.0 for d in range(30)}, "SAME": {d: 0.013 if d < 20 else d / 100 for d in range(25)}, "UP": {d: d / 70 for d in range(20)}, "TWIN": {d: d / 70 for d in range(20)}}
    rows = [(t, start + timedelta(d), r) for t, days in own.items() for d, r in days.items()] + [("T0", start + timedelta(99), None)]
    expected = {}
    for a in own:
        for b in own:
            both = sorted(own[a].keys() & own[b].keys())
            if a < b and len(both) > 1:
                x, y = ([own[t][d] for d in both] for t in (a, b))
                constant = len(set(x)) == 1 or len(set(y)) == 1
                expected[a, b] = (len(both), None if constant else pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9))
    found = market.return_correlations(spark.createDataFrame(rows, "ticker string, time timestamp_ntz, daily_return double"))
    assert {(r.ticker_a, r.ticker_b): (r.n_days, r.correlation) for r in found.collect()} == expected


def test_correlated_blocks_spread_over_more_tasks_as_they_grow(spark, monkeypatch):
    """Else each task sorts a number of groups that grows with the square of the companies."""
    monkeypatch.setattr(market, "BLOCK_COMPANIES", 1)
    rows = [(f"T{n}", datetime(2024, 1, day), 0.01 * (n * day % 7)) for n in range(12) for day in range(1, 9)]
    found = market.return_correlations(spark.createDataFrame(rows, "ticker string, time timestamp_ntz, daily_return double"))
    tasks = found.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in tasks) == 66 and len(tasks) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_merged_universe_takes_each_field_from_the_newest_row_that_knows_it(spark):
    at = lambda d: datetime(2026, 6, d)
    rows = [(" feed_a ", " aaa", "HNXIndex", "Old name", "vn01 ", date(2020, 5, 1), at(1), 1), ("feed_a", "AAA", "HNX", "nan", None, date(2021, 1, 1), at(3), 2),
            ("feed_b", "AAA", "HNX", " New name\t", " ", None, at(2), 3), ("feed_b", "AAA", "HNX", "Tie", None, None, at(2), 2),
            (" ", "AAA", "HNX", "No source", None, date(1999, 1, 1), at(9), 4), ("feed_a", "AAA", "HSX", "No exchange", None, None, at(9), 5),
            ("feed_a", "BBB", "hose", None, None, None, at(5), 6)]
    feed = spark.createDataFrame(rows, u.LISTING_FIELDS)
    overview = spark.createDataFrame([("AAA", "2026-06-02T00:00:00+00:00", "hnx", "Profile"), ("CCC", "2026-06-04T23:30:00+00:00", "UPCOM", None)],
                                     "ticker string, retrieved_at string, exchange_kbs string, organ_name_vci string")
    merged = u.merged_universe(feed.unionByName(u.profiles_as_listings(overview), allowMissingColumns=True))
    found = {r.ticker: tuple(r)[2:] for r in merged.collect()}
    assert found == {"AAA": ("HNX", "New name", "VN01", date(2020, 5, 1), 3), "BBB": ("HOSE", "BBB", None, date(2026, 6, 5), 1),
                     "CCC": ("UPCOM", "CCC", None, date(2026, 6, 4), 1)}


def test_a_source_that_fails_while_being_read_is_reported_and_skipped(spark, sf0001, tmp_path, caplog):
    good = spark.range(3)
    broken = good.selectExpr("assert_true(id < 2, 'damaged row') AS ok", "id")  # opens well, fails at its last row
    found, failed = u.read_sources([("good", lambda: good), ("broken", lambda: broken), ("absent", lambda: spark.read.parquet(str(tmp_path / "none")))])
    assert list(found) == ["good"] and found["good"].count() == 3
    assert list(failed) == ["broken", "absent"] and "broken" in caplog.text
    spark.read.parquet(f"{sf0001}/listing_feed.parquet").write.parquet(f"{tmp_path}/listing_feed.parquet")
    alone = universe_plans.merged_universe(spark, str(tmp_path))  # without the profiles
    assert 0 < alone.count() <= universe_plans.merged_universe(spark, sf0001).count()


def test_completeness_counts_every_table_whatever_its_ticker_column(spark):
    tables = {"listings": spark.createDataFrame([("aaa ",), ("AAA",), (None,), (" ",)], "` Symbol` string"),
              "prices": spark.createDataFrame([("AAA", "x"), ("CAAA0001", "y")], "Ticker string, code string")}
    found = sorted(map(tuple, quality.ticker_completeness(tables, "listings").collect()))
    assert found == [("AAA", "listings", 2, True), ("AAA", "prices", 1, True), ("CAAA0001", "listings", 0, False), ("CAAA0001", "prices", 1, False)]
    with pytest.raises(KeyError):
        quality.ticker_completeness({"listings": tables["listings"], "places": spark.range(1)}, "listings")


PAYLOADS = ("ticker string, statement_type string, period string, provider string, retrieved_at string, item string, item_id string, item_en string,"
            " y2023 double, y2024 double")


def test_streamed_ratios_take_back_displaced_figures_across_restarts(spark):
    line = lambda provider, hour, code, *values: (
        "AAA", "balance_sheet", "year", provider, f"2026-07-01T{hour:02d}:00:00.000000+00:00", "x", code, None, *values)
    batches = [
        [line("vci", 9, "270", 500.0, 900.0), line("vci", 9, "60", 5.0, 9.0)],
        [line("kbs", 8, "270", 100.0, None)],  # preferred, and has no year 2024: that period disappears
        [line("kbs", 8, "60", 7.0, None), line("kbs", 8, "60", 7.0, None)],  # the rest of that response, repeated
        [line("vci", 23, "270", 999.0, 999.0)],  # displaced before it came
        [line("kbs", 12, "270", 50.0, 60.0)],  # newer: takes back the income, and brings 2024 again
    ]
    expected = [{"2023-Năm": (500.0, 5.0), "2024-Năm": (900.0, 9.0)}, {"2023-Năm": (100.0, None)}, {"2023-Năm": (100.0, 7.0)},
                {"2023-Năm": (100.0, 7.0)}, {"2023-Năm": (50.0, None), "2024-Năm": (60.0, None)}]
    source, out = new_output_dir(spark, "responses"), new_output_dir(spark, "streamed")
    schema = spark.createDataFrame([], PAYLOADS).schema
    for n, (rows, state) in enumerate(zip(batches, expected)):  # every batch is a restart from the checkpoint
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/{n}")
        gold_ratios.start_gold_ratios(spark, f"{source}/*", schema, out, f"{out}/checkpoint").awaitTermination()
        table = gold_ratios.read_gold_ratios(spark, out)
        assert {r.report_period: (r.total_assets, r.net_income) for r in table.collect()} == state
    whole = statements.gold_ratios(statements.statement_cells(statements.land_statement_payloads(spark.read.parquet(f"{source}/*"))))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, whole.collect()))
    assert spark.read.parquet(gold_ratios.compact_gold_ratios(spark, out)).count() == 2
