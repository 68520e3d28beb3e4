"""Writers, drifting scans, fallbacks and the latest-bar stream, on files written here."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from finlake.operators import corporate as c
from finlake.operators import geo
from finlake.sources import scans, sinks
from finlake.streaming import latest_prices


def fresh_dir():
    return tempfile.mkdtemp(prefix="finlake-io-")


def test_partitioned_write_replaces_only_rewritten_days(spark):
    root = fresh_dir() + "/bronze"
    day1 = spark.createDataFrame([("AAA", "2026-07-01", 1), ("BBB", "2026-07-02", 2)], "t string, fetch_date string, v int")
    sinks.write_partitioned(day1, root, ["fetch_date"])
    again = spark.createDataFrame([("CCC", "2026-07-01", 3)], "t string, fetch_date string, v int")
    sinks.write_partitioned(again, root, ["fetch_date"])
    got = sorted((r.t, str(r.fetch_date)) for r in spark.read.parquet(root).collect())
    assert got == [("BBB", "2026-07-02"), ("CCC", "2026-07-01")]


def test_snapshots_number_up_and_latest_wins(spark):
    root = fresh_dir() + "/table"
    assert sinks.latest_snapshot(spark, root) is None
    sinks.write_snapshot(spark.createDataFrame([(1,)], "v int"), root)
    p2 = sinks.write_snapshot(spark.createDataFrame([(2,)], "v int"), root)
    assert p2.endswith("snapshot=2") and sinks.latest_snapshot(spark, root) == p2
    assert sinks.read_latest(spark, root).first().v == 2


def test_drifting_scan_unifies_types_and_skips_corrupt_files(spark):
    base = fresh_dir()
    spark.createDataFrame([("a", 1)], "k string, v bigint").write.parquet(f"{base}/r1/part")
    spark.createDataFrame([("b", 2.5, "x")], "k string, v double, extra string").write.parquet(f"{base}/r2/part")
    spark.createDataFrame([("c", "text")], "k string, v string").write.parquet(f"{base}/r3/part")
    # made-up corrupt file for the test
    with open(f"{base}/r1/part/broken.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    both = scans.scan_drifting_parquet(spark, [f"{base}/r1", f"{base}/r2"])
    assert dict(both.dtypes)["v"] == "double"
    assert sorted((r.k, r.v, r.extra) for r in both.collect()) == [("a", 1.0, None), ("b", 2.5, "x")]
    mixed = scans.scan_drifting_parquet(spark, [f"{base}/r1", f"{base}/r3"])
    assert dict(mixed.dtypes)["v"] == "string"
    assert scans.scan_drifting_parquet(spark, [f"{base}/missing"]) is None


def test_partitioned_scan_skips_missing_dataset(spark):
    root = fresh_dir() + "/corp"
    df = spark.createDataFrame([("AAA", "overview", 1), ("BBB", "officers", 2)], "ticker string, dataset string, v int")
    sinks.write_partitioned(df, root, ["dataset"])
    out = scans.scan_partitioned_by_name(spark, root, ["overview", "shareholders", "officers"])
    assert sorted((r.ticker, r.dataset) for r in out.collect()) == [("AAA", "overview"), ("BBB", "officers")]


def test_first_available_and_csv_round_trip(spark, sf001):
    base = fresh_dir()
    with pytest.raises(FileNotFoundError):
        scans.scan_first_available(spark, [(f"{base}/none", "parquet")])
    feed = spark.read.parquet(os.path.join(sf001, "listing_feed.parquet"))
    path = scans.export_csv(feed, f"{base}/feed_csv")
    got = scans.scan_first_available(spark, [(f"{base}/none", "parquet"), (path, "csv")], csv_schema=feed.schema)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, feed.collect()))


def test_decode_nested_text(spark):
    # made-up profile cells for the test
    df = spark.createDataFrame([("{'a': 1, 'b': None, 'c': True}",), ("{'broken': ",), ("plain",), (None,)], "t string")
    got = [r.t_decoded for r in c.decode_nested_text(df, ["t"]).collect()]
    assert got[0] == {"a": "1", "b": None, "c": "true"}
    assert got[1:] == [None, None, None]


SCHEMA = "ticker string, retrieved_at string, time timestamp_ntz, open double, high double, low double, close double, volume double"


def _write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_keeps_newest_bar_across_batches_late_data_and_restart(spark):
    from datetime import datetime
    src, out = fresh_dir(), fresh_dir()
    d1, d2 = datetime(2026, 7, 1), datetime(2026, 7, 2)
    new, old = "2026-08-02T00:00:00.000000+00:00", "2026-07-02T00:00:00.000000+00:00"
    _write_batch(spark, src, "b1", [("AAA", new, d1, 1.0, 1.0, 1.0, 10.0, 5.0), ("AAA", new, d2, 1.0, 1.0, 1.0, 11.0, 5.0),
                                    ("CAAA0001", new, d1, 1.0, 1.0, 1.0, 1.0, 1.0)])
    ck = f"{out}/checkpoint"
    q = latest_prices.start_latest_prices(spark, f"{src}/*", spark.createDataFrame([], SCHEMA).schema, out, ck,
                                          max_files_per_trigger=1)
    q.awaitTermination()
    # a late, older fetch and a repeat arrive after the first run; the stream restarts from its checkpoint
    _write_batch(spark, src, "b2", [("AAA", old, d1, 9.0, 9.0, 9.0, 99.0, 9.0), ("BBB", old, d1, 2.0, 2.0, 2.0, 20.0, 2.0)])
    _write_batch(spark, src, "b3", [("AAA", new, d2, 1.0, 1.0, 1.0, 11.0, 5.0)])
    q = latest_prices.start_latest_prices(spark, f"{src}/*", spark.createDataFrame([], SCHEMA).schema, out, ck,
                                          max_files_per_trigger=1)
    q.awaitTermination()
    got = {(r.ticker, r.time.day): (r.close, r.retrieved_at) for r in latest_prices.read_latest_prices(spark, out).collect()}
    assert got == {("AAA", 1): (10.0, new), ("AAA", 2): (11.0, new), ("BBB", 1): (20.0, old)}
    snapshot = spark.read.parquet(latest_prices.compact_latest_prices(spark, out))
    assert sorted(map(tuple, snapshot.collect())) == sorted(map(tuple, latest_prices.read_latest_prices(spark, out).collect()))
    batch = spark.read.parquet(f"{src}/*")
    assert {(r.ticker, r.time.day): r.close for r in c.fact_daily_prices(batch).collect()} == {
        k: v[0] for k, v in got.items()}


def test_batch_run_writes_every_layer(spark, sf0001):
    from datetime import date, datetime, timezone

    from finlake.plans import jobs
    out = fresh_dir() + "/lake"
    now = datetime(2026, 9, 1, tzinfo=timezone.utc)
    paths = jobs.run_batch(spark, sf0001, out, now=now, as_of=date(2026, 9, 1))
    bronze = spark.read.parquet(paths["bronze_statements"])
    assert {"statement_type", "period", "fetch_date"} <= set(bronze.columns)
    landed = bronze.count()
    assert os.path.isdir(paths["silver_financials"]) and any(
        n.startswith("statement_type=") for n in os.listdir(paths["silver_financials"]))
    assert spark.read.parquet(paths["gold_financial_ratios"]).count() > 0
    assert spark.read.parquet(paths["company_master_snapshot"]).count() > 0
    assert all("ticker" in spark.read.parquet(paths[t]).columns for t in ("dim_officers", "dim_shareholders"))
    docs = spark.read.parquet(paths["statement_documents"])
    assert docs.filter("length(document_hash) = 64").count() == docs.count() > 0
    before = spark.read.parquet(paths["fact_scraped_ratios"]).count()
    jobs.run_batch(spark, sf0001, out, now=now, as_of=date(2026, 9, 1))
    assert spark.read.parquet(paths["fact_scraped_ratios"]).count() == 2 * before
    assert spark.read.parquet(paths["bronze_statements"]).count() == landed


class _StubContext:
    def __init__(self, master):
        self.master, self._dir = master, None

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path + "/ctx"


class _StubConf:
    def get(self, key, default=None):
        return default


class _StubSession:
    def __init__(self, master):
        self.conf, self.sparkContext = _StubConf(), _StubContext(master)


def test_work_dir_without_a_configured_folder():
    from finlake.session import work_dir
    local = _StubSession("local[2]")
    first = work_dir(local)
    assert first.endswith("/ctx") and work_dir(local) == first
    with pytest.raises(RuntimeError):
        work_dir(_StubSession("yarn"))


def test_drift_inside_a_root_keeps_all_rows_and_folder_columns(spark):
    top = fresh_dir()
    for day, (schema, value) in {"2026-07-01": ("v bigint", 1), "2026-07-02": ("v string", "x"), "2026-07-03": ("v double", 2.5)}.items():
        spark.createDataFrame([(value,)], schema).write.parquet(f"{top}/kind=a/day={day}")
    found = scans.scan_drifting_parquet(spark, [f"{top}/kind=a"]).collect()
    assert sorted((r.kind, str(r.day), r.v) for r in found) == [
        ("a", "2026-07-01", "1"), ("a", "2026-07-02", "x"), ("a", "2026-07-03", "2.5")]
    spark.createDataFrame([(5,)], "v int").write.parquet(f"{top}/kind=b/day=2026-07-01")
    kept = scans.scan_partitioned_by_name(spark, top, ["a", "b"], partition="kind").collect()
    assert [(r.kind, r.v) for r in kept] == [("b", 5)]


def test_places_match_like_a_plain_substring_search(spark):
    # made-up addresses and places for the test
    places = [(3, "ha", "A", 1.0, 1.0), (1, "hanoi", "B", 2.0, 2.0), (2, "hue", "C", 3.0, 3.0), (0, None, "D", 4.0, 4.0)]
    addresses = [("T1", "12 Hanoi street"), ("T2", "Hue, Ha"), ("T3", "ha"), ("T4", None), ("T5", "n/a"), ("T6", "x")]
    gazetteer = spark.createDataFrame(places, "priority int, place_key string, label string, lat double, lon double")
    companies = spark.createDataFrame(addresses, "ticker string, address string")
    usual = geo.DEFAULT_REGION[0]
    for keys in (places, []):
        want = {t: min(((p, label) for p, k, label, *_ in keys if a and a != "n/a" and k and k in a.lower()), default=(9, usual))[1]
                for t, a in addresses}
        found = geo.geocode_addresses(companies, gazetteer if keys else gazetteer.limit(0))
        assert {r.ticker: r.region for r in found.collect()} == want
