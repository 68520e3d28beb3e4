"""Company universe rules on small rows built here."""

from datetime import date, datetime, timezone

import pytest

from finlake.operators import universe as u

FEED_SCHEMA = ("symbol string, exchange string, organ_name string, isin string, listing_date date, "
               "delisting_date date, status string, sector string, industry string, website string, "
               "source_name string, source_url string, retrieved_at timestamp, ordinal bigint")
T1 = datetime(2026, 1, 1, tzinfo=timezone.utc)
T2 = datetime(2026, 2, 1, tzinfo=timezone.utc)


def feed(spark, rows):
    # made-up listing rows for the test
    full = []
    for i, r in enumerate(rows):
        base = dict(symbol="ABC", exchange="HOSE", organ_name="ABC Corp", isin=None, listing_date=None,
                    delisting_date=None, status="listed", sector=None, industry=None, website=None,
                    source_name="feed_a", source_url="u", retrieved_at=T1, ordinal=i)
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_stable_id_matches_documented_example(spark):
    df = spark.createDataFrame([("ABC", "HOSE", None), (" abc ", "hose", "  "), ("XYZ", "HNX", None)],
                               "t string, e string, i string")
    ids = [r[0] for r in df.select(u.stable_company_id("t", "e", "i")).collect()]
    assert ids[0] == "CID_ca41d26f94a5a90e"
    assert ids[1] == ids[0]
    assert ids[2] != ids[0] and ids[2].startswith("CID_") and len(ids[2]) == 20


def test_shared_isin_shares_id_and_isin_wins(spark):
    df = spark.createDataFrame([("ABC", "HOSE", "VN000000ABC1"), ("XYZ", "HNX", " vn000000abc1 ")],
                               "t string, e string, i string")
    ids = {r[0] for r in df.select(u.stable_company_id("t", "e", "i")).collect()}
    assert len(ids) == 1


def test_exchange_normalisation_and_drops(spark):
    df = feed(spark, [dict(symbol=" abc\t", exchange="HNXIndex"), dict(symbol="DEF", exchange="HSX"),
                      dict(symbol="GHI", exchange=None), dict(symbol="  ", exchange="HOSE"),
                      dict(symbol="JKL", exchange=" upcom ")])
    out = {r.ticker: r.exchange for r in u.normalize_listings(df).collect()}
    assert out == {"ABC": "HNX", "JKL": "UPCOM"}
    only_hnx = u.normalize_listings(df, exchange_filter="HNX").collect()
    assert [r.ticker for r in only_hnx] == ["ABC"]


def test_validation_reasons_in_order(spark):
    df = feed(spark, [dict(source_name=" ", symbol=" "), dict(symbol=None), dict(exchange="\t"), {}])
    reasons = [r.reject_reason for r in u.validate_records(df).orderBy("ordinal").collect()]
    assert reasons == ["empty source_name", "empty ticker", "empty exchange", None]
    with pytest.raises(u.RejectedRecordError):
        u.assert_valid(u.validate_records(df))


def test_dedup_newest_wins_and_ties_go_to_later_input(spark):
    df = feed(spark, [dict(organ_name="Old Name", retrieved_at=T1), dict(organ_name="New Name", retrieved_at=T2),
                      dict(exchange="HNX", organ_name="first"), dict(exchange="HNX", organ_name="second")])
    out = {(r.ticker, r.exchange): r.organ_name for r in u.dedup_latest(u.normalize_listings(df)).collect()}
    assert out == {("ABC", "HOSE"): "New Name", ("ABC", "HNX"): "second"}


def test_master_quarantines_blank_source_and_shared_ids(spark):
    df = feed(spark, [dict(symbol="AAA", isin="VN1"), dict(symbol="BBB", isin="VN1"),
                      dict(symbol="CCC", source_name=""), dict(symbol="DDD", organ_name="NaN")])
    master, _, quarantine = u.company_universe(df, T2)
    rows = {r.ticker: r for r in master.collect()}
    assert set(rows) == {"DDD"}
    assert rows["DDD"].company_name == "DDD" and rows["DDD"].created_at is not None
    reasons = sorted(r.reject_reason for r in quarantine.collect())
    assert reasons == ["duplicate company_id", "duplicate company_id", "empty source_name"]


def test_history_valid_from_defaults_to_as_of(spark):
    df = feed(spark, [dict(symbol="AAA"), dict(symbol="BBB", listing_date=date(2015, 6, 1))])
    _, chosen, _ = u.company_universe(df, T2)
    hist = {r.ticker: r for r in u.identifier_history(chosen, date(2026, 8, 16)).collect()}
    assert hist["AAA"].valid_from == date(2026, 8, 16) and hist["AAA"].valid_to is None
    assert hist["BBB"].valid_from == date(2015, 6, 1)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("c1", "old"), ("c2", "keep")], "company_id string, v string")
    batch = spark.createDataFrame([("c1", "new"), ("c3", "add")], "company_id string, v string")
    once = u.upsert(target, batch, ["company_id"])
    twice = u.upsert(once, batch, ["company_id"])
    expect = {("c1", "new"), ("c2", "keep"), ("c3", "add")}
    assert {tuple(r) for r in once.collect()} == expect == {tuple(r) for r in twice.collect()}
    empty = batch.limit(0)
    assert {tuple(r) for r in u.upsert(target, empty, ["company_id"]).collect()} == {tuple(r) for r in target.collect()}
    with pytest.raises(u.DuplicateBatchKeyError):
        u.upsert(target, batch.unionByName(batch), ["company_id"])


def test_quality_summary_counts_pairs_and_is_zero_when_empty(spark):
    schema = "company_id string, ticker string, exchange string, company_name string, source_name string, status string"
    master = spark.createDataFrame([("a", "AAA", "HOSE", "A", "s", "active"), ("b", "AAA", "HOSE", "A", "s", "active"),
                                    ("c", "BBB", "HNX", None, "s", "active")], schema)
    row = u.quality_summary(master).first()
    assert (row.total_rows, row.active_hose, row.active_hnx, row.duplicate_pairs, row.missing_required) == (3, 2, 1, 1, 1)
    zero = u.quality_summary(master.limit(0)).first()
    assert tuple(zero) == (0, 0, 0, 0, 0, 0)


def test_resolve_columns_case_insensitive_first_candidate(spark):
    df = spark.createDataFrame([("A", "B", "N")], "Ticker string, COMGROUPCODE string, companyName string")
    out = u.resolve_columns(df)
    assert out.columns[:3] == ["ticker", "exchange", "organ_name"]
    with pytest.raises(KeyError):
        u.resolve_columns(spark.createDataFrame([("x",)], "other string"))


def test_backfill_last_name_wins_even_null(spark):
    listings = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "CCC")], "ordinal bigint, ticker string")
    names = spark.createDataFrame([("AAA", 10, "Alpha"), ("AAA", 11, None), ("BBB", 5, " Beta\t")],
                                  "ticker string, ordinal bigint, organ_name string")
    out = {r.ticker: r.company_name for r in u.backfill_names(listings, names).collect()}
    assert out == {"AAA": "AAA", "BBB": "Beta", "CCC": "CCC"}


def test_identifier_timeline_orders_by_start(spark):
    hist = spark.createDataFrame([("c", "NEW", "HOSE", date(2024, 1, 1), None),
                                  ("c", "OLD", "HOSE", date(2020, 1, 1), date(2023, 12, 31))],
                                 "company_id string, ticker string, exchange string, valid_from date, valid_to date")
    rows = u.identifier_timeline(hist).orderBy("seq").collect()
    assert [(r.seq, r.ticker) for r in rows] == [(1, "OLD"), (2, "NEW")]
    assert u.ticker_changes(hist).first().n_tickers == 2


def test_ticker_list_from_text(spark):
    assert [r.ticker for r in u.ticker_list(spark, " bbb, AAA,,aaa ,\tccc ").collect()] == ["AAA", "BBB", "CCC"]


def test_union_sources_skips_a_failing_source(spark):
    good = feed(spark, [dict(symbol="AAA"), dict(symbol="BBB")])
    other = feed(spark, [dict(symbol="CCC")])

    def broken():
        return spark.read.parquet("/nonexistent/finlake/source")

    out = u.union_sources([("a", lambda: good), ("broken", broken), ("c", lambda: other)])
    assert sorted((r.symbol, r.source_position) for r in out.collect()) == [("AAA", 0), ("BBB", 0), ("CCC", 2)]
    assert u.union_sources([("broken", broken)]) is None
