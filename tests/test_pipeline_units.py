"""Statements, crawl bookkeeping, page metrics and analytics rules on rows built here."""

import math
import os
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F
from finlake.operators import bronze as b
from finlake.operators import lookup
from finlake.operators import statements as s
from finlake.functions import round2

PAYLOAD = ("ticker string, statement_type string, period string, provider string, retrieved_at string, "
           "item string, item_id string, item_en string, y2015 double, y2024 double, y2024_q1 double")


def payloads(spark, rows):
    # made-up provider statement rows for the test
    return spark.createDataFrame(rows, PAYLOAD)


def test_landing_prefers_first_provider_and_same_day_refetch(spark):
    rows = [
        ("AAA", "balance_sheet", "year", "vci", "2026-07-01T01:00:00.000000+00:00", "x", "270", None, 1.0, 2.0, None),
        ("AAA", "balance_sheet", "year", "kbs", "2026-07-01T02:00:00.000000+00:00", "x", "270", None, 1.0, 3.0, None),
        ("AAA", "balance_sheet", "year", "kbs", "2026-07-01T05:00:00.000000+00:00", "x", "270", None, 1.0, 4.0, None),
        ("AAA", "balance_sheet", "year", "kbs", "2026-07-01T05:00:00.000000+00:00", "x", "270", None, 1.0, 4.0, None),
        ("AAA", "balance_sheet", "year", "vci", "2026-07-02T01:00:00.000000+00:00", "x", "270", None, 1.0, 5.0, None),
    ]
    landed = s.land_statement_payloads(payloads(spark, rows))
    assert "y2015" not in landed.columns and "y2024" in landed.columns
    got = sorted((str(r.fetch_date), r.provider, r.y2024, r.document_id) for r in landed.collect())
    assert got == [("2026-07-01", "kbs", 4.0, "AAA_balance_sheet_year_20260701050000"),
                   ("2026-07-01", "kbs", 4.0, "AAA_balance_sheet_year_20260701050000"),
                   ("2026-07-02", "vci", 5.0, "AAA_balance_sheet_year_20260702010000")]


def test_silver_labels_keys_and_dedup(spark):
    rows = [("AAA", "income_statement", "quarter", "kbs", "2026-07-01T01:00:00.000000+00:00", "Doanh thu thuần", "10",
             None, None, 7.0, 3.0)] * 2 + [
        ("CAAA0001", "income_statement", "quarter", "kbs", "2026-07-01T01:00:00.000000+00:00", "x", "10", None,
         None, 1.0, 1.0)]
    long = s.statements_to_long(s.land_statement_payloads(payloads(spark, rows), first_year=2015))
    got = sorted((r.report_period, r.year, r.quarter, r.period_key, r.value) for r in long.collect())
    assert got == [("2024-Năm", 2024, None, 20245, 7.0), ("2024-Q1", 2024, 1, 20241, 3.0)]


def test_gold_ratios_null_on_zero_divisor_and_max_rule(spark):
    schema = "ticker string, period string, report_period string, item string, item_id string, value double"
    silver = spark.createDataFrame([
        ("AAA", "year", "2024-Năm", "Doanh thu thuần", "10", 200.0),
        ("AAA", "year", "2024-Năm", "LỢI NHUẬN SAU THUẾ", "x", -5.0),
        ("AAA", "year", "2024-Năm", "other", "61", -1.0),
        ("AAA", "year", "2024-Năm", "equity", "410", 0.0),
        ("AAA", "year", "2024-Năm", "assets", "270", 1000.0),
        ("BBB", "year", "2024-Năm", "only equity", "400", 10.0),
    ], schema)
    gold = {r.ticker: r for r in s.gold_ratios(silver).collect()}
    assert set(gold) == {"AAA"}
    r = gold["AAA"]
    assert r.net_income == -1.0 and r.roe_pct is None and r.roa_pct == -0.1 and r.net_margin_pct == -0.5
    zero = {x.ticker: x for x in s.gold_ratios_zero_filled(silver).collect()}
    assert zero["AAA"].roe_pct == 0.0 and set(zero) == {"AAA"}


def test_round2_rounds_the_scaled_value_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.675,), (-2.5 / 100,), (1.005,), (-0.001,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    expected = [math.copysign(math.floor(abs(x * 100) + 0.5), x) / 100 + 0.0
                for x in (2.675, -0.025, 1.005, -0.001, 0.125)]
    assert got == expected == [2.68, -0.03, 1.0, 0.0, 0.13]
    assert math.copysign(1.0, got[3]) == 1.0


def test_manifest_outcomes(spark):
    schema = ("ticker string, dataset string, statement_type string, period string, provider string, attempt int, "
              "retrieved_at string, rows bigint, error string")
    t = "2026-07-01T0{}:00:00.000000+00:00"
    df = spark.createDataFrame([
        ("AAA", "financial_statements", "ratio", "year", "kbs", 1, t.format(1), None, "boom"),
        ("AAA", "financial_statements", "ratio", "year", "vci", 2, t.format(2), 12, None),
        ("BBB", "overview", None, None, "vci", 1, t.format(1), None, "first"),
        ("BBB", "overview", None, None, "kbs", 2, t.format(3), None, "last"),
        ("CCC", "officers", None, None, "vci", 1, t.format(1), 0, None),
        ("CCC", "officers", None, None, "vci", 1, t.format(1), 0, None),
    ], schema)
    got = {r.ticker: (r.status, r.provider, r.rows, r.error) for r in b.build_manifest(df).collect()}
    assert got == {"AAA": ("ok", "vci", 12, None), "BBB": ("error", None, None, "last"),
                   "CCC": ("empty", None, 0, None)}
    worklist = spark.createDataFrame([("AAA",), ("DDD",)], "ticker string")
    pending = b.pending_work(worklist, b.build_manifest(df))
    assert pending.count() == 25
    assert pending.filter((F.col("ticker") == "AAA") & (F.col("statement_type") == "ratio")
                          & (F.col("period") == "year")).count() == 0


class _Rows(HTMLParser):
    """Brute-force reference: <tr id> rows with their cell texts, in document order."""

    def __init__(self):
        super().__init__()
        self.rows, self._row, self._cell = [], None, None

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self._row = [] if any(k == "id" for k, _ in attrs) else None
        elif tag == "td" and self._row is not None:
            self._cell = ""

    def handle_endtag(self, tag):
        if tag == "td" and self._row is not None and self._cell is not None:
            self._row.append(self._cell.strip())
            self._cell = None
        elif tag == "tr" and self._row is not None:
            self.rows.append(self._row)
            self._row = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell += data


def _reference_metrics(html):
    p = _Rows()
    p.feed(html)
    out = {"eps": None, "pe": None, "pb": None, "bvps": None}
    for cells in p.rows:
        if len(cells) < 2:
            continue
        name = next((n for label, n in b.PAGE_METRICS if label in cells[0]), None)
        if name is None:
            continue
        text = cells[1].replace(",", "")
        try:
            out[name] = float(text) if text and text.lower() not in ("nan", "inf", "-inf", "infinity") else None
        except ValueError:
            out[name] = None
    return out


def test_page_metrics_match_html_parser(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "metric_pages.parquet"))
    got = {r.page_id: r for r in b.page_metrics(pages).collect()}
    rows = pages.filter(F.col("http_status") == 200).collect()
    assert len(got) == len(rows)
    for r in rows:
        ref = _reference_metrics(r.html)
        for k, v in ref.items():
            assert getattr(got[r.page_id], k) == v, (r.page_id, k)


def test_page_metrics_edge_rows(spark):
    # made-up quote page for the test
    html = ("<table><tr id='a'><td>EPS</td><td> 1,250 </td></tr><tr><td>P/E</td><td>9</td></tr>"
            "<tr id='b'><td>P/E ratio</td><td>-</td></tr><tr id='c'><td>BVPS</td></tr>"
            "<tr id='d'><td>eps</td><td>5</td></tr><tr id='e'><td>P/B</td><td>N/A</td></tr>"
            "<tr id='f'><td>P/B</td><td>2.5</td></tr></table>")
    df = spark.createDataFrame([(1, "abc", None, 200, html), (2, "abc", None, 404, html)],
                               "page_id bigint, ticker string, fetched_at timestamp, http_status int, html string")
    rows = b.page_metrics(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.ticker, r.eps, r.pe, r.pb, r.bvps) == ("ABC", 1250.0, None, 2.5, None)


@pytest.mark.parametrize("row, eps", [
    ("<tr data-id='x'><td>EPS</td><td>1</td></tr>", None),
    ("<tr id><td>EPS</td><td>1</td></tr>", 1.0),
    ("<TR class=a ID = 'x' ><TD>EPS</TD><td>1</td></TR>", 1.0),
    ("<tr title='see id=3'><td>EPS</td><td>1</td></tr>", None),
    ("<tr title='a > b' id=x><td>EPS</td><td title='>'>1</td></tr>", 1.0),
    ("<!-- <tr id='x'><td>EPS</td><td>1</td></tr> -->", None),
    ("<script>'<tr id=x><td>EPS</td><td>1</td></tr>'</script>", None),
    ("<tr id=x><td>E&#80;&#x53;</td><td>&nbsp;1&#44;250&nbsp;</td></tr>", 1250.0),
    ("<tr id=x><td>EPS<td>1<tr><td>EPS<td>2", 1.0),
    ("<tr id=x><th>EPS</th><td>EPS</td></tr>", None),
    ("<tr id=x><td>EPS</td><td>1 &lt; 2</td></tr>", None),
    ("<track id=x><td>EPS</td><td>1</td></tr>", None),
])
def test_page_rows_are_read_as_html(spark, row, eps):
    # made-up markup for the test
    page = spark.createDataFrame([(1, "a", None, 200, f"<table>{row}</table>")],
                                 "page_id bigint, ticker string, fetched_at timestamp, http_status int, html string")
    assert b.page_metrics(page).first().eps == eps


def test_statement_report_formats_numbers(spark):
    rows = [("AAA", "balance_sheet", "year", "kbs", "2026-07-01T01:00:00.000000+00:00", "a", "1", None,
             None, 1234560000.0, None),
            ("AAA", "balance_sheet", "year", "kbs", "2026-07-01T01:00:00.000000+00:00", "b", "2", None,
             None, 2000000000.0, None),
            ("AAA", "balance_sheet", "year", "kbs", "2026-07-01T01:00:00.000000+00:00", "c", "3", None,
             None, -15500000.0, None),
            ("AAA", "balance_sheet", "year", "kbs", "2026-07-01T01:00:00.000000+00:00", "d", "4", None,
             None, None, None)]
    landed = s.land_statement_payloads(payloads(spark, rows), first_year=2015)
    out = {(r.item, r.report_period): r.text for r in
           lookup.statement_report(landed, "AAA", "balance_sheet", "year", 1e6).collect()}
    assert out == {("a", "2024-Năm"): "1.234,56", ("b", "2024-Năm"): "2.000", ("c", "2024-Năm"): "-15,50",
                   ("d", "2024-Năm"): ""}


def test_top_by_metric_rejects_unknown_column(spark):
    df = spark.createDataFrame([("A", "year", "2024-Năm", 1.0)], "ticker string, period string, report_period string, x double")
    with pytest.raises(ValueError):
        lookup.top_by_metric(df, "ticker")
    assert lookup.top_by_metric(df, "x").first()["rank"] == 1


def test_document_hash_ignores_row_order_and_sees_restatements(spark):
    rows = [("d1", "a", 1.0), ("d1", "b", 2.0), ("d2", "a", 1.0)]
    df = spark.createDataFrame(rows, "document_id string, item string, y2024 double")
    h1 = {r.document_id: r.document_hash for r in b.document_hash(df, ["item", "y2024"]).collect()}
    shuffled = spark.createDataFrame(list(reversed(rows)), df.schema).repartition(3)
    h2 = {r.document_id: r.document_hash for r in b.document_hash(shuffled, ["item", "y2024"]).collect()}
    assert h1 == h2 and len(h1["d1"]) == 64
    restated = spark.createDataFrame([("d1", "a", 1.0), ("d1", "b", 2.5)], df.schema)
    assert b.document_hash(restated, ["item", "y2024"]).first().document_hash != h1["d1"]


def test_overview_merge_fails_records_with_errors_and_keeps_one_sided(spark):
    from finlake.operators import corporate as c
    keys = ("ticker", "fetch_date")
    vci = spark.createDataFrame([("AAA", "d1", "Alpha"), ("BBB", "d1", "Beta")], "ticker string, fetch_date string, name string")
    kbs = spark.createDataFrame([("AAA", "d1", "addr"), ("CCC", "d1", "addr3")], "ticker string, fetch_date string, address string")
    failed = spark.createDataFrame([("BBB", "d1")], "ticker string, fetch_date string")
    got = {r.ticker: (r.name_vci, r.address_kbs) for r in c.merge_overview(vci, kbs, failed, keys).collect()}
    assert got == {"AAA": ("Alpha", "addr"), "CCC": (None, "addr3")}
    twice = lambda side, name: spark.createDataFrame(
        [("AAA", "d1", f"2026-07-0{n}T00:00:00+00:00", f"{side}{n}") for n in (1, 2)], f"ticker string, fetch_date string, retrieved_at string, {name} string")
    assert list(map(tuple, c.merge_overview(twice("v", "name"), twice("k", "address"), failed, keys).collect())) == [("AAA", "d1", "v2", "k2")]
    one = c.union_officers(vci.select("ticker", "name"), None)
    assert {r._officer_source for r in one.collect()} == {"vci"}
