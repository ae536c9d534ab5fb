"""Page extraction against a reference parser built on the standard library's html.parser."""

import datetime
import math
import re
from html.parser import HTMLParser

import pytest

from screenwise.operators import pages as pg
from screenwise.plans import jobs


class _Tables(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self._t, self._row, self._cell = [], None, None, None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._t = {"id": dict(attrs).get("id"), "rows": []}
        elif tag == "tr" and self._t is not None:
            self._row = []
        elif tag in ("td", "th") and self._row is not None:
            self._cell = []

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self._cell is not None:
            self._row.append(" ".join("".join(self._cell).split()))
            self._cell = None
        elif tag == "tr" and self._row is not None:
            self._t["rows"].append(self._row)
            self._row = None
        elif tag == "table" and self._t is not None:
            self.tables.append(self._t)
            self._t = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def _tables(html):
    p = _Tables()
    p.feed(html)
    return p.tables


@pytest.fixture(scope="module")
def stored(spark, sf01):
    return spark.read.parquet(f"{sf01}/filing_pages.parquet").collect()


def _latest(stored, kind):
    best = {}
    for r in stored:
        if r["kind"] != kind or pg.NOT_FOUND_MARKER in r["html"]:
            continue
        if r["ticker"] not in best or r["fetched_at"] > best[r["ticker"]]["fetched_at"]:
            best[r["ticker"]] = r
    return best


def test_page_cells_match_reference_parser(spark, sf01, stored):
    got = {(r["ticker"], r["kind"], r["fetched_at"], r["table_pos"], r["row_idx"], r["col_idx"]): r
           for r in jobs.page_cells(spark, sf01).collect()}
    expect = {}
    for r in stored:
        for tp, t in enumerate(_tables(r["html"])):
            for ri, row in enumerate(t["rows"]):
                for ci, text in enumerate(row):
                    expect[(r["ticker"], r["kind"], r["fetched_at"], tp, ri, ci)] = (t["id"], text)
    assert set(got) == set(expect)
    for k, (tid, text) in expect.items():
        assert got[k]["table_id"] == tid and got[k]["text"] == text


def test_cell_text_decodes_entities(spark):
    # made-up markup for the test
    html = "<table id='x'><tr><td> A&amp;B <b>c</b>\n d &lt;e&gt; </td><td></td></tr></table>"
    df = spark.createDataFrame([("T1", "k", datetime.datetime(2024, 1, 1), html)],
                               "ticker string, kind string, fetched_at timestamp, html string")
    rows = pg.page_cells(df).orderBy("col_idx").collect()
    assert [r["text"] for r in rows] == ["A&B c d <e>", ""] and rows[0]["table_id"] == "x"


def _clean(v, dash_zero):
    s = v.replace("R$", "").replace("%", "").replace(" Bilhões", "").strip()
    if "-" in s and s.index("-") == len(s) - 1:
        return 0.0 if dash_zero else None
    neg = s.startswith("(") and s.endswith(")")
    core = re.sub(r"\s+", "", s[1:-1] if neg else s).replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", core):
        return None
    return -float(core) if neg else float(core)


@pytest.mark.parametrize("kind,table_id,name,dash_zero,job", [
    ("indicators", "table-indicators-history", "indicator", False, jobs.indicator_history_values),
    ("results", "table-balance-results", "item", True, jobs.results_history_values)])
def test_history_values(spark, sf01, stored, kind, table_id, name, dash_zero, job):
    got = {(r["ticker"], r[name], r["year"]): r["value"] for r in job(spark, sf01).collect()}
    expect = {}
    for t, r in _latest(stored, kind).items():
        tabs = [x for x in _tables(r["html"]) if x["id"] == table_id]
        if not tabs:
            continue
        rows = tabs[0]["rows"]
        years = [int(c) for c in rows[0] if re.fullmatch(r"\d{4}", c)]
        for row in rows[1:]:
            vals = [c for c in row[2:] if c != ""]
            for y, v in zip(years, vals):
                expect[(t, row[0].strip(), y)] = _clean(v, dash_zero)
    assert set(got) == set(expect)
    for k, v in expect.items():
        assert (got[k] is None and v is None) or math.isclose(got[k], v, rel_tol=1e-12)


def test_entities_are_decoded_once(spark):
    texts = {"Pre&ccedil;o&nbsp;m&#233;dio &#xE0; vista": "Preço médio à vista", "&amp;lt; &apos;x&apos;": "&lt; 'x'",
             "&desconhecido; & mais": "&desconhecido; & mais", "sem entidade": "sem entidade", "&#0;": "&#0;"}
    rows = spark.createDataFrame([(k,) for k in texts], "raw string")
    assert {r["raw"]: r["text"] for r in rows.select("raw", pg.cell_text("raw").alias("text")).collect()} == texts


def test_statement_scaling_and_periods(spark):
    # made-up statement page for the test
    html = ("<table><thead><tr><th>Data</th><th>Receita Liquida</th><th>Receita Líquida - (R$)</th>"
            "<th>ROE</th><th>Desconhecido</th></tr></thead><tbody>"
            "<tr><td>2021</td><td>1,0</td><td>1.234,9</td><td>12,5%</td><td>9</td></tr>"
            "<tr><td>12/2022</td><td>2,0</td><td>(3,7)</td><td>-</td><td>9</td></tr>"
            "<tr><td>06/2023</td><td>5,0</td><td>5,0</td><td>1%</td><td>9</td></tr>"
            "<tr><td>2022</td><td>2,0</td><td>-</td><td></td><td>9</td></tr></tbody></table>")
    pages = spark.createDataFrame([("T3", "statement", datetime.datetime(2024, 1, 1), html)],
                                  "ticker string, kind string, fetched_at timestamp, html string")
    aliases = spark.createDataFrame([("Receita Líquida - (R$)", "revenue", 1), ("Receita Liquida", "revenue", 2),
                                     ("ROE", "roe", 2)], "alias string, metric string, priority int")
    got = {(r["year"], r["metric"]): r["value"] for r in pg.statement_values(pages, aliases).collect()}
    assert got == {(2021, "revenue"): 1234000000.0, (2021, "roe"): 12.5,
                   (2022, "revenue"): 0.0, (2022, "roe"): None}


def test_snapshot_fields_and_yield(spark, sf01, stored):
    got = {r["ticker"]: r for r in jobs.snapshot_fields(spark, sf01).collect()}
    latest = _latest(stored, "snapshot")
    assert set(got) == set(latest)
    for t, r in latest.items():
        pairs = re.findall(r'class="label">(.*?)</span><strong class="value">(.*?)</strong>', r["html"])
        first = {}
        for lab, val in pairs:
            first.setdefault(lab.strip(), val)
        for field, label in pg.SNAPSHOT_LABELS.items():
            raw = first.get(label)
            core = None if raw is None else re.sub(r"\s+", "", raw.replace("R$", "")).replace(".", "").replace(",", ".")
            exp = float(core) if core and re.fullmatch(r"[+-]?\d+(\.\d*)?", core) else None
            assert got[t][field] == exp, (t, field, raw)
    ys = jobs.snapshot_earnings_yield(spark, sf01).collect()
    assert len(ys) == len(latest)


def test_dividend_pages(spark, sf01, stored):
    got = {(r["ticker"], r["year"]): r["amount"] for r in jobs.annual_dividend_pages(spark, sf01).collect()}
    assert got and all(1900 < y < 2100 for _, y in got)
    pays = jobs.fund_payment_pages(spark, sf01).collect()
    assert pays and all(p["paid_on"] is None or p["year"] == p["paid_on"].year for p in pays)
    status = jobs.page_status(spark, sf01).collect()
    assert len(status) == len(stored)
    latest = {(r["ticker"], r["kind"]) for r in status if r["latest"]}
    assert all(not r["not_found"] for r in status if r["latest"])
    assert len(latest) == sum(1 for r in status if r["latest"])


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_page_status_matches_duckdb(request, spark, tables):
    """One output row per stored row: repeated fetches (as in the odd copy) stay, so rows compare as multisets."""
    from collections import Counter

    from .conftest import _norm
    folder = request.getfixturevalue(tables)
    con = request.getfixturevalue("duck" if tables == "sf01" else "duck_odd")
    cols = ["ticker", "kind", "fetched_at", "not_found", "has_table", "latest"]
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in jobs.page_status(spark, folder).collect())
    want = Counter(tuple(_norm(v) for v in row) for row in con.execute(pg.PAGE_STATUS_SQL).fetchall())
    assert got == want
