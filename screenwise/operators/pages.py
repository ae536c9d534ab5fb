"""Stored web pages to typed rows.

Pages are flat HTML: tables of ``tr`` rows holding ``th``/``td`` cells, and
summary blocks of label/value elements.  Extraction runs in the JVM with
regular expressions over each page (``xpath`` would reject non-XML HTML):
tables, rows and cells come out with their positions, cell text has tags
removed, entities decoded and white space collapsed.

Each ticker may have been fetched several times; most readers take the
latest fetch that is not a "not found" page.  That choice is made on narrow
columns, so pages are neither sorted nor gathered to find it.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round2
from .accounts import mark_missing

NOT_FOUND_MARKER = "Nenhum papel encontrado"
TABLE_RE = r"(?is)<table\b[^>]*>.*?</table>"
TABLE_ATTRS_RE = r"(?is)^<table\b([^>]*)>"
TABLE_ID_RE = r"""(?i)\bid\s*=\s*["']([^"']*)["']"""
ROW_RE = r"(?is)<tr\b[^>]*>(.*?)</tr>"
CELL_RE = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"
TH_RE = r"(?i)<th\b"
TD_RE = r"(?i)<td\b"

ENTITY_RE = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
NAMED_ENTITIES = name2codepoint | {"apos": ord("'")}

# Percent metrics of statement pages (kept as numbers); other statement amounts are millions.
PERCENT_METRICS = ["gross_margin", "ebitda_margin", "net_margin", "roe", "payout"]

STATEMENT_COLUMNS = ["revenue", "costs", "gross_profit", "net_income", "ebitda", "ebit", "tax",
                     "gross_debt", "net_debt", "gross_margin", "ebitda_margin", "net_margin", "roe", "payout"]

# The ten metrics of a first load, in the order of its rows.
FIRST_LOAD_COLUMNS = ["equity", "revenue", "net_income", "net_margin", "roe", "payout", "ebitda", "ebit", "tax",
                      "gross_debt"]

# Snapshot labels of the fields we read.
SNAPSHOT_LABELS = {"ev": "Valor da firma", "market_cap": "Valor de mercado", "price_to_book": "P/VP",
                   "assets": "Ativos", "ebit": "EBIT", "eps": "LPA"}


def _entity_character(entity: Column) -> Column:
    """The character of one entity such as ``&ccedil;``, ``&#231;`` or ``&#xE7;``; unknown ones stay as written."""
    name = entity.substr(F.lit(2), F.length(entity) - 2)
    named = F.create_map(*[F.lit(x) for item in NAMED_ENTITIES.items() for x in item])
    code = (F.when(F.lower(name).startswith("#x"), F.conv(name.substr(F.lit(3), F.length(name)), 16, 10).try_cast("int"))
            .when(name.startswith("#"), name.substr(F.lit(2), F.length(name)).try_cast("int"))
            .otherwise(F.try_element_at(named, name)))
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    text = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return F.when(code == 0xA0, " ").when(valid, text).otherwise(entity)


def decode_entities(text: Column) -> Column:
    """Named, decimal and hexadecimal HTML entities become their characters, each decoded once."""
    characters = F.transform(F.regexp_extract_all(text, F.lit(ENTITY_RE), 0), _entity_character)
    pieces = F.zip_with(F.split(text, ENTITY_RE), characters, lambda t, c: F.concat(t, F.coalesce(c, F.lit(""))))
    return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)


def cell_text(raw) -> Column:
    """Tags removed, entities decoded, white space runs collapsed to one blank, trimmed."""
    c = raw if isinstance(raw, Column) else F.col(raw)
    t = decode_entities(F.regexp_replace(c, r"(?s)<[^>]*>", ""))
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def row_cells(row_html: Column) -> Column:
    return F.transform(F.regexp_extract_all(row_html, F.lit(CELL_RE), 1), cell_text)


def page_flags(pages: DataFrame) -> DataFrame:
    return (pages.withColumn("not_found", F.col("html").contains(NOT_FOUND_MARKER))
            .withColumn("has_table", F.col("html").rlike(r"(?i)<table\b")))


def page_status(pages: DataFrame) -> DataFrame:
    """Per fetch: not-found flag, table flag, and whether it is the latest usable fetch."""
    flagged = page_flags(pages)
    w = Window.partitionBy("ticker", "kind")
    latest_usable = F.max(F.when(~F.col("not_found"), F.col("fetched_at"))).over(w)
    return flagged.select("ticker", "kind", "fetched_at", "not_found", "has_table",
                          (~F.col("not_found") & (F.col("fetched_at") == latest_usable)).alias("latest"))


def newest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of each ticker in ``pages``: ``ticker``, ``html`` and ``fetched_at``.

    The choice is a hash aggregation over one number per page, the fetch time followed by a hash of
    the content, so pages fetched at one time are told apart; the html is then picked by a join with
    one row per ticker.  Only exact copies of a latest page are left to drop.
    """
    stamp = (F.unix_micros("fetched_at").cast("decimal(17,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)")
             + F.shiftrightunsigned(F.xxhash64("html"), 1).cast("decimal(19,0)"))
    stamped = pages.select("ticker", "html", "fetched_at", stamp.alias("_stamp"))
    newest = stamped.groupBy(F.col("ticker").alias("_t")).agg(F.max("_stamp").alias("_newest"))
    chosen = stamped.join(newest, F.col("ticker").eqNullSafe(F.col("_t")) & (F.col("_stamp") == F.col("_newest")))
    return chosen.select("ticker", "html", "fetched_at").dropDuplicates(["ticker"])


def latest_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Per ticker, the html of the latest fetch of ``kind`` that is not a not-found page."""
    return newest_pages(pages.filter((F.col("kind") == kind) & ~F.col("html").contains(NOT_FOUND_MARKER)))


def page_tables(pages: DataFrame) -> DataFrame:
    """One row per table: position in the page, id attribute and the table html."""
    t = pages.select("ticker", "kind", "fetched_at",
                     F.posexplode(F.regexp_extract_all("html", F.lit(TABLE_RE), 0)).alias("table_pos", "table"))
    tid = F.regexp_extract(F.regexp_extract("table", TABLE_ATTRS_RE, 1), TABLE_ID_RE, 1)
    has_id = F.regexp_extract("table", TABLE_ATTRS_RE, 1).rlike(r"(?i)\bid\s*=")
    return t.withColumn("table_id", F.when(has_id, tid)).withColumn("table_pos", F.col("table_pos").cast("int"))


def page_cells(pages: DataFrame) -> DataFrame:
    """One row per cell of every table of every stored page, with its positions."""
    rows = page_tables(pages).select(
        "ticker", "kind", "fetched_at", "table_pos", "table_id",
        F.posexplode(F.regexp_extract_all("table", F.lit(ROW_RE), 1)).alias("row_idx", "row"))
    cells = rows.select("ticker", "kind", "fetched_at", "table_pos", "table_id", "row_idx",
                        F.posexplode(F.regexp_extract_all("row", F.lit(CELL_RE), 1)).alias("col_idx", "raw"))
    return cells.select("ticker", "kind", "fetched_at", "table_pos", "table_id",
                        F.col("row_idx").cast("int"), F.col("col_idx").cast("int"),
                        cell_text("raw").alias("text"))


def _page_rows(pages: DataFrame, kind: str, table_id: str | None = None) -> DataFrame:
    """Per ticker the html rows, as an array, of one table of its latest page of ``kind``.

    The table is the first with ``table_id``, or the first of the page.  A page
    is one row throughout, so its header and body never have to meet in a join.
    """
    tables = F.regexp_extract_all("html", F.lit(TABLE_RE), 0)
    if table_id is not None:
        tables = F.filter(tables, lambda t: F.regexp_extract(
            F.regexp_extract(t, TABLE_ATTRS_RE, 1), TABLE_ID_RE, 1) == table_id)
    return (latest_pages(pages, kind).select("ticker", F.get(tables, 0).alias("table")).filter(F.col("table").isNotNull())
            .select("ticker", F.regexp_extract_all("table", F.lit(ROW_RE), 0).alias("rows")))


def _with_header(rows: DataFrame) -> DataFrame:
    """The cells ``head`` of the first row holding a header cell, beside each row with data cells."""
    first = F.get(F.filter("rows", lambda r: r.rlike(TH_RE)), 0)
    return (rows.select("ticker", row_cells(first).alias("head"),
                        F.posexplode(F.filter("rows", lambda r: r.rlike(TD_RE))).alias("row_idx", "row"))
            .filter(F.col("head").isNotNull())
            .select("ticker", "head", "row_idx", row_cells(F.col("row")).alias("cells")))


# ---------------------------------------------------------------- values

def clean_value(text, dash_as_zero: bool) -> Column:
    """Strip ``R$``, ``%`` and `` Bilhões`` (no scaling), read ``(x)`` as -x, parse locale numbers.

    A value that is ``-`` or whose first ``-`` is its last character is NULL,
    or 0 with ``dash_as_zero``.
    """
    t = text if isinstance(text, Column) else F.col(text)
    s = F.regexp_replace(F.regexp_replace(F.regexp_replace(t, r"R\$", ""), "%", ""), " Bilhões", "")
    s = F.trim(s)
    dash = (F.instr(s, "-") > 0) & (F.instr(s, "-") == F.length(s))
    neg = s.rlike(r"^\(.*\)$")
    core = F.regexp_replace(F.regexp_replace(s, r"^\((.*)\)$", "$1"), r"\s+", "")
    core = F.regexp_replace(F.regexp_replace(core, r"\.", ""), ",", ".")
    num = F.when(core.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), core.cast("double"))
    num = F.when(neg, -num).otherwise(num)
    return F.when(dash, F.lit(0.0) if dash_as_zero else F.lit(None).cast("double")).otherwise(num)


def percent_value(text, as_fraction: bool = False) -> Column:
    """``12,5%`` as 12.5, where a lone ``-`` is 0, or as the fraction 0.125, where a lone ``-`` is NULL."""
    value = clean_value(text, dash_as_zero=not as_fraction)
    return value / 100 if as_fraction else value


def plain_number(text) -> Column:
    """``R$``, blanks and thousands dots removed, comma as decimal; ``-`` or other text is NULL."""
    t = text if isinstance(text, Column) else F.col(text)
    core = F.regexp_replace(F.regexp_replace(t, r"R\$", ""), r"\s+", "")
    core = F.regexp_replace(F.regexp_replace(core, r"\.", ""), ",", ".")
    return F.when(core.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), core.cast("double"))


def history_values(pages: DataFrame, kind: str, table_id: str, dash_as_zero: bool,
                   name_col: str, as_fraction: bool = False) -> DataFrame:
    """Year-as-column grids: name, a skipped cell, then values paired with header years."""
    body = _with_header(_page_rows(pages, kind, table_id)).withColumn(
        "years", F.filter("head", lambda c: c.rlike(r"^\d{4}$")))
    vals = F.filter(F.slice("cells", F.lit(3), F.size("cells")), lambda c: c != "")
    pairs = F.transform(F.sequence(F.lit(1), F.least(F.size(vals), F.size("years"))),
                        lambda i: F.named_struct(F.lit("y"), F.element_at("years", i), F.lit("v"), F.element_at(vals, i)))
    pairs = F.when(F.least(F.size(vals), F.size("years")) > 0, pairs).otherwise(F.array())
    out = body.select("ticker", F.trim(F.element_at("cells", 1)).alias(name_col), F.inline(pairs))
    value = clean_value(F.col("v"), dash_as_zero)
    if as_fraction:
        value = F.when(F.col("v").contains("%"), percent_value("v", as_fraction=True)).otherwise(value)
    return out.select("ticker", name_col, F.col("y").cast("int").alias("year"),
                      value.alias("value"))


def indicator_history_values(pages: DataFrame, as_fraction: bool = False) -> DataFrame:
    """Indicators per year; with ``as_fraction`` cells marked ``%`` are fractions (0.125 for 12,5%)."""
    return history_values(pages, "indicators", "table-indicators-history", False, "indicator", as_fraction)


def results_history_values(pages: DataFrame) -> DataFrame:
    return history_values(pages, "results", "table-balance-results", True, "item")


# ---------------------------------------------------------------- statements

def statement_values(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical metric values per fiscal year from each ticker's latest statement page.

    Header labels map to metrics through the alias table (exact after
    trimming; the lowest priority wins).  Periods ``YYYY`` or ``12/YYYY`` give
    the year; a repeated year keeps the later row.  ``-`` is 0; percent
    metrics keep the number; other amounts are millions, truncated toward zero
    then multiplied by 1,000,000.
    """
    body = _with_header(_page_rows(pages, "statement"))
    period = F.trim(F.get("cells", 0))
    year = F.when(period.rlike(r"^(\d{4}|12/\d{4})$"), F.regexp_extract(period, r"(\d{4})$", 1).cast("int"))
    cells = (body.select("ticker", "row_idx", "cells", year.alias("year"), F.posexplode("head").alias("col_idx", "label"))
             .filter(F.col("year").isNotNull() & (F.col("col_idx") > 0)))
    labelled = cells.join(aliases.select("alias", "metric", "priority"), F.trim("label") == F.col("alias"))
    # the later row of a year wins, then the alias of the lowest priority
    texts = labelled.groupBy("ticker", "year", "metric").agg(F.min_by(
        F.get("cells", F.col("col_idx")), F.struct(-F.col("row_idx"), "priority", "col_idx")).alias("text"))
    t = F.trim("text")
    # parse once in its own projection: the parsed number feeds several branches below
    parsed = texts.filter(F.col("text").isNotNull()).select(
        "ticker", "year", "metric", (t == "").alias("_empty"),
        clean_value(F.regexp_replace(t, "%", ""), dash_as_zero=True).alias("_num"))
    num = F.col("_num")
    pct = F.col("metric").isin(*PERCENT_METRICS)
    millions = F.when(num.isNotNull(), (F.when(num < 0, F.ceil(num)).otherwise(F.floor(num))) * 1_000_000.0)
    value = F.when(F.col("_empty"), F.lit(None).cast("double")).when(pct, num).otherwise(millions.cast("double"))
    return parsed.select("ticker", "year", "metric", value.alias("value"))


def statement_wide(values: DataFrame, columns=STATEMENT_COLUMNS) -> DataFrame:
    """One accounts-shaped row per (ticker, year); absent metrics are NULL."""
    return (values.filter(F.col("metric").isin(*columns))
            .groupBy("ticker", "year").pivot("metric", list(columns)).agg(F.first("value"))
            .select("ticker", "year", *[F.col(c).cast("double").alias(c) for c in columns]))


def first_load_rows(values: DataFrame) -> DataFrame:
    """The accounts rows a first load appends: its ten metrics, -1 where the page has no figure.

    ``values`` are those of ``statement_values``; every (ticker, year) in them gets a row, even one
    whose only figures are outside the ten.
    """
    wide = values.groupBy("ticker", "year").pivot("metric", FIRST_LOAD_COLUMNS).agg(F.first("value"))
    return mark_missing(wide, FIRST_LOAD_COLUMNS)


# ---------------------------------------------------------------- snapshots

def snapshot_pairs(html: Column) -> Column:
    """Array of (label, value) texts: each label element followed by a value element."""
    elems = F.regexp_extract_all(html, F.lit(r'(?is)<([a-z0-9]+)\b[^>]*class="(?:label|value)"[^>]*>.*?</\1>'), 0)
    kinds = F.transform(elems, lambda e: F.regexp_extract(e, r'class="(label|value)"', 1))
    texts = F.transform(elems, cell_text)
    n = F.size(elems)
    idx = F.filter(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: i < n)
    pairs = F.transform(idx, lambda i: F.named_struct(
        F.lit("k1"), F.element_at(kinds, i), F.lit("label"), F.element_at(texts, i),
        F.lit("k2"), F.element_at(kinds, i + 1), F.lit("value"), F.element_at(texts, i + 1)))
    return F.filter(pairs, lambda p: (p["k1"] == "label") & (p["k2"] == "value"))


def labelled_value(pairs: Column, label: str) -> Column:
    """The text of the first pair whose label equals ``label`` after trimming; NULL if none."""
    return F.get(F.filter(pairs, lambda p: F.trim(p["label"]) == label), 0)["value"]


def snapshot_fields(pages: DataFrame) -> DataFrame:
    latest = latest_pages(pages, "snapshot").withColumn("_p", snapshot_pairs(F.col("html")))
    return latest.select("ticker", *[plain_number(labelled_value(F.col("_p"), lab)).alias(name)
                                     for name, lab in SNAPSHOT_LABELS.items()])


def snapshot_earnings_yield(fields: DataFrame, listings: DataFrame) -> DataFrame:
    """100 x EBIT / EV (market cap when EV is NULL or 0), else 100 x EPS / price; 2 places."""
    base = F.when(F.col("ev").isNull() | (F.col("ev") == 0), F.col("market_cap")).otherwise(F.col("ev"))
    div = F.try_divide
    y = F.when(F.col("ebit").isNotNull(), div(F.lit(100.0) * F.col("ebit"), base)) \
        .otherwise(div(F.lit(100.0) * F.col("eps"), F.col("price")))
    return (fields.join(listings.select("ticker", "price"), "ticker", "left")
            .select("ticker", round2(y).alias("earnings_yield")))


# ---------------------------------------------------------------- dividend pages

def _body_cells(pages: DataFrame, kind: str, table_id: str) -> DataFrame:
    """Cells of every row after the table's first."""
    return (_page_rows(pages, kind, table_id)
            .select("ticker", F.explode(F.slice("rows", F.lit(2), F.size("rows"))).alias("row"))
            .select("ticker", row_cells(F.col("row")).alias("cells")))


def annual_dividend_pages(pages: DataFrame) -> DataFrame:
    """Yearly dividend totals (a repeated year adds up)."""
    cells = _body_cells(pages, "dividends", "resultado-anual")
    y = F.trim(F.get("cells", 0))
    return (cells.filter(y.rlike(r"^\d{4}$"))
            .select("ticker", y.cast("int").alias("year"), plain_number(F.get("cells", 1)).alias("amount"))
            .groupBy("ticker", "year").agg(F.sum("amount").alias("amount")))


def fund_payment_pages(pages: DataFrame) -> DataFrame:
    """Individual fund payments: payment date (cell 2, day-first) and amount (cell 3)."""
    cells = _body_cells(pages, "payments", "resultado")
    paid = F.try_to_timestamp(F.trim(F.get("cells", 2)), F.lit("dd/MM/yyyy")).cast("date")
    return cells.select("ticker", paid.alias("paid_on"), F.year(paid).alias("year"),
                        plain_number(F.get("cells", 3)).alias("amount"))


# DuckDB statement of page_status, used by the tests.
PAGE_STATUS_SQL = f"""
SELECT ticker, kind, fetched_at,
       contains(html, '{NOT_FOUND_MARKER}') AS not_found,
       regexp_matches(html, '(?i)<table\\b') AS has_table,
       NOT contains(html, '{NOT_FOUND_MARKER}')
         AND fetched_at = max(CASE WHEN NOT contains(html, '{NOT_FOUND_MARKER}') THEN fetched_at END)
                          OVER (PARTITION BY ticker, kind) AS latest
FROM filing_pages
"""
