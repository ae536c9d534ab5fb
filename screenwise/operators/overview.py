"""Company overview pages to ratios.

An overview page spreads its figures over several tables without ids: a label
cell, which starts with a help mark, is followed by the cell with its value.
A label that the page lacks and a value that is empty are different findings:
banks, for one, show no net debt at all, which counts as no debt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round2
from .pages import cell_text, newest_pages

DATA_CELL_RE = r"(?is)<td\b[^>]*>.*?</td>"
LABEL_CELL_RE = r"""(?is)^<td\b[^>]*\bclass\s*=\s*["'][^"']*\blabel\b"""

OVERVIEW_LABELS = {"net_debt": "Dív. Líquida", "equity": "Patrim. Líq", "net_income": "Lucro Líquido",
                   "assets": "Ativo", "current_ratio": "Liquidez Corr", "price_to_book": "P/VP"}


def overview_number(text: Column) -> Column:
    """``1.234,56`` as 1234.56; ``-``, empty and any other text are NULL."""
    t = F.trim(text)
    digits = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(t.rlike(r"^-?[0-9][0-9.]*(,[0-9]+)?$"), digits.try_cast("double"))


def labelled_cells(html: Column) -> Column:
    """Array of (label, value): every label cell with the text of the value cell after it, NULL without one."""
    cells = F.transform(F.regexp_extract_all(html, F.lit(DATA_CELL_RE), 0), lambda c: F.named_struct(
        F.lit("is_label"), c.rlike(LABEL_CELL_RE), F.lit("text"), cell_text(c)))
    after = lambda c: F.concat(F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))), F.array(F.lit(None)))
    pairs = F.zip_with(cells, after(cells), lambda c, then: F.named_struct(
        F.lit("is_label"), c["is_label"], F.lit("label"), F.trim(F.regexp_replace(c["text"], r"^\s*\?", "")),
        F.lit("value"), F.when(~then["is_label"], then["text"])))
    return F.filter(pairs, lambda p: p["is_label"])


def snapshot_ratios(pages: DataFrame) -> DataFrame:
    """Leverage, return on assets, liquidity and price-to-book from each ticker's latest page with a table.

    Of a label that appears twice the first counts.  Without a net debt label the leverage is 0, and so
    are liquidity and price-to-book without theirs; a value that is not a number gives NULL.
    """
    latest = newest_pages(pages.filter(F.col("html").rlike(r"(?i)<table\b")))
    cells = latest.select("ticker", labelled_cells(F.col("html")).alias("cells"))
    first = lambda label: F.get(F.filter("cells", lambda p: p["label"] == label), 0)
    found = cells.select("ticker", *[first(label).alias(name) for name, label in OVERVIEW_LABELS.items()])
    value = lambda name: overview_number(F.col(name)["value"])
    shown = lambda name: F.when(F.col(name).isNull(), 0.0).otherwise(value(name))
    return found.select(
        "ticker",
        F.when(F.col("net_debt").isNull(), 0.0)
        .otherwise(round2(F.try_divide(value("net_debt"), value("equity")))).alias("net_debt_to_equity"),
        round2(F.try_divide(100 * value("net_income"), value("assets"))).alias("return_on_assets"),
        shown("current_ratio").alias("current_ratio"), shown("price_to_book").alias("price_to_book"))
