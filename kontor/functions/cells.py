"""Reading typed values out of decoded sheet cells.

A decoded sheet row is `(file, row_no, cells)` where `cells` is an array of
`struct<text string, number double, date date>` and at most one field of a
cell is set, so the number 7 and the text '007' stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY = "decimal(18,2)"
QTY = "decimal(18,6)"

# Strict day.month.four-digit-year text, one or two digits for day and month.
_DMY = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def cell(cells: Column | str, n: int) -> Column:
    """The n-th cell (1-based); null beyond the end of the row."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.try_element_at(cells, F.lit(n))


def cell_text(c: Column) -> Column:
    return c.getField("text")


def cell_is_empty(c: Column) -> Column:
    """True when no field of the cell is set (blank text counts as unset)."""
    txt = F.trim(c.getField("text"))
    return (F.coalesce(txt, F.lit("")) == F.lit("")) & c.getField("number").isNull() \
        & c.getField("date").isNull()


def key_text(c: Column) -> Column:
    """Make a key cell joinable: a number becomes its integer, rounded
    half-even, without exponent or decimals; text is trimmed; empty text and
    empty cells are null."""
    num = c.getField("number")
    as_int = F.bround(num, 0).try_cast("decimal(38,0)").cast("string")
    txt = F.trim(c.getField("text"))
    return F.when(num.isNotNull(), as_int).when(txt != F.lit(""), txt)


def dmy_date(text: Column) -> Column:
    """Parse trimmed `d.M.yyyy` text strictly; impossible dates give null."""
    t = F.trim(text)
    return F.when(t.rlike(_DMY), F.try_to_date(t, "d.M.yyyy"))


def cell_date(c: Column) -> Column:
    """A date cell, else its text read as day.month.four-digit-year."""
    return F.coalesce(c.getField("date"), dmy_date(c.getField("text")))


def cell_money(c: Column) -> Column:
    """A numeric cell rounded half-even to cents; null when empty."""
    return F.bround(c.getField("number"), 2).try_cast(MONEY)


def cell_qty(c: Column) -> Column:
    """A numeric cell as a quantity (six decimals); text read as a number."""
    num = F.coalesce(c.getField("number"), F.trim(c.getField("text")).try_cast("double"))
    return F.bround(num, 6).try_cast(QTY)


def stripped(text: Column) -> Column:
    """XML text without the white space around it, line breaks included."""
    return F.btrim(text, F.lit(" \t\r\n"))
