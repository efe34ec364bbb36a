"""Spreadsheet order intake: order lists become sales orders with a ship-to
partner, a contact person and priced lines.

Two lookups that are naturally nested loops are turned into equi-joins:

* Partner names: a ship-to name becomes a LIKE pattern whose every character
  outside a-z is a wildcard. A name can only match if it contains every
  letter run of the pattern, so each pattern is joined on its rarest letter
  n-gram (trigram, or the whole run when shorter) against the n-grams of the
  candidates, and the exact LIKE runs on that block only.
* Contacts: a contact matches when the sheet phone's digits end with its
  digits, so the sheet digits are exploded into their suffixes and joined on
  (partner, digits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from kontor.functions.cells import MONEY, QTY, cell, cell_date, cell_money, cell_qty, key_text
from kontor.functions.scan import running
from kontor.operators.issues import make_issues

SHEET_WIDTH = 26
SWITCHBOARD_NAMES = ("Zentrale", "eSelling,")


def _sheet_frame(rows: DataFrame, prefix: str) -> DataFrame:
    """Order-list rows only, one per (file, row_no); the dedup shuffles on
    both keys, so one very large file still spreads over many tasks."""
    return rows.filter(F.col("file").startswith(prefix)).dropDuplicates(["file", "row_no"])


def _checked(rows: DataFrame, prefix: str) -> DataFrame:
    """Each row with its file's facts: any row of the wrong width, and the
    first row from row 2 on without an order number. The facts are a grouped
    aggregate (partially aggregated per task) joined back on the file."""
    sheet = _sheet_frame(rows, prefix).withColumn("order_no", key_text(cell("cells", 1)))
    per_file = sheet.groupBy("file").agg(
        F.max(F.size("cells") != SHEET_WIDTH).alias("bad_width"),
        F.min(F.when((F.col("row_no") >= 2) & F.col("order_no").isNull(), F.col("row_no"))).alias("stop_row"))
    return sheet.join(per_file, "file")


def sheet_rows(rows: DataFrame, prefix: str = "bestellungen/") -> DataFrame:
    """Data rows of accepted order lists (exactly 26 cells in every row),
    from row 2 to before the first blank order number, each with the first
    row of its run (`run_row`). A run is a stretch of equal order numbers."""
    data = (_checked(rows, prefix)
            .filter(~F.col("bad_width") & (F.col("row_no") >= 2)
                    & (F.col("stop_row").isNull() | (F.col("row_no") < F.col("stop_row")))))
    with_prev = running(data, ["file"], "row_no", prevs={"prev_order": F.col("order_no")})
    starts = ~F.coalesce(F.col("prev_order.v") == F.col("order_no"), F.lit(False))
    runs = running(with_prev, ["file"], "row_no", lasts={"run_row": F.when(starts, F.col("row_no"))})
    return runs.select("file", F.col("row_no").cast("int").alias("row_no"), F.col("run_row").cast("int"),
                       "order_no", "cells")


def rejected_sheets(rows: DataFrame, prefix: str = "bestellungen/") -> DataFrame:
    bad = _checked(rows, prefix).filter("bad_width").select("file").distinct()
    return make_issues(bad, "split_sheet_orders", F.col("file"), F.col("file"), "wrong_width",
                       detail=f"rows must have exactly {SHEET_WIDTH} cells")


def _text(c: Column) -> Column:
    """A cell as it stands: its text, or its number written as an integer."""
    return F.coalesce(c.getField("text"), key_text(c))


def split_orders(sheet: DataFrame) -> DataFrame:
    """One row per run of equal order numbers, header fields from its first row."""
    def c(n: int) -> Column:
        return cell("cells", n)

    firsts = sheet.filter(F.col("row_no") == F.col("run_row")).select(
        "file", F.col("run_row").alias("first_row"), "order_no",
        key_text(c(2)).alias("contract"), key_text(c(4)).alias("purchasing_group"),
        cell_date(c(7)).alias("dateordered"), cell_date(c(15)).alias("datepromised"),
        c(17).getField("text").alias("ship_to_name"), _text(c(25)).alias("phone"))
    sizes = sheet.groupBy("file", F.col("run_row").alias("first_row")).agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"))
    desc = F.concat_ws("-", F.coalesce(F.col("purchasing_group"), F.lit("")),
                       F.coalesce(F.col("order_no"), F.lit("")), F.coalesce(F.col("contract"), F.lit("")))
    return firsts.join(sizes, ["file", "first_row"]).withColumn("description", desc)


# ---------------------------------------------------------------- partners ----

def name_pattern(name: Column) -> Column:
    """LIKE pattern of a ship-to name: lower case, every character outside a-z
    a wildcard, matched anywhere in the candidate's name."""
    return F.concat(F.lit("%"), F.regexp_replace(F.lower(name), "[^a-z]+", "%"), F.lit("%"))


def _grams_of_size(text: Column, n: int) -> Column:
    """All substrings of length n (empty strings where the text is shorter)."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                       lambda i: F.substring(text, i, n))


def _grams(text: Column, sizes=(1, 2, 3)) -> Column:
    """All substrings of the given lengths."""
    parts = [_grams_of_size(text, n) for n in sizes]
    return F.array_distinct(F.filter(F.flatten(F.array(*parts)), lambda g: F.length(g) > 0))


def match_partner_names(orders: DataFrame, partners: DataFrame, bill_to: int, client: int,
                        org: int) -> DataFrame:
    """Ship-to partner of each order among the partners billed through
    `bill_to`: 'unique', 'ambiguous' (lowest id wins) or 'fallback' (bill_to)."""
    cand = (partners.filter((F.col("isactive") == "Y") & (F.col("ad_client_id") == client)
                            & F.col("ad_org_id").isin(0, org) & (F.col("billto_bpartner_id") == bill_to))
            .select("c_bpartner_id", F.lower("name").alias("lname")))
    cand_grams = cand.select("c_bpartner_id", "lname", F.explode(_grams(F.col("lname"))).alias("gram"))
    freq = cand_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    patterns = (orders.select("ship_to_name").distinct()
                .withColumn("pattern", name_pattern(F.col("ship_to_name")))
                .withColumn("words", F.filter(F.split(F.regexp_replace(F.lower("ship_to_name"), "[^a-z]+", " "),
                                                      " "), lambda w: F.length(w) > 0)))
    keyed = patterns.filter(F.size("words") > 0)
    pat_grams = keyed.select("ship_to_name", "pattern", F.explode(F.flatten(F.transform(
        "words", lambda w: F.when(F.length(w) >= 3, _grams(w, (3,))).otherwise(F.array(w))))).alias("gram"))
    block = (pat_grams.join(freq, "gram", "left")
             .groupBy("ship_to_name", "pattern")
             .agg(F.min_by("gram", F.coalesce(F.col("freq"), F.lit(0))).alias("gram")))
    hits = (block.join(cand_grams, "gram")
            .filter(F.like(F.col("lname"), F.col("pattern")))
            .groupBy("ship_to_name")
            .agg(F.count_distinct("c_bpartner_id").cast("int").alias("n_matches"),
                 F.min("c_bpartner_id").alias("best")))
    # A pattern without letters matches every candidate: one scalar aggregate.
    everyone = cand.agg(F.count(F.lit(1)).cast("int").alias("n"), F.min("c_bpartner_id").alias("best")).first()
    letterless = (patterns.filter((F.size("words") == 0) & F.col("ship_to_name").isNotNull())
                  .select("ship_to_name", F.lit(everyone["n"]).cast("int").alias("n_matches"),
                          F.lit(everyone["best"]).cast("bigint").alias("best")))
    per_name = hits.unionByName(letterless)
    j = orders.join(per_name, "ship_to_name", "left")
    n = F.coalesce(F.col("n_matches"), F.lit(0))
    how = F.when(n == 1, F.lit("unique")).when(n > 1, F.lit("ambiguous")).otherwise(F.lit("fallback"))
    return j.select("file", "first_row",
                    F.when(n > 0, F.col("best")).otherwise(F.lit(bill_to)).cast("bigint").alias("c_bpartner_id"),
                    n.cast("int").alias("n_matches"), how.alias("how"))


# ---------------------------------------------------------------- contacts ----

def digits(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[^0-9]", "")


def match_contacts(orders: DataFrame, partners_of_orders: DataFrame, contacts: DataFrame,
                   client: int, org: int, fallback: int) -> DataFrame:
    """Contact person of each order from its partner's contacts by phone
    digits and switchboard entries ('phone', 'switchboard' or 'fallback')."""
    cons = (contacts.filter((F.col("isactive") == "Y") & (F.col("ad_client_id") == client)
                            & F.col("ad_org_id").isin(0, org) & F.col("c_bpartner_id").isNotNull())
            .select("ad_user_id", "c_bpartner_id", digits(F.col("phone")).alias("digits"),
                    F.col("name").isin(*SWITCHBOARD_NAMES).alias("switchboard")))
    o = (orders.select("file", "first_row", digits(F.col("phone")).alias("sheet_digits"))
         .join(partners_of_orders.select("file", "first_row", "c_bpartner_id"), ["file", "first_row"]))
    suffixes = o.select("file", "first_row", "c_bpartner_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("sheet_digits"), F.lit(1))),
        lambda i: F.substring(F.col("sheet_digits"), i, F.length("sheet_digits")))).alias("digits")) \
        .filter(F.length("digits") > 0)
    phone_hits = (suffixes.join(cons.filter(F.length("digits") > 0), ["c_bpartner_id", "digits"])
                  .groupBy("file", "first_row")
                  .agg(F.count_if("switchboard").alias("n_switch_hits"),
                       F.min("ad_user_id").alias("phone_user")))
    boards = (cons.filter("switchboard").groupBy("c_bpartner_id")
              .agg(F.min("ad_user_id").alias("board_user")))
    j = o.join(phone_hits, ["file", "first_row"], "left").join(boards, "c_bpartner_id", "left")
    by_phone = F.coalesce(F.col("n_switch_hits"), F.lit(0)) >= 2
    how = (F.when(by_phone, F.lit("phone")).when(F.col("board_user").isNotNull(), F.lit("switchboard"))
           .otherwise(F.lit("fallback")))
    user = (F.when(by_phone, F.col("phone_user")).when(F.col("board_user").isNotNull(), F.col("board_user"))
            .otherwise(F.lit(fallback)))
    return j.select("file", "first_row", user.cast("bigint").alias("ad_user_id"), how.alias("how"))


# ---------------------------------------------------------------- orders ----

def create_orders(orders: DataFrame, partners_of_orders: DataFrame, contacts_of_orders: DataFrame,
                  sales_orders: DataFrame, client: int, bill_to: int) -> DataFrame:
    """A sales order per run unless its reference exists already
    ('skip_existing') or an earlier run of the file has it ('skip_repeat')."""
    existing = (sales_orders.filter((F.col("ad_client_id") == client) & F.col("poreference").isNotNull())
                .select(F.col("poreference").alias("order_no")).distinct().withColumn("exists", F.lit(True)))
    first_of_number = orders.groupBy("file", "order_no").agg(F.min("first_row").alias("earliest_row"))
    j = (orders.join(existing, "order_no", "left")
         .join(first_of_number, ["file", "order_no"])
         .withColumn("repeat", F.col("first_row") > F.col("earliest_row"))
         .join(partners_of_orders.select("file", "first_row", "c_bpartner_id"), ["file", "first_row"], "left")
         .join(contacts_of_orders.select("file", "first_row", "ad_user_id"), ["file", "first_row"], "left"))
    action = (F.when(F.coalesce(F.col("exists"), F.lit(False)), F.lit("skip_existing"))
              .when(F.col("repeat"), F.lit("skip_repeat")).otherwise(F.lit("create")))
    return j.select("file", "first_row", "order_no", action.alias("action"), "c_bpartner_id", "ad_user_id",
                    F.lit(bill_to).cast("bigint").alias("bill_bpartner_id"),
                    "description", "dateordered", "datepromised")


def build_lines(sheet: DataFrame, created: DataFrame, products: DataFrame, vendor_products: DataFrame,
                client: int, suffix: str = "") -> DataFrame:
    """Priced order lines of created runs; a line whose net amount differs
    from the sheet's by 0.01 or more is kept but flagged."""
    def c(n: int) -> Column:
        return cell("cells", n)

    live = created.filter(F.col("action") == "create").select("file", F.col("first_row").alias("run_row"))
    rows = sheet.join(live, ["file", "run_row"], "left_semi").select(
        "file", "row_no", key_text(c(9)).alias("material"),
        key_text(c(8)).try_cast("int").alias("line"), cell_qty(c(13)).alias("quantity"),
        cell_money(c(11)).alias("sheet_net"))
    prods = (products.filter(F.col("ad_client_id") == client)
             .groupBy(F.col("value")).agg(F.min("m_product_id").alias("m_product_id")))
    prices = (vendor_products.filter(F.col("iscurrentvendor") == "Y")
              .groupBy("m_product_id").agg(F.max_by("pricelist", "c_bpartner_id").alias("price")))
    j = (rows.join(prods, F.concat(F.col("material"), F.lit(suffix)) == F.col("value"), "left")
         .join(prices, "m_product_id", "left"))
    net = F.round(F.col("quantity") * F.col("price"), 2).cast(MONEY)
    verdict = (F.when(F.col("m_product_id").isNull(), F.lit("no_product"))
               .when(net.isNull() | (F.abs(net - F.col("sheet_net")) >= F.lit(0.01))
                     | F.col("sheet_net").isNull(), F.lit("flagged"))
               .otherwise(F.lit("accepted")))
    return j.select("file", "row_no", "line", "m_product_id", "quantity", F.col("price").cast(QTY),
                    F.when(F.col("m_product_id").isNotNull(), net).alias("net"), verdict.alias("verdict"))
