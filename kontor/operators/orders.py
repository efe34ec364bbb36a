"""Order intake from XML documents: parties, customers, items, products,
prices, orders and order lines.

Lookups that the original process ran per item become joins: the customer
lookup on name *or* value explodes both columns into one join key; the SKU
suffix match explodes each catalogue SKU into its suffixes and equi-joins on
(vendor, suffix). "First" and "last" occurrence in arrival order are
min/max of an ordering struct in a grouped aggregate, which combines partially
on the map side, so a product ordered in every document is no hot spot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from kontor.functions.cells import stripped

QTY = "decimal(18,6)"

# Month abbreviations accepted in dd.MMM.yyyy dates, English and German, lower case.
MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "mär": 3, "apr": 4, "may": 5, "mai": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "okt": 10, "nov": 11, "dec": 12, "dez": 12,
}

_ISO = (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?"
        r"(Z|[+-]\d{2}:?\d{2})?$")
_DMY = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$"
_DMONY = r"^(\d{2})\.(\p{L}{3})\.(\d{4})$"


def _int(s: Column, pattern: str, idx: int) -> Column:
    return F.nullif(F.regexp_extract(s, pattern, idx), F.lit("")).try_cast("int")


def parse_document_date(raw: Column) -> Column:
    """Normalise a document date to a timestamp without zone in UTC.

    Tried strictly in order: ISO date-time with offset (converted to UTC), ISO
    date-time without offset (as is), d.M.yyyy and dd.MMM.yyyy with English or
    German month abbreviations in any case (both at midnight). Impossible
    dates give null. Parsing is by components, so the session zone does not
    matter.
    """
    s = F.trim(raw)
    iso = s.rlike(_ISO)
    secs = F.coalesce(F.nullif(F.regexp_extract(s, _ISO, 6), F.lit("")), F.lit("0")).cast("int")
    frac = F.coalesce(F.nullif(F.regexp_extract(s, _ISO, 7), F.lit("")), F.lit(".0"))
    seconds = (secs.cast("decimal(18,9)") + F.concat(F.lit("0"), frac).try_cast("decimal(18,9)"))
    local = F.try_make_timestamp_ntz(_int(s, _ISO, 1), _int(s, _ISO, 2), _int(s, _ISO, 3),
                                     _int(s, _ISO, 4), _int(s, _ISO, 5), seconds.cast("decimal(16,6)"))
    off = F.regexp_extract(s, _ISO, 8)
    off_digits = F.regexp_replace(off, ":", "")
    off_minutes = (F.substring(off_digits, 2, 2).cast("int") * 60 + F.substring(off_digits, 4, 2).cast("int"))
    signed = F.when(off == "Z", F.lit(0)).when(off.startswith("-"), -off_minutes).otherwise(off_minutes)
    iso_ts = F.when(off == "", local).otherwise(F.timestamp_add("MINUTE", -signed, local))
    dmy = F.try_make_timestamp_ntz(_int(s, _DMY, 3), _int(s, _DMY, 2), _int(s, _DMY, 1),
                                   F.lit(0), F.lit(0), F.lit(0))
    month_map = F.create_map(*[F.lit(x) for kv in MONTHS.items() for x in kv])
    mon = F.try_element_at(month_map, F.lower(F.regexp_extract(s, _DMONY, 2)))
    dmony = F.try_make_timestamp_ntz(_int(s, _DMONY, 3), mon, _int(s, _DMONY, 1),
                                     F.lit(0), F.lit(0), F.lit(0))
    return (F.when(iso, iso_ts)
            .when(s.rlike(_DMY), dmy)
            .when(s.rlike(_DMONY), dmony))


def document_dates(docs: DataFrame) -> DataFrame:
    """path, order_date (UTC, no zone) and ok for each order document."""
    d = parse_document_date(F.col("order_date_raw"))
    return docs.select("path", d.alias("order_date"), d.isNotNull().alias("ok"))


# ---------------------------------------------------------------- parties ----

ROLES = ("supplier", "buyer", "invoice_recipient", "delivery")


def _party_id(role: str) -> Column:
    parties = F.coalesce(F.col("order.ORDER_HEADER.ORDER_INFO.PARTIES.PARTY"), F.array())
    with_role = F.filter(parties, lambda p: F.exists(F.coalesce(p.getField("PARTY_ROLE"), F.array()),
                                                      lambda r: stripped(r) == F.lit(role)))
    first = F.try_element_at(with_role, F.lit(1))
    ident = F.try_element_at(first.getField("PARTY_ID"), F.lit(1))
    return stripped(ident.getField("_VALUE"))


def resolve_parties(docs: DataFrame) -> DataFrame:
    """Supplier, buyer, invoice recipient and delivery party of each order.

    A buyer or recipient equal to the supplier (ignoring case) is replaced by
    the leading word of the last delivery-note remark (letters, digits or
    underscores at the very start of the untrimmed text; none if the remark
    starts otherwise or spans lines), else by the delivery party.
    """
    remarks = F.coalesce(F.col("order.ORDER_HEADER.ORDER_INFO.REMARKS"), F.array())
    notes = F.filter(remarks, lambda r: r.getField("_type") == F.lit("deliverynote"))
    last_note = F.try_element_at(notes, F.lit(-1)).getField("_VALUE")
    word = F.when(~last_note.rlike(r"[\r\n]"),
                  F.nullif(F.regexp_extract(last_note, r"^([\p{L}\p{N}_]+)", 1), F.lit("")))
    base = docs.select("path", *[_party_id(r).alias(f"{r}_raw") for r in ROLES],
                       word.alias("note_word"))
    sup = F.lower(F.col("supplier_raw"))
    repl = F.coalesce(F.col("note_word"), F.col("delivery_raw"))
    buyer_same = F.coalesce(F.lower(F.col("buyer_raw")) == sup, F.lit(False))
    rec_same = F.coalesce(F.lower(F.col("invoice_recipient_raw")) == sup, F.lit(False))
    return base.select(
        "path", F.col("supplier_raw").alias("supplier_id"),
        F.when(buyer_same, repl).otherwise(F.col("buyer_raw")).alias("buyer_id"),
        F.when(rec_same, repl).otherwise(F.col("invoice_recipient_raw")).alias("recipient_id"),
        F.col("delivery_raw").alias("delivery_id"),
        buyer_same.alias("replaced"))


def resolve_customers(parties: DataFrame, partners: DataFrame, client: int, fallback: int) -> DataFrame:
    """The one active customer whose name or value equals the buyer, else the
    delivery party, else the fallback partner. Two or more hits fail a step."""
    cand = partners.filter((F.col("ad_client_id") == client) & (F.col("isactive") == "Y")
                           & (F.col("iscustomer") == "Y"))
    keys = (cand.select("c_bpartner_id", F.explode(F.array_distinct(F.array("name", "value"))).alias("k"))
            .filter(F.col("k").isNotNull()).distinct()
            .groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("c_bpartner_id").alias("hit")))
    b = keys.select(F.col("k").alias("b_k"), F.col("n").alias("b_n"), F.col("hit").alias("b_hit"))
    d = keys.select(F.col("k").alias("d_k"), F.col("n").alias("d_n"), F.col("hit").alias("d_hit"))
    j = (parties.join(b, F.col("buyer_id") == F.col("b_k"), "left")
         .join(d, F.col("delivery_id") == F.col("d_k"), "left"))
    how = (F.when(F.col("b_n") == 1, F.lit("buyer"))
           .when(F.col("d_n") == 1, F.lit("delivery"))
           .otherwise(F.lit("fallback")))
    partner = (F.when(F.col("b_n") == 1, F.col("b_hit"))
               .when(F.col("d_n") == 1, F.col("d_hit"))
               .otherwise(F.lit(fallback)))
    return j.select("path", partner.cast("bigint").alias("c_bpartner_id"), how.alias("how"))


# ---------------------------------------------------------------- items ----

def price_items(docs: DataFrame) -> DataFrame:
    """Flatten order items with unit price, VAT rate and description."""
    items = F.coalesce(F.col("order.ORDER_ITEM_LIST.ORDER_ITEM"), F.array())
    x = docs.select("path", "modified", F.posexplode(items).alias("pos", "it"))
    it = F.col("it")
    price = it.getField("PRODUCT_PRICE_FIX")
    amount = stripped(price.getField("PRICE_AMOUNT")).try_cast(QTY)
    pqty = stripped(price.getField("PRICE_QUANTITY")).try_cast(QTY)
    taxes = F.coalesce(price.getField("TAX_DETAILS_FIX"), F.array())
    vat = F.try_element_at(F.filter(taxes, lambda t: stripped(t.getField("TAX_TYPE")) == F.lit("VAT")),
                           F.lit(-1))
    unit_price = F.when(F.coalesce(pqty, F.lit(0)) == 0, amount) \
        .otherwise(F.round(F.try_divide(amount, pqty), 6))
    pid = stripped(it.getField("PRODUCT_ID").getField("SUPPLIER_PID"))
    return x.select(
        "path", "modified", (F.col("pos") + 1).cast("int").alias("item_pos"),
        it.getField("LINE_ITEM_ID").alias("line_id"),
        pid.alias("supplier_pid"),
        F.try_element_at(it.getField("PRODUCT_ID").getField("DESCRIPTION_SHORT"), F.lit(1)).alias("description"),
        stripped(it.getField("QUANTITY")).try_cast(QTY).alias("quantity"),
        it.getField("ORDER_UNIT").alias("unit"),
        amount.alias("price_amount"), pqty.alias("price_quantity"),
        unit_price.cast(QTY).alias("unit_price"),
        stripped(vat.getField("TAX")).try_cast(QTY).alias("tax_rate"),
        F.when(pid.isNull(), F.lit("no_supplier_pid")).alias("error"))


def vendor_of_orders(parties: DataFrame, partners: DataFrame, client: int) -> DataFrame:
    """The active partner whose value is the order's supplier id; highest id."""
    vend = (partners.filter((F.col("ad_client_id") == client) & (F.col("isactive") == "Y"))
            .groupBy(F.col("value")).agg(F.max("c_bpartner_id").alias("vendor_id")))
    return parties.join(vend, parties["supplier_id"] == vend["value"], "left").select("path", "vendor_id")


def sku_suffixes(products: DataFrame, vendor_products: DataFrame, client: int) -> DataFrame:
    """(vendor_id, suffix, m_product_id) for every suffix of the SKU of each
    active product of the client that the vendor supplies. A SKU has a
    bounded length, so this is a constant factor over the catalogue."""
    prods = products.filter((F.col("ad_client_id") == client) & (F.col("isactive") == "Y")
                            & F.col("sku").isNotNull() & (F.length("sku") > 0)).select("m_product_id", "sku")
    vp = vendor_products.select("m_product_id", F.col("c_bpartner_id").alias("vendor_id")).distinct()
    starts = F.sequence(F.lit(1), F.length("sku"))
    return (prods.join(vp, "m_product_id")
            .select("vendor_id", "m_product_id",
                    F.explode(F.transform(starts, lambda i: F.substring(F.col("sku"), i, F.length("sku"))))
                    .alias("suffix"))
            .distinct())


def match_products(items: DataFrame, vendors: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Match each item with a supplier id to the vendor's products whose SKU
    ends with it (literal, case-sensitive): new, unique or ambiguous."""
    it = items.filter(F.col("supplier_pid").isNotNull()).join(vendors, "path", "left")
    sfx = suffixes.select(F.col("vendor_id").alias("s_vendor"), "suffix", "m_product_id")
    hits = (it.select("path", "item_pos", "vendor_id", "supplier_pid")
            .join(sfx, (F.col("vendor_id") == F.col("s_vendor")) & (F.col("supplier_pid") == F.col("suffix")))
            .groupBy("path", "item_pos")
            .agg(F.count_distinct("m_product_id").cast("int").alias("n_candidates"),
                 F.min("m_product_id").alias("candidate")))
    j = it.join(hits, ["path", "item_pos"], "left")
    n = F.coalesce(F.col("n_candidates"), F.lit(0))
    verdict = (F.when(F.col("vendor_id").isNull(), F.lit("no_vendor"))
               .when(n == 0, F.lit("new")).when(n == 1, F.lit("unique")).otherwise(F.lit("ambiguous")))
    return j.select("path", "modified", "item_pos", "supplier_pid", "vendor_id", n.cast("int").alias("n_candidates"),
                    verdict.alias("verdict"),
                    F.when(n == 1, F.col("candidate")).cast("bigint").alias("m_product_id"))


def tax_categories(items: DataFrame, rates: Mapping[float | str, int], default: int) -> DataFrame:
    """Map VAT rates to tax categories by exact numeric equality; no rate
    gives the default, an unknown rate an error. The rate table is
    configuration, so it compiles to one CASE expression."""
    rate = F.col("tax_rate")
    cat = None
    for r, c in rates.items():
        cond = rate == F.lit(str(r)).cast(QTY)
        cat = F.when(cond, F.lit(c)) if cat is None else cat.when(cond, F.lit(c))
    cat = F.when(rate.isNull(), F.lit(default)) if cat is None else \
        F.when(rate.isNull(), F.lit(default)).otherwise(cat)
    return items.select("path", "item_pos", cat.cast("bigint").alias("c_taxcategory_id"),
                        F.when(rate.isNotNull() & cat.isNull(), F.lit("unknown_rate")).alias("error"))


def new_units(items: DataFrame, known: Sequence[str]) -> DataFrame:
    """Units the items use that the unit table lacks (exact comparison)."""
    return (items.filter(F.col("unit").isNotNull() & ~F.col("unit").isin(*known))
            .select(F.col("unit").alias("x12de355")).distinct()
            .select("x12de355", F.col("x12de355").alias("name")))


def create_products(matched: DataFrame, items: DataFrame, taxes: DataFrame,
                    default_category: int) -> DataFrame:
    """One new product per (vendor, supplier id) that the catalogue lacks,
    from its first usable occurrence in arrival order (an item without a
    description or unit price cannot make a product)."""
    cand = (matched.filter(F.col("verdict") == "new")
            .join(items.select("path", "item_pos", "description", "unit", "unit_price"), ["path", "item_pos"])
            .join(taxes.select("path", "item_pos", "c_taxcategory_id"), ["path", "item_pos"])
            .filter(F.col("description").isNotNull() & F.col("unit_price").isNotNull()))
    first = F.min(F.struct("modified", "path", "item_pos", "description", "unit", "unit_price",
                           "c_taxcategory_id")).alias("f")
    return (cand.groupBy("vendor_id", "supplier_pid").agg(first)
            .select("vendor_id", "supplier_pid",
                    F.concat(F.lit("::"), F.col("supplier_pid")).alias("sku"),
                    F.col("f.description").alias("name"), F.lit("N").alias("isstocked"),
                    F.lit(default_category).cast("bigint").alias("m_product_category_id"),
                    F.col("f.c_taxcategory_id").alias("c_taxcategory_id"),
                    F.col("f.unit").alias("unit"), F.col("f.unit_price").alias("price"),
                    F.col("f.path").alias("first_path")))


def new_products_per_document(created: DataFrame) -> DataFrame:
    return created.groupBy(F.col("first_path").alias("path")).agg(F.count(F.lit(1)).alias("new_products"))


def upsert_vendor_prices(matched: DataFrame, items: DataFrame, vendor_products: DataFrame) -> DataFrame:
    """Per (product, vendor), the latest unique item's unit price becomes the
    list, standard and limit price; 'update' if the pair exists, else 'insert'."""
    cand = (matched.filter(F.col("verdict") == "unique")
            .join(items.select("path", "item_pos", "unit_price"), ["path", "item_pos"])
            .filter(F.col("unit_price").isNotNull()))
    last = F.max(F.struct("modified", "path", "item_pos", "unit_price")).alias("l")
    existing = (vendor_products.select("m_product_id", F.col("c_bpartner_id").alias("vendor_id"))
                .distinct().withColumn("exists", F.lit(True)))
    latest = cand.groupBy("m_product_id", "vendor_id").agg(last)
    return (latest.join(existing, ["m_product_id", "vendor_id"], "left")
            .select("m_product_id", "vendor_id",
                    F.col("l.unit_price").alias("pricelist"), F.col("l.unit_price").alias("pricestd"),
                    F.col("l.unit_price").alias("pricelimit"),
                    F.when(F.col("exists"), F.lit("update")).otherwise(F.lit("insert")).alias("action")))


# ---------------------------------------------------------------- orders ----

def upsert_orders(docs: DataFrame, dates: DataFrame, vendors: DataFrame, customers: DataFrame,
                  items: DataFrame, matched: DataFrame, sales_orders: DataFrame,
                  order_lines: DataFrame, client: int) -> tuple[DataFrame, DataFrame]:
    """Apply order documents to sales orders and their lines, in arrival order
    per (external order id, drop-ship vendor).

    A key's documents apply in turn: the first inserts the order (or updates
    an existing draft), later ones update it while it is a draft, and once
    the order has another status, or a document completed it (stored line
    count equals the declared item count, customer not a fallback), every
    later document is rejected. Lines are keyed on (order, integer line id):
    an existing line is updated, a new one inserted when its product is
    unique, else the item is an error; lines absent from a document stay.

    Because a line, once stored, stays stored, the line count after each
    document is a running count of each line's first storing document, so the
    sequence needs only windows over one key's documents, no loop.

    Returns (order actions per document, line actions per item).
    """
    base = (docs.select("path", "modified", "order_id", "declared_items")
            .join(dates.select("path", "order_date", "ok"), "path")
            .join(vendors, "path", "left")
            .join(customers.select("path", F.col("c_bpartner_id").alias("resolved_bp"), "how"), "path", "left"))
    valid = F.col("ok") & F.col("vendor_id").isNotNull() & F.col("order_id").isNotNull()
    existing = (sales_orders.filter((F.col("ad_client_id") == client) & F.col("poreference").isNotNull()
                                    & F.col("dropship_bpartner_id").isNotNull())
                .groupBy(F.col("poreference").alias("order_id"), F.col("dropship_bpartner_id").alias("vendor_id"))
                .agg(F.max_by(F.struct("c_order_id", "docstatus", "c_bpartner_id"), "c_order_id").alias("o"))
                .select("order_id", "vendor_id", F.col("o.c_order_id").alias("c_order_id"),
                        F.col("o.docstatus").alias("status0"), F.col("o.c_bpartner_id").alias("existing_bp")))
    base = base.join(existing, ["order_id", "vendor_id"], "left")
    ok_docs = (base.filter(valid).withColumn("seq", F.row_number().over(
        Window.partitionBy("order_id", "vendor_id").orderBy("modified", "path"))))

    # Lines: integer line ids, last item of a line per document decides.
    item_lines = (items.select("path", "item_pos", "line_id", "quantity", "unit_price")
                  .join(matched.select("path", "item_pos", "verdict", "m_product_id"), ["path", "item_pos"], "left")
                  .join(ok_docs.select("path", "order_id", "vendor_id", "seq", "c_order_id"), "path")
                  .withColumn("line", stripped(F.col("line_id")).try_cast("int")))
    last_of_line = (item_lines.filter(F.col("line").isNotNull())
                    .groupBy("order_id", "vendor_id", "seq", "line")
                    .agg(F.max_by(F.col("verdict") == "unique", "item_pos").alias("unique_last")))
    stored_before = (order_lines.select("c_order_id", "line").distinct()
                     .join(existing.select("order_id", "vendor_id", "c_order_id"), "c_order_id")
                     .select("order_id", "vendor_id", "line", F.lit(0).alias("seq")))
    first_store = (last_of_line.filter(F.coalesce(F.col("unique_last"), F.lit(False)))
                   .select("order_id", "vendor_id", "line", "seq")
                   .unionByName(stored_before)
                   .groupBy("order_id", "vendor_id", "line").agg(F.min("seq").alias("first_seq")))
    new_per_seq = first_store.groupBy("order_id", "vendor_id", F.col("first_seq").alias("seq")) \
        .agg(F.count(F.lit(1)).alias("n_new"))
    w_key = Window.partitionBy("order_id", "vendor_id").orderBy("seq")
    counted = (ok_docs.join(new_per_seq, ["order_id", "vendor_id", "seq"], "left")
               .join(new_per_seq.filter(F.col("seq") == 0)
                     .select("order_id", "vendor_id", F.col("n_new").alias("n_existing")),
                     ["order_id", "vendor_id"], "left")
               .withColumn("line_count",
                           (F.coalesce(F.col("n_existing"), F.lit(0))
                            + F.sum(F.coalesce(F.col("n_new"), F.lit(0))).over(
                                w_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))).cast("int"))
               .withColumn("completes", F.coalesce((F.col("line_count") == F.col("declared_items"))
                                                   & (F.col("how") != "fallback"), F.lit(False)))
               .withColumn("completed_before", F.coalesce(F.max("completes").over(
                   w_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)))
               .withColumn("first_bp", F.first("resolved_bp").over(w_key)))
    stored = F.col("c_order_id").isNotNull()
    action = (F.when(stored & ~F.col("status0").eqNullSafe("DR"), F.lit("reject"))
              .when(F.col("completed_before"), F.lit("reject"))
              .when(~stored & (F.col("seq") == 1), F.lit("insert"))
              .otherwise(F.lit("update")))
    order_bp = F.coalesce(F.col("existing_bp"), F.col("first_bp"))
    applied = counted.withColumn("action", action).withColumn(
        "c_bpartner_id", F.when(F.col("action") == "insert", F.col("resolved_bp")).otherwise(order_bp))
    # An order that an earlier document inserted has that document's customer.
    inserted = applied.filter("action = 'insert'").select(
        "order_id", "vendor_id", F.struct("modified", "path").alias("since"), F.col("resolved_bp").alias("inserted_bp"))
    customer = F.coalesce("existing_bp", F.when(F.col("since") < F.struct("modified", "path"), F.col("inserted_bp")))
    rejected_invalid = base.filter(~F.coalesce(valid, F.lit(False))).join(inserted, ["order_id", "vendor_id"], "left").select(
        "path", "order_id", "vendor_id", F.lit("reject").alias("action"),
        "c_order_id", customer.alias("c_bpartner_id"),
        F.to_date("order_date").alias("dateordered"), F.lit(None).cast("int").alias("line_count"),
        "declared_items", "how")
    orders = applied.select(
        "path", "order_id", "vendor_id", "action", "c_order_id", F.col("c_bpartner_id").cast("bigint"),
        F.to_date("order_date").alias("dateordered"), "line_count", "declared_items", "how"
    ).unionByName(rejected_invalid)

    # Line actions for documents that apply.
    live = orders.filter(F.col("action") != "reject").select("path")
    lines = (item_lines.join(live, "path", "left_semi")
             .join(first_store, ["order_id", "vendor_id", "line"], "left"))
    line_action = (F.when(F.col("line").isNull(), F.lit("error"))
                   .when(F.col("first_seq") < F.col("seq"), F.lit("update"))
                   .when(F.col("verdict") == "unique", F.lit("insert"))
                   .otherwise(F.lit("error")))
    line_rows = lines.select("path", "item_pos", "line", line_action.alias("action"), "m_product_id",
                             "quantity", F.col("unit_price").alias("price"))
    return orders, line_rows


def complete_orders(orders: DataFrame) -> DataFrame:
    """Documents not rejected: stored line count against the declared item
    count; completed ('CO') when equal and the customer is no fallback."""
    done = F.coalesce((F.col("line_count") == F.col("declared_items")) & (F.col("how") != "fallback"),
                      F.lit(False))
    return (orders.filter(F.col("action") != "reject")
            .select("path", "line_count", "declared_items",
                    F.when(done, F.lit("CO")).otherwise(F.lit("DR")).alias("docstatus")))


def attach_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Attach the tenant's defaults (product category, price-list version,
    shipper, drop-ship warehouse, ...) as columns; they are configuration."""
    return rows.select("*", *[F.lit(v).alias(k) for k, v in defaults.items()])
