"""XML documents of the inbox: purchase orders (openTRANS) and dispatch notices.

Documents arrive as rows `(path, modified, content)`, one whole file per row.
They are parsed with Spark's built-in `from_xml` against explicit schemas, with
namespaces ignored, so parsing runs in the JVM, file by file, in parallel; a
malformed file lands in the corrupt-record column and is rejected alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from kontor.functions.cells import stripped
from kontor.operators.issues import make_issues

XML_OPTIONS = {
    "ignoreNamespace": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

_ORDER_ITEM = (
    "struct<LINE_ITEM_ID:string, "
    "PRODUCT_ID:struct<SUPPLIER_PID:string, DESCRIPTION_SHORT:array<string>>, "
    "QUANTITY:string, ORDER_UNIT:string, "
    "PRODUCT_PRICE_FIX:struct<PRICE_AMOUNT:string, PRICE_QUANTITY:string, "
    "TAX_DETAILS_FIX:array<struct<TAX_CATEGORY:string, TAX_TYPE:string, TAX:string>>>>"
)
_ORDER_FIELDS = (
    "ORDER_HEADER:struct<ORDER_INFO:struct<ORDER_ID:string, ORDER_DATE:string, CURRENCY:string, "
    "PARTIES:struct<PARTY:array<struct<PARTY_ID:array<struct<_VALUE:string, _type:string>>, "
    "PARTY_ROLE:array<string>>>>, "
    "REMARKS:array<struct<_VALUE:string, _type:string>>>>, "
    f"ORDER_ITEM_LIST:struct<ORDER_ITEM:array<{_ORDER_ITEM}>>, "
    "ORDER_SUMMARY:struct<TOTAL_ITEM_NUM:string>"
)
# An order document: the ORDER itself, or a wrapper whose ORDER children are read.
ORDER_DOC_SCHEMA = (f"struct<{_ORDER_FIELDS}, ORDER:array<struct<{_ORDER_FIELDS}>>, "
                    "_corrupt_record:string>")

_NOTICE_ITEM = (
    "struct<LINE_ITEM_ID:string, PRODUCT_ID:struct<SUPPLIER_PID:string>, "
    "ARTICLE_ID:struct<SUPPLIER_AID:string>, QUANTITY:string, ORDER_UNIT:string, "
    "ORDER_REFERENCE:struct<ORDER_ID:string, LINE_ITEM_ID:string>>"
)
# A dispatch notice of version 1.0 (ARTICLE_ID / SUPPLIER_AID) or 2.0.
NOTICE_SCHEMA = (
    "struct<_version:string, "
    "DISPATCHNOTIFICATION_HEADER:struct<DISPATCHNOTIFICATION_INFO:struct<"
    "DISPATCHNOTIFICATION_ID:string, DISPATCHNOTIFICATION_DATE:string>>, "
    f"DISPATCHNOTIFICATION_ITEM_LIST:struct<DISPATCHNOTIFICATION_ITEM:array<{_NOTICE_ITEM}>>, "
    "_corrupt_record:string>"
)

# Local name of the root element, after the prolog, comments and doctype.
_ROOT_NAME = (r"^\s*(?:<\?(?s:.*?)\?>\s*|<!--(?s:.*?)-->\s*|<!DOCTYPE[^>]*>\s*)*"
              r"<(?:[A-Za-z_][\w.-]*:)?([A-Za-z_][\w.-]*)")


def root_name(content: Column) -> Column:
    """Local name of a document's root element ('' when there is none)."""
    return F.regexp_extract(content, _ROOT_NAME, 1)


def inbox_documents(files: DataFrame, prefix: str) -> DataFrame:
    """Files of one inbox folder. A file delivered again (same path and
    content) counts once, at its first arrival."""
    return (files.filter(F.col("path").startswith(prefix))
            .groupBy("path", "content").agg(F.min("modified").alias("modified"))
            .select("path", "modified", "content"))


def parse_orders(files: DataFrame, prefix: str = "inbox/orders/") -> DataFrame:
    """Every order file with its parsed ORDER (`order`), the root name and
    whether it is readable: well-formed, and the root or a child of the root
    is an ORDER element."""
    docs = inbox_documents(files, prefix)
    parsed = docs.select("path", "modified", root_name(F.col("content")).alias("root"),
                         F.from_xml("content", ORDER_DOC_SCHEMA, XML_OPTIONS).alias("x"))
    fields = [f.split(":")[0] for f in ("ORDER_HEADER:", "ORDER_ITEM_LIST:", "ORDER_SUMMARY:")]
    as_root = F.struct(*[F.col(f"x.{f}").alias(f) for f in fields])
    child = F.try_element_at(F.col("x.ORDER"), F.lit(1))
    well_formed = F.col("x._corrupt_record").isNull() & F.col("x").isNotNull()
    order = (F.when(well_formed & (F.col("root") == "ORDER"), as_root)
             .when(well_formed & (F.size(F.coalesce(F.col("x.ORDER"), F.array())) > 0), child))
    return (parsed.withColumn("order", order)
            .withColumn("readable", F.col("order").isNotNull())
            .withColumn("well_formed", well_formed)
            .drop("x"))


def order_documents(parsed: DataFrame) -> DataFrame:
    """One row per readable order document with its header fields."""
    info = F.col("order.ORDER_HEADER.ORDER_INFO")
    items = F.coalesce(F.col("order.ORDER_ITEM_LIST.ORDER_ITEM"), F.array())
    return (parsed.filter("readable")
            .select("path", "modified",
                    stripped(info.getField("ORDER_ID")).alias("order_id"),
                    stripped(info.getField("ORDER_DATE")).alias("order_date_raw"),
                    stripped(info.getField("CURRENCY")).alias("currency"),
                    stripped(F.col("order.ORDER_SUMMARY.TOTAL_ITEM_NUM")).try_cast("int").alias("declared_items"),
                    F.size(items).cast("int").alias("n_items"),
                    "order"))


def unreadable_issues(parsed: DataFrame, operator: str) -> DataFrame:
    bad = parsed.filter(~F.col("readable"))
    code = F.when(~F.col("well_formed"), F.lit("malformed_xml")).otherwise(F.lit("no_document"))
    return make_issues(bad, operator, F.col("path"), F.col("path"), code,
                       detail=F.concat(F.lit("root "), F.col("root")))


def parse_notices(files: DataFrame, prefix: str = "inbox/avis/") -> DataFrame:
    """Every dispatch-notice file with its parsed notice and readability:
    well-formed with root DISPATCHNOTIFICATION."""
    docs = inbox_documents(files, prefix)
    parsed = docs.select("path", "modified", root_name(F.col("content")).alias("root"),
                         F.from_xml("content", NOTICE_SCHEMA, XML_OPTIONS).alias("notice"))
    well_formed = F.col("notice._corrupt_record").isNull() & F.col("notice").isNotNull()
    return (parsed.withColumn("well_formed", well_formed)
            .withColumn("readable", well_formed & (F.col("root") == "DISPATCHNOTIFICATION")))


def notice_items(parsed: DataFrame) -> DataFrame:
    """One row per shipped item of every readable notice; version 1.0 names
    ARTICLE_ID / SUPPLIER_AID mean PRODUCT_ID / SUPPLIER_PID."""
    items = F.coalesce(F.col("notice.DISPATCHNOTIFICATION_ITEM_LIST.DISPATCHNOTIFICATION_ITEM"), F.array())
    date = F.col("notice.DISPATCHNOTIFICATION_HEADER.DISPATCHNOTIFICATION_INFO.DISPATCHNOTIFICATION_DATE")
    exploded = (parsed.filter("readable")
                .select("path", "modified", stripped(date).alias("notice_date_raw"),
                        F.posexplode(items).alias("pos", "item")))
    it = F.col("item")
    return exploded.select(
        "path", "modified", (F.col("pos") + 1).cast("int").alias("item_pos"), "notice_date_raw",
        stripped(it.getField("LINE_ITEM_ID")).alias("line_id"),
        stripped(F.coalesce(it.getField("PRODUCT_ID").getField("SUPPLIER_PID"),
                          it.getField("ARTICLE_ID").getField("SUPPLIER_AID"))).alias("supplier_pid"),
        stripped(it.getField("QUANTITY")).try_cast("decimal(18,6)").alias("quantity"),
        stripped(it.getField("ORDER_UNIT")).alias("unit"),
        stripped(it.getField("ORDER_REFERENCE").getField("ORDER_ID")).alias("order_id"),
        stripped(it.getField("ORDER_REFERENCE").getField("LINE_ITEM_ID")).alias("order_line_ref"))


# Version 2.0 header of a dispatch notice: namespaces, version and stylesheet.
NOTICE_V2_ROOT = ('<DISPATCHNOTIFICATION version="2.0" xmlns="urn:example:ot:dispatch:2.0" '
                  'xmlns:bmecat="urn:example:catalog:2005">')
NOTICE_STYLESHEET = '<?xml-stylesheet type="text/xsl" href="dispatchnotification.xsl"?>'


def upgrade_notices(files: DataFrame, prefix: str = "inbox/avis/") -> DataFrame:
    """Rewrite version 1.0 notices to version 2.0, line by line.

    Only whole trimmed lines are rewritten: ARTICLE_ID becomes PRODUCT_ID,
    SUPPLIER_AID becomes bmecat:SUPPLIER_PID, ORDER_UNIT gains the bmecat
    prefix, and the root element gains version, namespaces and a stylesheet
    line. Returns (path, modified, version, content, upgraded) where
    `content` is the 2.0 text; the original stays in the input table.
    """
    docs = inbox_documents(files, prefix)
    c = F.col("content")
    rules = [
        (r"(?m)^([ \t]*)<ARTICLE_ID>[ \t]*$", "$1<PRODUCT_ID>"),
        (r"(?m)^([ \t]*)</ARTICLE_ID>[ \t]*$", "$1</PRODUCT_ID>"),
        (r"(?m)^([ \t]*)<SUPPLIER_AID>([^<]*)</SUPPLIER_AID>[ \t]*$",
         "$1<bmecat:SUPPLIER_PID>$2</bmecat:SUPPLIER_PID>"),
        (r"(?m)^([ \t]*)<ORDER_UNIT>([^<]*)</ORDER_UNIT>[ \t]*$",
         "$1<bmecat:ORDER_UNIT>$2</bmecat:ORDER_UNIT>"),
        (r"(?m)^([ \t]*)<DISPATCHNOTIFICATION(?:\s+version=\"1\.0\")?\s*>[ \t]*$",
         "$1" + NOTICE_STYLESHEET + "\n" + NOTICE_V2_ROOT),
    ]
    upgraded = c
    for pattern, repl in rules:
        upgraded = F.regexp_replace(upgraded, pattern, repl)
    version = F.regexp_extract(c, r"<DISPATCHNOTIFICATION[^>]*version=\"([^\"]*)\"", 1)
    is_v1 = (version == "1.0") | ((version == "") & c.contains("<ARTICLE_ID>"))
    return docs.select("path", "modified",
                       F.when(is_v1, F.lit("1.0")).otherwise(F.coalesce(F.nullif(version, F.lit("")),
                                                                        F.lit("2.0"))).alias("version"),
                       F.when(is_v1, upgraded).otherwise(c).alias("content"),
                       is_v1.alias("upgraded"))


def validate_xml(docs: DataFrame, xsd_path: str, schema: str = ORDER_DOC_SCHEMA,
                 content_col: str = "content") -> DataFrame:
    """Split documents into schema-valid and invalid rows against an XSD that
    the caller supplies (added to the cluster's files). Adds `valid`."""
    opts = dict(XML_OPTIONS, rowValidationXSDPath=xsd_path)
    parsed = F.from_xml(content_col, schema, opts)
    return docs.withColumn("valid", parsed.getField("_corrupt_record").isNull() & parsed.isNotNull())


# Translation export: one file per table and language, rows of column values.
TRANSLATION_SCHEMA = (
    "struct<_language:string, _table:string, row:array<struct<_id:string, _trl:string, "
    "value:array<struct<_VALUE:string, _column:string, _original:string>>>>, "
    "_corrupt_record:string>"
)


def parse_translations(files: DataFrame) -> DataFrame:
    """Every translation export with its parsed rows (`t`), its root name and whether it
    is readable: well-formed, with a language, a table and root `translations`."""
    parsed = files.select("path", "modified", root_name(F.col("content")).alias("root"),
                          F.from_xml("content", TRANSLATION_SCHEMA, XML_OPTIONS).alias("t"))
    well_formed = F.col("t._corrupt_record").isNull() & F.col("t").isNotNull()
    named = F.col("t._language").isNotNull() & F.col("t._table").isNotNull()
    return (parsed.withColumn("well_formed", F.coalesce(well_formed, F.lit(False)))
            .withColumn("readable", F.col("well_formed") & named & (F.col("root") == "translations")))


def translation_values(parsed: DataFrame) -> DataFrame:
    """The values of readable exports: table, language, id, column, original, text and
    translated. Where several exports hold a value, the latest counts."""
    rows = parsed.filter("readable").select("path", "modified", "t._table", "t._language", F.explode("t.row").alias("r"))
    values = rows.select("path", "modified", F.col("_table").alias("table"), F.col("_language").alias("language"),
                         F.col("r._id").try_cast("bigint").alias("id"), F.coalesce(F.col("r._trl") == "Y", F.lit(False)).alias("translated"),
                         F.explode("r.value").alias("v")).filter("id is not null and v._column is not null")
    latest = F.max_by(F.struct(F.col("v._original").alias("original"), F.col("v._VALUE").alias("text"), "translated"), F.struct("modified", "path"))
    return (values.groupBy("table", "language", "id", F.col("v._column").alias("column")).agg(latest.alias("latest"))
            .select("table", "language", "id", "column", "latest.*"))
