"""Rejection of rows through references, load order, and whole migrations and purges with what they write."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kontor.operators.references import KEYS, REFERENCES, Reference, load_groups, loadable_keys, settled
from kontor.operators.validate import value_audit
from kontor.plans import cleansing, migration


@pytest.fixture(scope="module")
def snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_tables_load_after_those_they_require():
    groups = load_groups(migration.TENANT_TABLES)
    at = {t: k for k, group in enumerate(groups) for t in group}
    assert sorted(at) == sorted(migration.TENANT_TABLES)
    for r in REFERENCES:
        if r.required:
            assert at[r.parent] < at[r.table]
    cycle = [Reference("a", "b", "b", True), Reference("b", "a", "a", True), Reference("c", "a", "a", True), Reference("a", "c", "c")]
    assert load_groups(["c", "a", "b"], cycle) == [["a", "b"], ["c"]]


def test_rejections_follow_each_other(spark):
    """Assembly 1 misses its owner; 2 needs 1, 3 needs 2, and so on over two tables."""
    refs = [Reference("parts", "needs", "parts", True), Reference("parts", "owner", "owners", True), Reference("tasks", "part", "parts", True),
            Reference("tasks", "after", "tasks")]
    keys = {"parts": "id", "owners": "id", "tasks": "id"}
    tables = {
        "owners": spark.createDataFrame([(7,)], "id long"),
        "parts": spark.createDataFrame([(1, 1, 9), (2, 1, 7), (3, 2, 7), (4, 3, 7), (5, 4, 7),
                                        (10, 10, 7), (11, 10, 7), (12, 13, 7), (13, 12, 7), (14, None, 7)], "id long, needs long, owner long"),
        "tasks": spark.createDataFrame([(1, 5, None), (2, 11, 1), (3, 12, 2), (4, 13, 4)], "id long, part long, after long"),
    }
    found = loadable_keys(tables, keys, refs)
    ids = lambda df, c="key": sorted(r[c] for r in df.collect())
    # 10 needs itself, 12 and 13 each other: nothing is missing there.
    assert ids(found["parts"]) == [10, 11, 12, 13]
    assert ids(found["tasks"]) == [2, 3, 4]
    rows = {r["row"]["id"]: r for r in settled(tables["tasks"], "tasks", found, refs).collect()}
    assert rows[1]["failed"] == "part" and rows[1]["failed_value"] == "5"
    assert [(rows[i]["row"]["after"], rows[i]["blanked"]) for i in (2, 3, 4)] == [(None, 1), (2, 0), (4, 0)]


def test_migrated_tenant_is_whole(spark, snapshot, scratch_dir):
    report = {r["table_name"]: r for r in migration.migrate_tenant(spark, snapshot, out=scratch_dir + "/out").collect()}
    read = lambda name: spark.read.parquet(f"{scratch_dir}/out/{name}.parquet")
    assert read("dangling").count() == 0
    rejected = {r["table_name"]: r["count"] for r in read("rejected").groupBy("table_name").count().collect()}
    for name, r in report.items():
        assert (read(name).count(), rejected.get(name, 0)) == (r["loaded"], r["rejected"])
        assert read(name).columns == spark.read.parquet(f"{snapshot}/{name}.parquet").columns
        if name in KEYS and r["loaded"]:
            assert read(name).agg(F.max(KEYS[name])).first()[0] < r["next_id"]
    assert read("rejected").filter("failed is null or row is null").count() == 0


def test_migrated_files_keep_their_contents(spark, snapshot, scratch_dir):
    migration.migrate_stored_documents(spark, snapshot, out=scratch_dir + "/out")
    for name in ("archives", "attachments"):
        source = spark.read.parquet(f"{snapshot}/{name}.parquet")
        came = spark.read.parquet(f"{scratch_dir}/out/{name}.parquet")
        left = spark.read.parquet(f"{scratch_dir}/out/rejected_{name}.parquet")
        assert came.count() > 0 and came.exceptAll(source).count() == 0
        assert came.count() + left.count() == source.filter("ad_client_id = 1000000").count()


def test_posting_keeps_its_product(spark, snapshot, scratch_dir):
    """A product that only a recent posting names stays; without the posting it goes."""
    tables = {t: spark.read.parquet(f"{snapshot}/{t}.parquet") for t in (*cleansing.PURGED_TABLES, "invoices", "payments", "contacts")}
    product = tables["products"].limit(1).withColumn("isactive", F.lit("N"))
    posting = tables["fact_acct"].limit(1).withColumns({"m_product_id": F.lit(1).cast("long"), "dateacct": F.lit("2018-05-05").cast("date")})
    tables["products"] = product.withColumn("m_product_id", F.explode(F.array(F.lit(1).cast("long"), F.lit(2).cast("long"))))
    tables["fact_acct"] = posting
    for t in ("order_lines", "vendor_products", "bom_lines"):
        tables[t] = tables[t].limit(0)
    for name, df in tables.items():
        df.write.parquet(f"{scratch_dir}/in/{name}.parquet")
    rows = {r["table_name"]: r for r in cleansing.cleanse_snapshot(spark, f"{scratch_dir}/in", out=f"{scratch_dir}/out").collect()}
    assert tuple(rows["products"])[1:] == (2, 1, 1, 1)
    assert [r[0] for r in spark.read.parquet(f"{scratch_dir}/out/products.parquet").select("m_product_id").collect()] == [1]
    assert all(r["tried"] == r["deleted"] + r["blocked"] for r in rows.values()) and len(rows) == 7
    assert spark.read.parquet(f"{scratch_dir}/out/dangling.parquet").filter("parent_table = 'products'").count() == 0


def test_value_audit(spark):
    old = spark.createDataFrame([(1, "a", "x", 5), (2, "b", None, 6), (3, None, "z", 7)], "id long, name string, gone string, n int")
    new = spark.createDataFrame([(1, "a ", 5, "p"), (2, "b", 6, None), (4, "d", 8, "q")], "id long, name string, n long, more string")
    assert {tuple(r)[1:] for r in value_audit(old, new, "id", "t").collect()} == {
        ("id", 2, 0, 1, 1), ("name", 1, 1, 0, 1), ("gone", 0, 0, 2, 0), ("n", 2, 0, 1, 1), ("more", 0, 0, 0, 2)}
    assert value_audit(old.limit(0), new.limit(0), "id", "t").filter("same + changed + lost + gained > 0").count() == 0
