"""Queries whose result SQL can state exactly: Spark's rows must equal the
DuckDB rows of the SQL stated beside the query, over the same Parquet tables,
at a regular scale and on the small copy with nulls and repeated keys."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from kontor.plans import cleansing, export, migration, procurement, validation
from tests.conftest import data_dir

CASES = {
    "usage_profile": (validation.usage_profile, validation.USAGE_PROFILE_SQL),
    "reconcile_contact_keys": (validation.reconcile_contact_keys, validation.RECONCILE_CONTACT_KEYS_SQL),
    "tenant_scope_products": (cleansing.tenant_scope_products, cleansing.TENANT_SCOPE_PRODUCTS_SQL),
    "propagate_inactive_contacts": (cleansing.propagate_inactive_contacts,
                                    cleansing.PROPAGATE_INACTIVE_CONTACTS_SQL),
    "purge_inactive_products": (cleansing.purge_inactive_products, cleansing.PURGE_INACTIVE_PRODUCTS_SQL),
    "purge_aged_facts": (cleansing.purge_aged_facts, cleansing.PURGE_AGED_FACTS_SQL),
    "cleanse_snapshot": (cleansing.cleanse_snapshot, cleansing.CLEANSE_SNAPSHOT_SQL),
    "migrate_tenant": (migration.migrate_tenant, migration.MIGRATE_TENANT_SQL),
    "migrate_stored_documents": (migration.migrate_stored_documents, migration.MIGRATE_STORED_DOCUMENTS_SQL),
    "eligible_sales_orders": (procurement.eligible_sales_orders, procurement.ELIGIBLE_SALES_ORDERS_SQL),
    "select_period_invoices": (export.select_period_invoices, export.SELECT_PERIOD_INVOICES_SQL),
    "name_invoice_exports": (export.name_invoice_exports, export.NAME_INVOICE_EXPORTS_SQL),
}


def _norm(value):
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _duck_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name[:-len('.parquet')]} AS SELECT * FROM read_parquet('{pattern}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    query, sql = CASES[name]
    cols, expected = _duck_rows(folder, sql)
    df = query(spark, folder)
    assert df.columns == cols
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing)[:5]}, extra {list(extra)[:5]}"
