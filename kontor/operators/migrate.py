"""Moving a tenant's tables into a schema with different columns.

Every operator returns a new DataFrame; nothing is updated in place. Keyed
operations are joins on the key (one shuffle of each side), so they scale
with the tables and never collect rows on the driver. Column lists come from
the schemas, which are metadata.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from kontor.operators.issues import make_issues

AUDIT_USER_COLUMNS = ("createdby", "updatedby")

# Legacy contact limitation code -> notification type of the target schema.
CONTACT_LIMITATION_TO_NOTIFICATION = {"A": "A", "B": "B", "C": "N", "D": "X", "E": "P", "M": "M"}


def shared_columns(src: DataFrame | StructType, tgt: DataFrame | StructType) -> list[str]:
    """Target column names that the source also has, compared whole and
    case-insensitively, in target order."""
    s = src.schema if isinstance(src, DataFrame) else src
    t = tgt.schema if isinstance(tgt, DataFrame) else tgt
    names = {f.name.lower() for f in s.fields}
    return [f.name for f in t.fields if f.name.lower() in names]


def _src_col(src: DataFrame, name: str) -> Column:
    lookup = {c.lower(): c for c in src.columns}
    return F.col(lookup[name.lower()])


def conform_columns(src: DataFrame, target: DataFrame | StructType,
                    null_cols: Iterable[str] = (), audit_user: int | None = None,
                    defaults: Mapping[str, object] | None = None,
                    renames: Mapping[str, str] | None = None) -> DataFrame:
    """Project the source onto the target's columns, in target order.

    Shared columns keep the source value cast to the target type, except the
    deferred `null_cols` (null) and the audit user columns (`audit_user`).
    `renames` maps source names to target names first. Target-only columns
    take the supplied default or null. No shared column is an error.
    """
    schema = target.schema if isinstance(target, DataFrame) else target
    if renames:
        src = src.withColumnsRenamed(dict(renames))
    shared = {c.lower() for c in shared_columns(src, schema)}
    if not shared:
        raise ValueError("source and target share no column")
    nulls = {c.lower() for c in null_cols}
    defaults = {k.lower(): v for k, v in (defaults or {}).items()}
    cols = []
    for f in schema.fields:
        key = f.name.lower()
        if key in nulls:
            expr = F.lit(None)
        elif audit_user is not None and key in AUDIT_USER_COLUMNS:
            expr = F.lit(audit_user)
        elif key in shared:
            expr = _src_col(src, f.name)
        elif key in defaults:
            expr = F.lit(defaults[key])
        else:
            expr = F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return src.select(*cols)


def reload_tenant(src: DataFrame, tgt: DataFrame, client: int,
                  src_is_empty: bool | None = None) -> DataFrame:
    """Replace one client's target rows with its (conformed) source rows.

    If the whole source table is empty the target is returned unchanged; the
    emptiness test is a one-row probe unless the caller already knows.
    """
    if src_is_empty is None:
        src_is_empty = src.isEmpty()
    if src_is_empty:
        return tgt
    mine = F.col("ad_client_id").eqNullSafe(F.lit(client))
    return tgt.filter(~mine).unionByName(src.filter(mine).select(*tgt.columns))


def reload_counts(src: DataFrame, tgt: DataFrame, client: int) -> DataFrame:
    """Rows inserted, deleted and the net change of `reload_tenant`."""
    mine = (F.col("ad_client_id") == F.lit(client)).cast("int")
    both = (src.select(mine.alias("ins"), F.lit(0).alias("del"))
            .unionByName(tgt.select(F.lit(0).alias("ins"), mine.alias("del"))))
    return (both.agg(F.coalesce(F.sum("ins"), F.lit(0)).cast("bigint").alias("inserted"),
                     F.coalesce(F.sum("del"), F.lit(0)).cast("bigint").alias("deleted"))
            .withColumn("net", F.col("inserted") - F.col("deleted")))


def append_rows(src: DataFrame, tgt: DataFrame, key: Sequence[str]) -> DataFrame:
    """Append source rows whose key the target lacks; nothing is deleted."""
    new = src.join(tgt.select(*key), list(key), "left_anti")
    return tgt.unionByName(new.select(*tgt.columns))


def key_collisions(src: DataFrame, tgt: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Issues for source keys that already exist in the target."""
    hits = src.select(*key).join(tgt.select(*key), list(key), "left_semi")
    return make_issues(hits, "append_rows", table, F.concat_ws("|", *key), "key_collision",
                       severity="warning", detail="key exists in target; row not appended")


def upsert_rows(src: DataFrame, tgt: DataFrame, key: Sequence[str], client: int,
                defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Keyed upsert: insert source keys the target lacks (any client) and
    overwrite the shared columns of the client's existing rows, source nulls
    included; target-only columns keep their value. Other rows are unchanged.
    """
    shared = [c for c in shared_columns(src, tgt) if c not in key]
    defaults = {k.lower(): v for k, v in (defaults or {}).items()}
    s = src.select(*[_src_col(src, c).alias(c) for c in key],
                   *[_src_col(src, c).alias(f"s__{c}") for c in shared]).withColumn("s__hit", F.lit(True))
    t = tgt.withColumn("t__hit", F.lit(True))
    j = t.join(s, list(key), "full_outer")
    t_hit = F.coalesce(F.col("t__hit"), F.lit(False))
    s_hit = F.coalesce(F.col("s__hit"), F.lit(False))
    overwrite = t_hit & s_hit & (F.col("ad_client_id") == F.lit(client))
    cols = []
    for f in tgt.schema.fields:
        name = f.name
        if name in key:
            expr = F.col(name)
        elif name in shared:
            expr = F.when(~t_hit | overwrite, F.col(f"s__{name}")).otherwise(F.col(name))
        else:
            default = F.lit(defaults.get(name.lower()))
            expr = F.when(~t_hit, default).otherwise(F.col(name))
        cols.append(expr.cast(f.dataType).alias(name))
    return j.select(*cols)


def refresh_rows(src: DataFrame, tgt: DataFrame, key: Sequence[str], ids: DataFrame,
                 client: int) -> DataFrame:
    """Overwrite the shared columns of the listed keys of the client's rows
    from the source (nulls included); never insert."""
    shared = [c for c in shared_columns(src, tgt) if c not in key]
    listed = ids.select(*key).distinct().withColumn("l__hit", F.lit(True))
    s = src.select(*[_src_col(src, c).alias(c) for c in key],
                   *[_src_col(src, c).alias(f"s__{c}") for c in shared]).withColumn("s__hit", F.lit(True))
    j = tgt.join(listed, list(key), "left").join(s, list(key), "left")
    hit = F.coalesce(F.col("l__hit") & F.col("s__hit"), F.lit(False)) \
        & (F.col("ad_client_id") == F.lit(client))
    cols = [F.when(hit, F.col(f"s__{f.name}")).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
            if f.name in shared else F.col(f.name) for f in tgt.schema.fields]
    return j.select(*cols)


def changed_since(src: DataFrame, tgt: DataFrame, key: Sequence[str],
                  stamp: str = "updated") -> DataFrame:
    """Keys present on both sides whose source row was updated later."""
    s = src.select(*key, F.col(stamp).alias("s__stamp"))
    t = tgt.select(*key, F.col(stamp).alias("t__stamp"))
    return s.join(t, list(key)).filter(F.col("s__stamp") > F.col("t__stamp")).select(*key)


def backfill_columns(src: DataFrame, tgt: DataFrame, key: Sequence[str],
                     cols: Sequence[str], keep_unmatched: Iterable[str] = (),
                     client: int | None = None) -> DataFrame:
    """Second load pass: take `cols` from the source row with the same key,
    nulls included. Unmatched rows get null, except `keep_unmatched` columns,
    which keep their value. With `client`, other tenants' rows stay as they
    are. One left join covers all columns."""
    keep = set(keep_unmatched)
    s = src.select(*key, *[_src_col(src, c).alias(f"s__{c}") for c in cols]) \
        .withColumn("s__hit", F.lit(True))
    j = tgt.join(s, list(key), "left")
    hit = F.coalesce(F.col("s__hit"), F.lit(False))
    out = []
    for f in tgt.schema.fields:
        if f.name in cols:
            unmatched = F.col(f.name) if f.name in keep else F.lit(None)
            filled = F.when(hit, F.col(f"s__{f.name}")).otherwise(unmatched)
            if client is not None:
                filled = F.when(F.col("ad_client_id") == client, filled).otherwise(F.col(f.name))
            out.append(filled
                       .cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return j.select(*out)


def recode_from_source(src: DataFrame, tgt: DataFrame, key: Sequence[str], from_col: str,
                       to_col: str, mapping: Mapping[str, str], client: int | None = None) -> DataFrame:
    """Translate a legacy code of the source row into a target column; codes
    outside the mapping, null codes and missing rows leave the target value."""
    code_map = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    s = src.select(*key, F.try_element_at(code_map, F.col(from_col)).alias("s__code"))
    j = tgt.join(s, list(key), "left")
    eligible = F.lit(True) if client is None else (F.col("ad_client_id") == F.lit(client))
    new = F.when(eligible, F.coalesce(F.col("s__code"), F.col(to_col))).otherwise(F.col(to_col))
    return j.select(*[new.alias(c) if c == to_col else F.col(c) for c in tgt.columns])


def patch_rows(df: DataFrame, rules: Sequence[tuple]) -> DataFrame:
    """Apply ordered conditional fixes. Each rule is one of
    ("set", cond, column, value), ("copy", cond, column, source_column),
    ("blank", cond, column) or ("drop", cond); a null condition is false."""
    for rule in rules:
        op, cond = rule[0], F.coalesce(rule[1], F.lit(False))
        if op == "set":
            df = df.withColumn(rule[2], F.when(cond, F.lit(rule[3])).otherwise(F.col(rule[2])))
        elif op == "copy":
            df = df.withColumn(rule[2], F.when(cond, F.col(rule[3])).otherwise(F.col(rule[2])))
        elif op == "blank":
            df = df.withColumn(rule[2], F.when(cond, F.lit(None)).otherwise(F.col(rule[2])))
        elif op == "drop":
            df = df.filter(~cond)
        else:
            raise ValueError(f"unknown patch rule {op!r}")
    return df


def remap_keys(df: DataFrame, col: str, mapping: DataFrame) -> DataFrame:
    """Swap identifiers simultaneously: `mapping(old, new)` is applied in one
    pass, so a swap a->b, b->a does not chain. Unmapped values stay."""
    m = mapping.select(F.col("old").alias("r__old"), F.col("new").alias("r__new"))
    j = df.join(m, df[col] == m["r__old"], "left")
    return j.select(*[F.coalesce(F.col("r__new"), F.col(c)).alias(c) if c == col else F.col(c)
                      for c in df.columns])


def next_ids(tables: Mapping[str, tuple[DataFrame, str]], startno: int = 1000000,
             system_floor: int = 50000) -> DataFrame:
    """Next free tenant and system identifier of each table's key sequence.

    currentnext is one more than the greatest id at or above startno, else
    startno; currentnextsys is one more than the greatest id in
    [system_floor, startno), else system_floor. One aggregate per table.
    """
    frames = []
    for name, (df, id_col) in tables.items():
        ident = F.col(id_col)
        frames.append(df.agg(
            F.max(F.when(ident >= startno, ident)).alias("hi"),
            F.max(F.when((ident >= system_floor) & (ident < startno), ident)).alias("lo"))
            .select(F.lit(name.lower()).alias("name"), F.lit(startno).cast("bigint").alias("startno"),
                    F.coalesce(F.col("hi") + 1, F.lit(startno)).cast("bigint").alias("currentnext"),
                    F.coalesce(F.col("lo") + 1, F.lit(system_floor)).cast("bigint")
                    .alias("currentnextsys")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def template_values(template: DataFrame, key: str) -> dict:
    """The one template row (e.g. a default posting-account record) as
    values; more or fewer than one row is an error."""
    rows = template.drop(key).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"a template must have exactly one row, found {len(rows)}")
    return rows[0].asDict()


def clone_template_rows(new_keys: DataFrame, template: DataFrame | Mapping[str, object],
                        key: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Give every new key (bank account, tax, warehouse, category, charge) the
    posting accounts of a template row: one output row per new key, the
    template's values as literal columns, so no join is needed."""
    values = template_values(template, key) if isinstance(template, DataFrame) else dict(template)
    types = dict(types or {})
    if isinstance(template, DataFrame):
        types.update({f.name: f.dataType.simpleString() for f in template.schema.fields})
    cols = [F.lit(v).cast(types[k]).alias(k) if k in types else F.lit(v).alias(k)
            for k, v in values.items()]
    return new_keys.select(key, *cols)


def doctype_counters(doctypes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Each document type with the counter of its document-number sequence:
    (c_doctype_id, name, isactive, ad_sequence_id, currentnext)."""
    seq = sequences.select(F.col("ad_sequence_id"), "currentnext")
    return (doctypes.select("c_doctype_id", "name", "isactive",
                            F.col("docnosequence_id").alias("ad_sequence_id"))
            .join(seq, "ad_sequence_id", "left"))


def carry_over_counters(src_doctypes: DataFrame, src_sequences: DataFrame, tgt_doctypes: DataFrame,
                        tgt_sequences: DataFrame, pairs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Copy document-number counters from source to target. A target
    sequence takes the counter of the source sequence that the same active
    document type uses, or of its explicit (source_sequence_id,
    target_sequence_id) pair. Where several sources feed one target sequence
    the highest counter wins, so no number is handed out twice.
    Returns (new target sequences, report of changed counters)."""
    src = (doctype_counters(src_doctypes.filter(F.col("isactive") == "Y"), src_sequences)
           .filter(F.col("ad_sequence_id").isNotNull())
           .select("c_doctype_id", F.col("ad_sequence_id").alias("source_sequence_id"),
                   F.col("currentnext").alias("source_next")))
    tgt = tgt_doctypes.select("c_doctype_id", F.col("docnosequence_id").alias("target_sequence_id"))
    links = src.join(tgt, "c_doctype_id").select("source_sequence_id", "target_sequence_id", "source_next")
    if pairs is not None:
        by_pair = (pairs.join(src_sequences.select(F.col("ad_sequence_id").alias("source_sequence_id"),
                                                   F.col("currentnext").alias("source_next")),
                              "source_sequence_id"))
        links = links.unionByName(by_pair.select("source_sequence_id", "target_sequence_id", "source_next"))
    best = (links.filter(F.col("target_sequence_id").isNotNull() & F.col("source_next").isNotNull())
            .groupBy(F.col("target_sequence_id").alias("ad_sequence_id"))
            .agg(F.max("source_next").alias("carried"), F.count(F.lit(1)).alias("n_sources")))
    j = tgt_sequences.join(best, "ad_sequence_id", "left")
    new_sequences = j.select(*[F.coalesce(F.col("carried"), F.col(c)).alias(c) if c == "currentnext"
                               else F.col(c) for c in tgt_sequences.columns])
    report = j.filter(F.col("carried").isNotNull()).select(
        "ad_sequence_id", "name", F.col("currentnext").alias("old_next"), F.col("carried").alias("new_next"),
        F.col("n_sources").cast("int"))
    return new_sequences, report


def doctype_key_mapping(src_doctypes: DataFrame, tgt_doctypes: DataFrame) -> DataFrame:
    """(old, new) target-to-source document-type ids, paired by name; a name
    that occurs more than once on either side gives no pair."""
    def unique_names(df: DataFrame, alias: str) -> DataFrame:
        return (df.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min("c_doctype_id").alias(alias))
                .filter(F.col("n") == 1).drop("n"))
    pairs = unique_names(tgt_doctypes, "old").join(unique_names(src_doctypes, "new"), "name")
    return pairs.filter(F.col("old") != F.col("new")).select("old", "new")
