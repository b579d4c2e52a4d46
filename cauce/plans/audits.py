"""Audits of the staged extracts and the layers: parse failures, status values,
dangling references, region disagreements, stale silver rows, per-extract change
counts, late sales, copies and fan-out.

Each audit aggregates before it joins, so the large tables are reduced to one row per
referenced value (or per key and extract) before anything is shuffled against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.functions.contact import normalise_curp
from cauce.functions.time import parse_date, parse_timestamp
from cauce.operators.transforms import fits_broadcast
from cauce.plans.refine import Layers
from cauce.plans.specs import DATE, SPECS, TABLES
from cauce.sources.extracts import BATCH


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Staged date columns that bronze parses, per table.
AUDITED_DATES = {t: list(SPECS[t].parse) for t in
                 ("distribuidores", "referidos_origenes", "sucursales", "ventas",
                  "referidos_asignaciones")}


def parse_audit(layers: Layers) -> DataFrame:
    """Per audited column: staged rows, NULL text, parsed and unparsable values.

    One pass per table computes all of its columns' counts together.
    """
    parts = []
    for table, columns in AUDITED_DATES.items():
        staged = layers.read_extracts(table)
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for c in columns:
            parsed = parse_date(c) if SPECS[table].parse[c] == DATE else parse_timestamp(c)
            aggs += [F.sum(F.col(c).isNull().cast("bigint")).alias(f"{c}__null"),
                     F.sum(parsed.isNotNull().cast("bigint")).alias(f"{c}__parsed")]
        columns_counted = [F.struct(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col("row_count"),
            F.coalesce(F.col(f"{c}__null"), F.lit(0)).alias("null_text"),
            F.coalesce(F.col(f"{c}__parsed"), F.lit(0)).alias("parsed")) for c in columns]
        parts.append(staged.agg(*aggs).select(F.inline(F.array(*columns_counted))))
    return _union_all(parts).withColumn(
        "unparsed", F.col("row_count") - F.col("null_text") - F.col("parsed"))


def timestamp_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many staged date values parse, are NULL, or are unparsable text."""
    return parse_audit(Layers(spark, tables_dir))


STATUS_TABLES = ("afiliacion_usuarios", "distribuidores", "distribuidores_perfiles",
                 "prospectos", "referidos_origenes", "regiones", "sucursales", "zonas",
                 "ventas")


def status_profile(layers: Layers) -> DataFrame:
    """Current rows per exact raw status, and whether that status passes the table's
    silver status rule (NULL for tables without one)."""
    parts = []
    for table in STATUS_TABLES:
        spec = SPECS[table]
        rule = (F.lit(None).cast("boolean") if spec.status_rule is None
                else F.coalesce(spec.status_rule(), F.lit(False)))
        parts.append(layers.bronze(table).groupBy("estatus")
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(table).alias("table_name"), "estatus", "row_count",
                             rule.alias("passes_rule")))
    return _union_all(parts)


def status_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw status values of every table and whether each passes its silver rule."""
    return status_profile(Layers(spark, tables_dir))


# Every link between the ten tables: (child, column, parent, parent column).
LINKS = (
    ("prospectos", "id_sucursal", "sucursales", "id_sucursal"),
    ("referidos_asignaciones", "id_sucursal", "sucursales", "id_sucursal"),
    ("prospectos", "id_origen", "referidos_origenes", "id_origen"),
    ("prospectos", "id_perfil", "distribuidores_perfiles", "id_perfil"),
    ("distribuidores", "id_perfil", "distribuidores_perfiles", "id_perfil"),
    ("distribuidores", "id_prospecto", "prospectos", "id_prospecto"),
    ("ventas", "id_distribuidor", "distribuidores", "id_distribuidor"),
    ("referidos_asignaciones", "id_referido", "prospectos", "id_referido"),
    ("referidos_asignaciones", "id_usuarioAfiliacion", "afiliacion_usuarios",
     "id_usuarioAfiliacion"),
    ("sucursales", "id_zona", "zonas", "id_zona"),
    ("sucursales", "id_region", "regiones", "id_region"),
    ("zonas", "id_region", "regiones", "id_region"),
)


def orphan_counts(layers: Layers) -> DataFrame:
    """For each link, non-NULL references, those with no parent row, and the distinct
    dangling values.

    Each table is read once: a row gives a reference for every link it is the child of, and
    a key for every link it is the parent of. Both are counted per link and value, with a
    partial aggregate, so a value used by a third of the rows is one row per partition. The
    tasks that count have a bounded number of rows, as they may hold as many values.
    """
    parts = []
    for table in TABLES:
        ends = [F.struct(F.lit(i).alias("link"), F.col(column).cast("bigint").alias("value"),
                         F.lit(int(is_child)).cast("bigint").alias("refs"))
                for i, (child, child_column, parent, parent_column) in enumerate(LINKS)
                for is_child, owner, column in ((True, child, child_column), (False, parent, parent_column))
                if owner == table]
        if ends:
            used = sorted({column for link in LINKS for owner, column in (link[:2], link[2:]) if owner == table})
            parts.append(layers.bronze_columns(table, used).select(F.inline(F.array(*ends)))
                         .filter("value IS NOT NULL"))
    values = (_union_all(parts).groupBy("link", "value")
              .agg(F.sum("refs").alias("n"), F.min("refs").alias("least")))
    dangling = F.col("least") == 1  # no parent's key among them
    counts = values.groupBy("link").agg(
        F.sum("n").alias("checked"), F.sum(F.when(dangling, F.col("n"))).alias("orphan_rows"),
        F.count(F.when(dangling, F.lit(1))).alias("orphan_values"))
    names = [F.struct(F.lit(i).alias("link"), F.lit(child).alias("child_table"),
                      F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"))
             for i, (child, column, parent, _) in enumerate(LINKS)]
    links = layers.spark.range(1).select(F.inline(F.array(*names)))
    return (links.join(counts, "link", "left").drop("link")
            .fillna(0, ["checked", "orphan_rows", "orphan_values"]))


def orphan_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that point at no existing row, for every link between the tables."""
    return orphan_counts(Layers(spark, tables_dir))


def region_mismatches(branches: DataFrame, zones: DataFrame, regions: DataFrame) -> DataFrame:
    """Branches whose own region differs from their zone's (NULL against a value
    differs, NULL against NULL is equal), with the region name the report shows."""
    z = zones.select("id_zona", F.col("id_region").alias("zone_region"))
    r = regions.select(F.col("id_region").alias("zone_region"),
                       F.col("descripcionRegion").alias("report_region"))
    return (branches.join(z, "id_zona", "left")
            .filter(~F.col("id_region").eqNullSafe(F.col("zone_region")))
            .join(r, "zone_region", "left")
            .select("id_sucursal", F.col("id_region").alias("branch_region"),
                    "zone_region", "report_region"))


def region_mismatch_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active branches whose own region disagrees with the region of their zone."""
    layers = Layers(spark, tables_dir)
    return region_mismatches(layers.silver("sucursales"), layers.silver("zonas"),
                             layers.silver("regiones"))


def stale_prospects(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Silver prospects whose current bronze row fails the silver rule: they stay in
    silver because rows are never deleted, and would vanish in a rebuild."""
    rule = F.coalesce(SPECS["prospectos"].silver_rule(), F.lit(False))
    current = bronze.select("id_prospecto", F.col("estatus").alias("current_estatus"),
                            F.col("updated_at").alias("current_updated_at"),
                            rule.alias("_passes"))
    return (silver.select("id_prospecto").join(current, "id_prospecto")
            .filter(~F.col("_passes")).drop("_passes"))


def stale_silver_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prospects kept in silver although their current bronze row no longer passes."""
    layers = Layers(spark, tables_dir)
    return stale_prospects(layers.silver("prospectos"), layers.bronze("prospectos"))


def change_summary(staged: DataFrame, table: str) -> DataFrame:
    """Per extract: rows, copies, and keys inserted, updated or re-sent unchanged.

    Rows are first grouped by every staged column and the batch (copies collapse with a
    count), then each key's snapshots are compared with the previous one in time.
    """
    spec = SPECS[table]
    key, cols = spec.key, spec.columns
    others = [c for c in cols if c != key]
    snaps = staged.groupBy(key, BATCH, *others).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(key).orderBy(BATCH)
    prev = F.lag(F.struct(*others)).over(w)
    first = F.row_number().over(w) == 1
    same = F.struct(*others).eqNullSafe(prev)
    state = (F.when(first, F.lit("inserted"))
             .when(same, F.lit("unchanged")).otherwise(F.lit("updated")))
    per_key = snaps.withColumn("_state", state)
    return (per_key.groupBy(BATCH).agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.col("_rows") - 1).alias("copy_rows"),
        F.sum((F.col("_state") == "inserted").cast("bigint")).alias("inserted"),
        F.sum((F.col("_state") == "updated").cast("bigint")).alias("updated"),
        F.sum((F.col("_state") == "unchanged").cast("bigint")).alias("unchanged"))
        .select(F.lit(table).alias("table_name"), F.col(BATCH).alias("batch_time"),
                F.col("row_count").cast("bigint"), F.col("copy_rows").cast("bigint"),
                "inserted", "updated", "unchanged"))


def batch_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and extract: keys inserted, changed, or re-sent unchanged."""
    layers = Layers(spark, tables_dir)
    return _union_all([change_summary(layers.read_extracts(t), t) for t in TABLES])


def late_sales(staged: DataFrame) -> DataFrame:
    """Sales whose first extract came after the first extract following their creation.

    The expected extract is found by an equi-join on the creation day: each gap between
    consecutive extracts is expanded to the days it covers (a calendar-sized table,
    broadcast once its size is checked), and the sale is matched to the gap holding its
    creation time. No sale is paired with every later extract.
    """
    firsts = (staged.withColumn("_created", parse_timestamp("created_at"))
              .groupBy("id_venta").agg(
                  F.min(BATCH).alias("first_batch_time"),
                  F.min_by("_created", F.col(BATCH)).alias("created_at"))
              .filter(F.col("created_at").isNotNull()))
    # One row per extract: a calendar, so a single ordered pass over it is cheap.
    batches = staged.select(BATCH).distinct()
    gaps = (batches.select(F.lag(BATCH).over(Window.orderBy(BATCH)).alias("_lo"),
                           F.col(BATCH).alias("_hi"))
            .filter(F.col("_lo").isNotNull()))
    first_extract = batches.agg(F.min(BATCH)).first()[0]
    days = gaps.select("_lo", "_hi", F.explode(F.sequence(
        F.to_date("_lo"), F.to_date("_hi"))).alias("_day"))
    if fits_broadcast(days):
        days = F.broadcast(days)
    later = (firsts.filter(F.col("created_at") > F.lit(first_extract))
             .withColumn("_day", F.to_date("created_at"))
             .join(days, "_day")
             .filter((F.col("created_at") > F.col("_lo")) & (F.col("created_at") <= F.col("_hi")))
             .drop("_day", "_lo"))
    early = (firsts.filter(F.col("created_at") <= F.lit(first_extract))
             .withColumn("_hi", F.lit(first_extract).cast("timestamp")))
    matched = later.unionByName(early)
    late = F.floor((F.unix_micros("first_batch_time") - F.unix_micros("_hi")) / 86_400_000_000)
    return (matched.select("id_venta", "created_at", F.col("_hi").alias("expected_batch_time"),
                           "first_batch_time", late.cast("int").alias("days_late"))
            .filter(F.col("days_late") >= 1))


def late_arriving_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose first extract came later than the first extract after their creation."""
    return late_sales(Layers(spark, tables_dir).read_extracts("ventas"))


def staged_copies(staged: DataFrame, table: str) -> DataFrame:
    """Groups of two or more staged rows identical in every column, batch included."""
    key = SPECS[table].key
    return (staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                    F.col(BATCH).alias("batch_time"), (F.col("_n") - 1).alias("copies")))


def duplicate_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows sent more than once within one extract, per table, key and extract."""
    layers = Layers(spark, tables_dir)
    return _union_all([staged_copies(layers.read_extracts(t), t) for t in TABLES])


def assignment_fanout(assignments: DataFrame) -> DataFrame:
    return (assignments.filter(F.col("id_referido").isNotNull()).groupBy("id_referido")
            .agg(F.count(F.lit(1)).alias("assignments"),
                 F.min("fechaAsignacion").alias("first_assigned"),
                 F.max("fechaAsignacion").alias("last_assigned"))
            .filter(F.col("assignments") >= 2))


def referral_assignment_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referrals assigned more than once; each extra assignment multiplies gold rows."""
    return assignment_fanout(Layers(spark, tables_dir).bronze("referidos_asignaciones"))


def curp_duplicates(prospects: DataFrame) -> DataFrame:
    """CURPs held by two or more prospect ids. Ids are counted first, and only the
    CURPs that repeat collect their id list."""
    by_curp = (prospects.select(normalise_curp("curpProspecto").alias("curp"), "id_prospecto")
               .filter(F.col("curp").isNotNull() & (F.col("curp") != ""))
               .filter(F.col("id_prospecto").isNotNull()).distinct())
    counts = (by_curp.groupBy("curp").agg(F.count(F.lit(1)).alias("prospects"))
              .filter(F.col("prospects") >= 2))
    ids = (by_curp.join(counts.select("curp"), "curp", "left_semi").groupBy("curp")
           .agg(F.array_sort(F.collect_list("id_prospecto")).alias("prospect_ids")))
    return counts.join(ids, "curp").select("curp", "prospects", "prospect_ids")


def duplicate_prospect_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prospects entered more than once under different ids with the same CURP."""
    return curp_duplicates(Layers(spark, tables_dir).bronze("prospectos"))
