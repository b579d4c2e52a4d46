"""DuckDB statements that state independently what some jobs return. Each reads the
staged tables as views named after them, and the tests compare the jobs with them."""

from __future__ import annotations

from importlib import resources

# Job name -> file of the statement that states its result.
STATEMENTS = {
    "bronze_ventas": "current_sales.sql",
    "silver_prospectos": "active_prospects.sql",
    "prospect_activations": "prospect_activation_report.sql",
    "distributor_activation_dates": "distributor_first_sales.sql",
    "sales_status_breakdown": "sales_by_month_and_status.sql",
    "late_arriving_sales": "late_sales.sql",
    "affiliate_user_assignments": "affiliate_workload.sql",
    "stale_silver_prospects": "stale_prospects.sql",
    "top_distributors_by_sales": "top_distributors.sql",
    "repeat_purchase_gaps": "purchase_gaps.sql",
    "prospect_funnel": "funnel_stages.sql",
    "sales_as_of_month_close": "month_close_sales.sql",
}

# Statements that state a part of a job's rows; the tests compare them with the
# matching rows of the job.
PARTIAL: dict[str, tuple[str, str]] = {}


# Statements over a view computed by another statement: job -> (file, view, job whose
# statement defines the view).
OVER = {
    "stream_ingest_ventas": (None, None, "bronze_ventas"),
    "daily_refresh": (None, None, "prospect_activations"),
    "bronze_prospectos": ("current_prospects.sql", None, None),
    "stream_ingest_prospectos": ("current_prospects.sql", None, None),
    "stream_daily_sales_counts": ("daily_sales.sql", "current_sales", "bronze_ventas"),
    "stream_first_sale_per_distributor": ("first_sale_over_all_rows.sql", None, None),
    "distinct_products_per_distributor": ("distributor_variety.sql", "current_sales",
                                          "bronze_ventas"),
    "sales_by_distributor_month": ("distributor_monthly_revenue.sql", "current_sales",
                                   "bronze_ventas"),
    "silver_ventas": ("silver_sales.sql", None, None),
    "sales_running_total": ("running_sales.sql", "current_sales_after_cutoff", "silver_ventas"),
    "referral_assignment_fanout": ("fanned_out_referrals.sql", None, None),
    "region_mismatch_branches": ("mismatched_branch_regions.sql", None, None),
    "activation_rate_by_region": ("region_rates.sql", "gold", "prospect_activations"),
    "activations_by_month": ("activation_months.sql", "gold", "prospect_activations"),
    "days_to_activation": ("assignment_to_activation_days.sql", "gold", "prospect_activations"),
    "origin_profile_matrix": ("origin_profile_totals.sql", "gold", "prospect_activations"),
    "branch_prospect_counts": ("branch_counts.sql", "gold", "prospect_activations"),
    "cohort_activation": ("capture_cohorts_counted.sql", "gold", "prospect_activations"),
    "gold_duplicate_ids": ("repeated_report_ids.sql", "gold", "prospect_activations"),
    "upsert_latest_batch_ventas": ("latest_extract_merge.sql", "current_sales", "bronze_ventas"),
    "partitioned_layer_write": ("sales_month_partitions.sql", "current_sales", "bronze_ventas"),
    "ventas_validated_ingest": ("sale_checks.sql", "current_sales", "bronze_ventas"),
    "prospect_contact_validation": ("contact_checks.sql", "current_prospects",
                                    "bronze_prospectos"),
    "duplicate_prospect_identities": ("shared_curps.sql", "current_prospects",
                                      "bronze_prospectos"),
    "prospect_history_scd2": ("prospect_versions.sql", None, None),
    "distributor_sales_rank_in_zone": ("zone_sales_ranks.sql", None, None),
    "approx_top_products": ("heavy_products.sql", "current_sales", "bronze_ventas"),
    "gold_upsert_by_group": ("merged_report.sql", "gold", "prospect_activations"),
    "referral_source_conversion": ("origin_rates.sql", "gold", "prospect_activations"),
    "branch_monthly_sales": ("branch_month_sales.sql", None, None),
    "distributor_monthly_retention": ("distributor_retention.sql", "current_sales",
                                      "bronze_ventas"),
    "products_bought_together": ("product_affinity.sql", "current_sales", "bronze_ventas"),
    "sale_recruiter_attribution": ("sale_recruiters.sql", "current_sales", "bronze_ventas"),
}


# Silver row rules as SQL over the staged columns (timestamps already parsed), per table.
CLEAN = "replace(replace(estatus, chr(13), ''), chr(10), '')"
SILVER_RULES = {
    "afiliacion_usuarios": "TRUE",
    "distribuidores": f"{CLEAN} = 'activo'",
    "distribuidores_perfiles": "estatus = 'ACTIVO'",
    "prospectos": f"{CLEAN} = 'ACTIVO' AND updated_at > '2024-01-01 00:00:00'",
    "referidos_origenes": "estatus = 'ACTIVO'",
    "regiones": "TRUE",
    "sucursales": f"{CLEAN} = 'ACTIVO'",
    "zonas": f"{CLEAN} = 'ACTIVO'",
    "ventas": "fechaVenta > TIMESTAMP '2024-01-01 00:00:00'",
    "referidos_asignaciones": "fechaAsignacion > TIMESTAMP '2024-01-01 00:00:00'",
}
TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]') "
    "THEN try_strptime(substr({c}, 1, 19), '%Y-%m-%d %H:%M:%S') "
    "+ to_microseconds(CAST(substr({c}, 21, 1) AS BIGINT) * 100000) END")
DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def _typed_columns(table: str) -> list[str]:
    from cauce.plans.specs import DATE, SPECS, TS
    spec = SPECS[table]
    out = []
    for c in spec.columns:
        kind = spec.parse.get(c)
        if kind == TS:
            out.append(TIMESTAMP_SQL.format(c=c) + f" AS {c}")
        elif kind == DATE:
            out.append(DATE_SQL.format(c=c) + f" AS {c}")
        else:
            out.append(c)
    return out


def bronze_statement(table: str) -> str:
    """Per key, the row of its latest extract, with the declared date columns parsed."""
    from cauce.plans.specs import SPECS
    key = SPECS[table].key
    return (f"SELECT {', '.join(_typed_columns(table))} FROM {table}\n"
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_time DESC) = 1")


def silver_statement(table: str) -> str:
    """Per key, the latest version passing the table's rule, narrowed to its columns."""
    from cauce.plans.specs import SPECS
    spec = SPECS[table]
    cols = [c for c in spec.silver_columns if c not in ("segundoNombre", "NombreCompleto")]
    if table == "prospectos":
        cols += ["coalesce(segundoNombre, '') AS segundoNombre",
                 "concat_ws(' ', primerNombre, nullif(coalesce(segundoNombre, ''), ''), "
                 "primerApellido, segundoApellido) AS NombreCompleto"]
    typed = f"SELECT {', '.join(_typed_columns(table))}, batch_time FROM {table}"
    return (f"SELECT {', '.join(cols)} FROM ({typed})\nWHERE {SILVER_RULES[table]}\n"
            f"QUALIFY row_number() OVER (PARTITION BY {spec.key} ORDER BY batch_time DESC) = 1")


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def parse_audit_statement() -> str:
    """Per staged date column bronze parses: rows, NULL text, parsed, unparsable."""
    from cauce.plans.specs import DATE, SPECS
    parts = []
    for table in ("distribuidores", "referidos_origenes", "sucursales", "ventas",
                  "referidos_asignaciones"):
        for c, kind in SPECS[table].parse.items():
            parsed = (DATE_SQL if kind == DATE else TIMESTAMP_SQL).format(c=c)
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS null_text, "
                f"count({parsed}) AS parsed, "
                f"count(*) - count(*) FILTER (WHERE {c} IS NULL) - count({parsed}) AS unparsed "
                f"FROM {table}")
    return _union(parts)


STATUS_RULES = {
    "afiliacion_usuarios": "NULL::BOOLEAN",
    "distribuidores": f"coalesce({CLEAN} = 'activo', false)",
    "distribuidores_perfiles": "coalesce(estatus = 'ACTIVO', false)",
    "prospectos": f"coalesce({CLEAN} = 'ACTIVO', false)",
    "referidos_origenes": "coalesce(estatus = 'ACTIVO', false)",
    "regiones": "NULL::BOOLEAN",
    "sucursales": f"coalesce({CLEAN} = 'ACTIVO', false)",
    "zonas": f"coalesce({CLEAN} = 'ACTIVO', false)",
    "ventas": "NULL::BOOLEAN",
}


def status_profile_statement() -> str:
    """Current rows per raw status of each table with a status, and whether the rule passes."""
    from cauce.plans.specs import SPECS
    parts = []
    for table, rule in STATUS_RULES.items():
        key = SPECS[table].key
        parts.append(
            f"SELECT '{table}' AS table_name, estatus, count(*) AS row_count, "
            f"{rule} AS passes_rule FROM (SELECT estatus FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_time DESC) = 1) "
            f"GROUP BY estatus")
    return _union(parts)


def copies_statement() -> str:
    """Staged rows sent more than once within one extract, per table, key and extract."""
    from cauce.plans.specs import SPECS, TABLES
    parts = []
    for table in TABLES:
        cols = ", ".join(SPECS[table].columns + ["batch_time"])
        parts.append(f"SELECT '{table}' AS table_name, {SPECS[table].key} AS key_value, "
                     f"batch_time, count(*) - 1 AS copies FROM {table} GROUP BY {cols} "
                     f"HAVING count(*) > 1")
    return _union(parts)


def staged_counts_statement() -> str:
    from cauce.plans.specs import TABLES
    return _union([f"SELECT '{t}' AS table_name, batch_time, count(*) AS row_count "
                   f"FROM {t} GROUP BY batch_time" for t in TABLES])


def latest_batch_statement() -> str:
    from cauce.plans.specs import TABLES
    return _union([f"SELECT '{t}' AS table_name, batch_time, count(*) AS row_count FROM {t} "
                   f"WHERE batch_time = (SELECT max(batch_time) FROM {t}) GROUP BY batch_time"
                   for t in TABLES])


def seed_statement() -> str:
    from cauce.plans.specs import LOOKUP_TABLES
    return _union([f"SELECT '{t}' AS table_name, count(*) AS rows_written, "
                   f"count(*) AS rows_read, count(*) AS rows_equal FROM {t}"
                   for t in LOOKUP_TABLES])


def change_counts_statement() -> str:
    """Per table and extract: rows, copies, and keys inserted, updated or unchanged."""
    from cauce.plans.specs import SPECS, TABLES
    parts = []
    for t in TABLES:
        key = SPECS[t].key
        others = [c for c in SPECS[t].columns if c != key]
        row = f"struct_pack({', '.join(others)})"
        parts.append(
            f"SELECT '{t}' AS table_name, batch_time, sum(n) AS row_count, sum(n - 1) AS copy_rows, "
            f"count(*) FILTER (WHERE rn = 1) AS inserted, "
            f"count(*) FILTER (WHERE rn > 1 AND prev IS DISTINCT FROM cur) AS updated, "
            f"count(*) FILTER (WHERE rn > 1 AND prev IS NOT DISTINCT FROM cur) AS unchanged "
            f"FROM (SELECT *, {row} AS cur, lag({row}) OVER w AS prev, row_number() OVER w AS rn "
            f"FROM (SELECT {key}, batch_time, {', '.join(others)}, count(*) AS n FROM {t} GROUP BY ALL) "
            f"WINDOW w AS (PARTITION BY {key} ORDER BY batch_time)) GROUP BY batch_time")
    return _union(parts)


def orphan_statement() -> str:
    """For every link between the tables, over current rows: references, dangling ones
    and distinct dangling values."""
    from cauce.plans.audits import LINKS
    from cauce.plans.specs import SPECS
    parts = []
    for child, column, parent, parent_column in LINKS:
        ck, pk = SPECS[child].key, SPECS[parent].key
        parts.append(
            f"SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, "
            f"count(c.ref) AS checked, count(c.ref) FILTER (WHERE p.ref IS NULL) AS orphan_rows, "
            f"count(DISTINCT c.ref) FILTER (WHERE p.ref IS NULL) AS orphan_values "
            f"FROM (SELECT {column} AS ref FROM {child} QUALIFY row_number() OVER "
            f"(PARTITION BY {ck} ORDER BY batch_time DESC) = 1) c "
            f"LEFT JOIN (SELECT DISTINCT {parent_column} AS ref FROM (SELECT * FROM {parent} "
            f"QUALIFY row_number() OVER (PARTITION BY {pk} ORDER BY batch_time DESC) = 1)) p "
            f"ON p.ref = c.ref")
    return _union(parts)


def blank_cells_statement() -> str:
    """Per lookup column of the report and id that leaves it blank: cause and prospects."""
    from cauce.plans.blank_cells import LOOKUPS
    tables = ",\n".join(f"{t}_silver AS ({silver_statement(t)})"
                        for t in ["prospectos", *[t for t, _, _ in LOOKUPS.values()]])
    parts = []
    for name, (table, key, text) in LOOKUPS.items():
        parts.append(
            f"SELECT '{name}' AS column_name, r.{key} AS missing_id, "
            f"CASE WHEN r.{key} IS NULL THEN 'no_id' "
            f"WHEN r.{key} NOT IN (SELECT {key} FROM {table}) THEN 'unknown_id' "
            f"WHEN r.{key} NOT IN (SELECT {key} FROM {table}_silver) THEN 'filtered' "
            f"ELSE 'no_text' END AS cause, count(*) AS prospects "
            f"FROM reached r LEFT JOIN {table}_silver l ON l.{key} = r.{key} "
            f"WHERE l.{text} IS NULL GROUP BY r.{key}")
    return (f"WITH {tables},\nreached AS (SELECT p.id_origen, p.id_perfil, p.id_sucursal, "
            f"b.id_zona, z.id_region FROM prospectos_silver p "
            f"LEFT JOIN sucursales_silver b ON b.id_sucursal = p.id_sucursal "
            f"LEFT JOIN zonas_silver z ON z.id_zona = b.id_zona)\n{_union(parts)}")


GENERATED = {
    "report_blank_causes": blank_cells_statement,
    "batch_change_summary": change_counts_statement,
    "orphan_foreign_keys": orphan_statement,
    "timestamp_parse_audit": parse_audit_statement,
    "status_value_profile": status_profile_statement,
    "duplicate_staged_rows": copies_statement,
    "stage_extract_batches": staged_counts_statement,
    "latest_batch_per_table": latest_batch_statement,
    "seed_csv_roundtrip": seed_statement,
}


def _read(name: str) -> str:
    return resources.files("cauce.plans").joinpath(name).read_text(encoding="utf-8")


def _body(text: str) -> str:
    """The statement without its leading comment lines."""
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def statement(job: str) -> str:
    layer, _, table = job.partition("_")
    if layer == "bronze" and job not in STATEMENTS and job not in OVER:
        return bronze_statement(table)
    if layer == "silver" and job not in STATEMENTS and job not in OVER:
        return silver_statement(table)
    if job in GENERATED:
        return GENERATED[job]()
    if job in STATEMENTS:
        return _read(STATEMENTS[job])
    if job in PARTIAL:
        return _read(PARTIAL[job][0])
    name, view, base = OVER[job]
    if name is None:
        return statement(base)
    if view is None:
        return _read(name)
    outer = _body(_read(name)).lstrip()
    head = f"WITH {view} AS (\n{_body(statement(base))}\n)"
    if outer.upper().startswith("WITH "):
        return f"{head},\n{outer[5:]}"
    return f"{head}\n{outer}"


def jobs() -> list[str]:
    """Jobs whose whole result a statement states."""
    layered = [f"{layer}_{t}" for layer in ("bronze", "silver") for t in SILVER_RULES]
    return sorted(set(STATEMENTS) | set(OVER) | set(layered) | set(GENERATED))
