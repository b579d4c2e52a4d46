"""Reports over the gold table ``Prospectos_Activaciones``.

A prospect can fill several gold rows (one per matched assignment and distributor), so
each report first collapses the rows to one per ``ID``. Every attribute of a prospect
other than the assignment date and activation is the same on all of its rows.
The collapse aggregates partially, so a prospect with many rows never loads one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.functions.time import month_utc
from cauce.plans.refine import Layers


def per_prospect(gold: DataFrame, *attributes: str) -> DataFrame:
    """One row per ID: the named attributes, first assignment and first activation."""
    return gold.groupBy("ID", *attributes).agg(
        F.min("FECHA_ASIGNACION").alias("first_assigned"),
        F.min("FECHA_ACTIVACION").alias("first_activation"))


def _activated() -> F.Column:
    return F.col("first_activation").isNotNull().cast("bigint")


def rate_by_region(gold: DataFrame) -> DataFrame:
    return (per_prospect(gold, "REGION").groupBy("REGION")
            .agg(F.count(F.lit(1)).alias("prospects"), F.sum(_activated()).alias("activated"))
            .withColumn("rate", (F.col("activated") / F.col("prospects")).cast("double")))


def activation_rate_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of report prospects that activated, per region (NULL region its own group)."""
    return rate_by_region(Layers(spark, tables_dir).gold)


def by_activation_month(gold: DataFrame) -> DataFrame:
    return (per_prospect(gold).filter(F.col("first_activation").isNotNull())
            .groupBy(month_utc("first_activation").alias("activation_month"))
            .agg(F.count(F.lit(1)).alias("prospects")))


def activations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prospects counted by the UTC month of their first activation."""
    return by_activation_month(Layers(spark, tables_dir).gold)


def assignment_to_activation(gold: DataFrame) -> DataFrame:
    seconds = (F.unix_micros("first_activation") - F.unix_micros("first_assigned")) / 1e6
    return (per_prospect(gold)
            .filter(F.col("first_assigned").isNotNull() & F.col("first_activation").isNotNull())
            .select("ID", "first_assigned", "first_activation",
                    (seconds / 86400.0).cast("double").alias("days")))


def days_to_activation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from a prospect's first referral assignment to its activation; negative when
    the sale came first."""
    return assignment_to_activation(Layers(spark, tables_dir).gold)


LEVELS = {0: "both", 1: "origen", 2: "perfil", 3: "total"}


def origin_profile_cube(gold: DataFrame) -> DataFrame:
    """Distinct prospects per (ORIGEN, PERFIL), per ORIGEN, per PERFIL and overall.

    ``cube`` computes the four groupings in one aggregation; ``grouping_id`` tells a
    subtotal apart from a NULL value in the data.
    """
    level = F.lit(None).cast("string")
    for gid, name in sorted(LEVELS.items(), reverse=True):
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return (per_prospect(gold, "ORIGEN", "PERFIL").cube("ORIGEN", "PERFIL")
            .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("prospects"))
            .select(level.alias("level"), "ORIGEN", "PERFIL", "prospects"))


def origin_profile_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report prospects by referral source and profile, with subtotals and a total."""
    return origin_profile_cube(Layers(spark, tables_dir).gold)


def by_branch(gold: DataFrame) -> DataFrame:
    return (per_prospect(gold, "SUCURSAL", "ZONA", "REGION").groupBy("SUCURSAL", "ZONA", "REGION")
            .agg(F.count(F.lit(1)).alias("prospects"), F.sum(_activated()).alias("activated")))


def branch_prospect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report prospects and activated prospects per branch, zone and region."""
    return by_branch(Layers(spark, tables_dir).gold)


COHORT_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])"


def cohorts(gold: DataFrame) -> DataFrame:
    cohort = F.when(F.col("FECHA_CAPTURA").rlike(COHORT_PATTERN),
                    F.substring("FECHA_CAPTURA", 1, 7))
    return (per_prospect(gold, "FECHA_CAPTURA")
            .select(cohort.alias("cohort_month"),
                    month_utc("first_activation").alias("activation_month"))
            .groupBy("cohort_month", "activation_month")
            .agg(F.count(F.lit(1)).alias("prospects")))


def cohort_activation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture-month cohorts crossed with activation months."""
    return cohorts(Layers(spark, tables_dir).gold)


def funnel(bronze_prospects: DataFrame, silver_prospects: DataFrame,
           silver_assignments: DataFrame, silver_distributors: DataFrame,
           gold: DataFrame) -> DataFrame:
    """Distinct prospects at each stage from capture to first sale. Each stage is one
    semi-join or aggregate; the five one-row results are unioned."""
    active = silver_prospects.select("id_prospecto", "id_referido")
    assigned = active.filter(F.col("id_referido").isNotNull()).join(
        silver_assignments.select("id_referido").filter(F.col("id_referido").isNotNull())
        .distinct(), "id_referido", "left_semi")
    with_distributor = active.join(
        silver_distributors.select("id_prospecto").filter(F.col("id_prospecto").isNotNull())
        .distinct(), "id_prospecto", "left_semi")
    activated = gold.filter(F.col("FECHA_ACTIVACION").isNotNull()).select(
        F.col("ID").alias("id_prospecto"))

    def stage(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.countDistinct("id_prospecto").alias("prospects")).select(
            F.lit(name).alias("stage"), "prospects")

    parts = [stage("captured", bronze_prospects), stage("active", active),
             stage("assigned", assigned), stage("distributor", with_distributor),
             stage("activated", activated)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prospect_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prospects at each stage: captured, active, assigned, distributor, activated."""
    layers = Layers(spark, tables_dir)
    return funnel(layers.bronze("prospectos"), layers.silver("prospectos"),
                  layers.silver("referidos_asignaciones"), layers.silver("distribuidores"),
                  layers.gold)


def user_workload(assignments: DataFrame, users: DataFrame, prospects: DataFrame) -> DataFrame:
    """Assignments per affiliation user (NULL user its own group) and the distinct active
    prospects reached through the assigned referral ids.

    Assignments are reduced to distinct (user, referral) pairs and prospects to a count per
    referral before they meet. A prospect has one referral, so the counts add up.
    """
    counts = assignments.groupBy("id_usuarioAfiliacion").agg(
        F.count(F.lit(1)).alias("assignments"))
    pairs = (assignments.filter(F.col("id_referido").isNotNull())
             .select("id_usuarioAfiliacion", "id_referido").distinct())
    per_referral = (prospects.filter(F.col("id_referido").isNotNull())
                    .groupBy("id_referido").agg(F.count("id_prospecto").alias("_n")))
    reached = (pairs.join(per_referral, "id_referido")
               .groupBy("id_usuarioAfiliacion").agg(F.sum("_n").alias("prospects")))
    names = users.select("id_usuarioAfiliacion", "nombreUsuario")
    out = (counts.join(reached, counts["id_usuarioAfiliacion"].eqNullSafe(
        reached["id_usuarioAfiliacion"]), "left")
        .select(counts["id_usuarioAfiliacion"], "assignments",
                F.coalesce(reached["prospects"], F.lit(0)).alias("prospects")))
    return (out.join(names, "id_usuarioAfiliacion", "left")
            .select("id_usuarioAfiliacion", "nombreUsuario", "assignments",
                    F.col("prospects").cast("bigint")))


def affiliate_user_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload of each affiliation user: referral assignments and active prospects."""
    layers = Layers(spark, tables_dir)
    return user_workload(layers.silver("referidos_asignaciones"),
                         layers.silver("afiliacion_usuarios"), layers.silver("prospectos"))


def duplicate_ids(gold: DataFrame, assignments: DataFrame, distributors: DataFrame,
                  prospects: DataFrame) -> DataFrame:
    """Report IDs on more than one row, with the matches that multiplied them."""
    repeated = (gold.groupBy("ID").agg(F.count(F.lit(1)).alias("row_count"))
                .filter(F.col("row_count") > 1))
    per_referral = (assignments.filter(F.col("id_referido").isNotNull())
                    .groupBy("id_referido").agg(F.count(F.lit(1)).alias("_a")))
    per_prospect_d = (distributors.filter(F.col("id_prospecto").isNotNull())
                      .groupBy("id_prospecto").agg(F.count(F.lit(1)).alias("_d")))
    ref = prospects.select(F.col("id_prospecto").alias("ID"), "id_referido")
    return (repeated.join(ref, "ID", "left")
            .join(per_referral, "id_referido", "left")
            .join(per_prospect_d, F.col("ID") == F.col("id_prospecto"), "left")
            .select("ID", "row_count",
                    F.coalesce("_a", F.lit(0)).cast("bigint").alias("assignments"),
                    F.coalesce("_d", F.lit(0)).cast("bigint").alias("distributors")))


def gold_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report IDs that occur more than once, which make a keyed merge ambiguous."""
    layers = Layers(spark, tables_dir)
    return duplicate_ids(layers.gold, layers.silver("referidos_asignaciones"),
                         layers.silver("distribuidores"), layers.silver("prospectos"))


def rate_by_origin(gold: DataFrame) -> DataFrame:
    return (per_prospect(gold, "ORIGEN").groupBy("ORIGEN")
            .agg(F.count(F.lit(1)).alias("prospects"), F.sum(_activated()).alias("activated"))
            .withColumn("rate", (F.col("activated") / F.col("prospects")).cast("double")))


def referral_source_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of report prospects that activated, per referral source (NULL its own
    group), to compare acquisition channels."""
    return rate_by_origin(Layers(spark, tables_dir).gold)
