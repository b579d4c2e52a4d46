"""Prospect data quality and history: contact validation, identity clusters, version
history, and an activation propensity model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.functions.contact import (
    curp_is_valid,
    email_is_valid,
    normalise_curp,
    normalise_email,
    normalise_phone,
    phone_is_valid,
)
from cauce.operators.components import connected_components
from cauce.operators.versions import version_starts
from cauce.plans.refine import Layers
from cauce.plans.specs import SPECS
from cauce.session import new_work_dir
from cauce.sources.extracts import BATCH
from cauce.sources.layers import LayerStore


def contact_checks(prospects: DataFrame) -> DataFrame:
    curp = normalise_curp("curpProspecto")
    phone = normalise_phone("telefono")
    email = normalise_email("correo")
    return prospects.select(
        "id_prospecto",
        curp.alias("curp_norm"), curp_is_valid(curp).alias("curp_valid"),
        phone.alias("phone_norm"), phone_is_valid(phone).alias("phone_valid"),
        email.alias("email_norm"), email_is_valid(email).alias("email_valid"))


def prospect_contact_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised and validated CURP, phone and e-mail of each current prospect."""
    return contact_checks(Layers(spark, tables_dir).bronze("prospectos"))


def identity_links(prospects: DataFrame) -> DataFrame:
    """(id_prospecto, identifier) pairs: a normalised CURP (non-empty), a valid
    ten-digit phone, or an e-mail containing @. The kind prefix keeps a phone and a
    CURP with the same text apart."""
    curp = normalise_curp("curpProspecto")
    phone = normalise_phone("telefono")
    email = normalise_email("correo")
    parts = [
        prospects.select("id_prospecto", F.concat(F.lit("curp:"), curp).alias("ident"))
        .filter((curp != "") & curp.isNotNull()),
        prospects.select("id_prospecto", F.concat(F.lit("phone:"), phone).alias("ident"))
        .filter(phone_is_valid(phone)),
        prospects.select("id_prospecto", F.concat(F.lit("email:"), email).alias("ident"))
        .filter(email.contains("@")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(
        F.col("id_prospecto").isNotNull())


def identity_clusters(prospects: DataFrame) -> DataFrame:
    """Prospects that are the same person, linked transitively through shared
    identifiers: one row per prospect in a cluster of two or more."""
    labels = connected_components(identity_links(prospects), node="id_prospecto",
                                  ident="ident", label="cluster_id")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "cluster_id").filter(F.col("cluster_size") >= 2)
            .select("id_prospecto", "cluster_id", "cluster_size"))


def prospect_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group current prospect records that share a CURP, phone or e-mail, transitively."""
    return identity_clusters(Layers(spark, tables_dir).bronze("prospectos"))


def history(staged: DataFrame) -> DataFrame:
    """Slowly changing dimension, type 2: one row per version of each prospect.

    A staged row opens a version when it is the prospect's first or differs from the
    previous row in any staged column; ``valid_to`` is the next version's start.
    """
    spec = SPECS["prospectos"]
    starts = version_starts(staged, [spec.key], [c for c in spec.columns if c != spec.key])
    w = Window.partitionBy(spec.key).orderBy(BATCH)
    return (starts.withColumn("valid_to", F.lead(BATCH).over(w))
            .select(spec.key, F.col(BATCH).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    "estatus", "updated_at", "id_sucursal"))


def prospect_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full version history of every prospect across extracts, written as a table."""
    layers = Layers(spark, tables_dir)
    store = LayerStore(spark, new_work_dir(spark, "prospect-history"), fresh=True)
    return store.write(history(layers.read_extracts("prospectos")), "history", "prospectos")


FEATURES = ("id_origen", "id_perfil", "id_sucursal", "resultado_historialCredito")


def propensity_frame(silver_prospects: DataFrame, bronze_prospects: DataFrame,
                     gold: DataFrame, branches: DataFrame) -> DataFrame:
    """Active prospects with their categorical features and whether they activated.

    Branch ids that are not in ``branches`` share one category, so the model has at most one
    weight per branch, however many dangling ids the prospects hold.
    """
    activated = (gold.groupBy("ID").agg(
        F.max(F.col("FECHA_ACTIVACION").isNotNull().cast("double")).alias("activated"))
        .withColumnRenamed("ID", "id_prospecto"))
    credit = bronze_prospects.select("id_prospecto", "resultado_historialCredito")
    base = (silver_prospects.select("id_prospecto", "id_origen", "id_perfil", "id_sucursal")
            .join(credit, "id_prospecto", "left")
            .join(activated, "id_prospecto", "left")
            .fillna({"activated": 0.0}))
    known = branches.select("id_sucursal", F.lit(True).alias("_known")).distinct()
    rows = base.join(known, "id_sucursal", "left")
    categories = {f"{c}_cat": F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in FEATURES}
    categories["id_sucursal_cat"] = (
        F.when(F.col("id_sucursal").isNull() | F.col("_known"), categories["id_sucursal_cat"])
        .otherwise("unknown"))
    return rows.withColumns(categories).drop("_known")


def fit_propensity(frame: DataFrame):
    """A logistic regression on one-hot features; MLlib fits it with distributed
    aggregation, so the training rows never gather on one machine."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    cats = [f"{c}_cat" for c in FEATURES]
    idx = StringIndexer(inputCols=cats, outputCols=[c + "_idx" for c in cats],
                        handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[c + "_idx" for c in cats],
                        outputCols=[c + "_vec" for c in cats], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[c + "_vec" for c in cats], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="activated",
                            regParam=0.01, maxIter=50)
    return Pipeline(stages=[idx, enc, vec, lr]).fit(frame)


def score(model, frame: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return model.transform(frame).select(
        "id_prospecto", *FEATURES, F.col("activated").cast("int").alias("activated"),
        vector_to_array("probability")[1].alias("score"))


def activation_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every active prospect by its chance of becoming an activated distributor,
    from origin, profile, branch and credit result."""
    layers = Layers(spark, tables_dir)
    frame = propensity_frame(layers.silver("prospectos"), layers.bronze("prospectos"),
                             layers.gold, layers.bronze("sucursales"))
    store = LayerStore(spark, new_work_dir(spark, "propensity"), fresh=True)
    frame = store.write(frame, "work", "propensity_frame")
    return score(fit_propensity(frame), frame)
