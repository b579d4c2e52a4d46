import datetime as dt

from pyspark.sql import functions as F

from cauce.functions import (
    curp_is_valid,
    email_is_valid,
    full_name,
    normalise_curp,
    normalise_email,
    normalise_phone,
    parse_date,
    parse_timestamp,
    phone_is_valid,
    price_is_valid,
    price_to_decimal,
    strip_line_breaks,
)
from cauce.operators.transforms import status_matches
from cauce.plans.specs import SPECS


def test_timestamp_needs_exactly_one_fraction_digit(spark):
    rows = [("2024-01-05 10:00:00.0",), ("2024-01-05 10:00:00.5",), ("2024-01-05 10:00:00",),
            ("2024-01-05 10:00:00.123",), ("0000-00-00 00:00:00",), ("N/D",), ("junk",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2024, 1, 5, 10, 0)
    assert got[1] == dt.datetime(2024, 1, 5, 10, 0, 0, 500000)
    assert got[2:] == [None] * 6


def test_timestamp_parse_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-05 10:00:00.0",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        micros = df.select(F.unix_micros(parse_timestamp("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(dt.datetime(2024, 1, 5, 10, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def test_date_parse(spark):
    rows = [("2024-01-05",), ("05/01/2024",), ("2024-1-5",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_date("s")).collect()]
    assert got == [dt.date(2024, 1, 5), None, None, None]


def test_status_rules(spark):
    values = ["ACTIVO", "ACTIVO\r", "ACT\nIVO", "ACTIVO ", "activo", None]
    df = spark.createDataFrame([(v,) for v in values], "estatus string")
    raw = [r[0] for r in df.select(status_matches("estatus", "ACTIVO")).collect()]
    clean = [r[0] for r in df.select(status_matches("estatus", "ACTIVO", "compare")).collect()]
    assert raw == [True, False, False, False, False, None]
    assert clean == [True, True, True, False, False, None]
    kept = [r[0] for r in df.filter(status_matches("estatus", "ACTIVO", "compare")).collect()]
    assert kept == ["ACTIVO", "ACTIVO\r", "ACT\nIVO"]
    stripped = [r[0] for r in df.select(strip_line_breaks("estatus")).collect()]
    assert stripped[:4] == ["ACTIVO", "ACTIVO", "ACTIVO", "ACTIVO "]


def test_text_cutoff_compares_strings(spark):
    values = ["2024-01-01 00:00:00.0", "2024-01-01 00:00:00", "2023-12-31 23:59:59.0", "N/D",
              "junk", "0000-00-00 00:00:00", None]
    df = spark.createDataFrame([(v, "ACTIVO") for v in values], "updated_at string, estatus string")
    kept = {r[0] for r in df.filter(SPECS["prospectos"].silver_rule()).collect()}
    assert kept == {"2024-01-01 00:00:00.0", "N/D", "junk"}


def test_full_name(spark):
    rows = [("A", None, "B", "C"), ("A", "", "B", "C"), ("A", "M", "B", ""), (None, None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    got = [r[0] for r in df.select(full_name("a", "b", "c", "d")).collect()]
    assert got == ["A B C", "A B C", "A M B ", ""]


def test_contact_normalisation(spark):
    # Made-up identifiers for the test.
    rows = [(" abcd900101hdfxyz09 ", "(55) 1234-5678", "  Ana@Mail.COM "),
            ("ABCD900101XDFXYZ09", "+52 55 1234 5678", "a@b"),
            ("", "12345", "a@@b.com"), (None, None, None),
            ("ABCD900101MDFXYZA1", "521234567890", "a b@c.com")]
    df = spark.createDataFrame(rows, "c string, p string, e string")
    out = df.select(normalise_curp("c").alias("cn"), normalise_phone("p").alias("pn"),
                    normalise_email("e").alias("en"))
    out = out.select("*", curp_is_valid("cn").alias("cv"), phone_is_valid("pn").alias("pv"),
                     email_is_valid("en").alias("ev")).collect()
    assert (out[0].cn, out[0].cv, out[0].pn, out[0].pv, out[0].en, out[0].ev) == (
        "ABCD900101HDFXYZ09", True, "5512345678", True, "ana@mail.com", True)
    assert (out[1].cv, out[1].pn, out[1].pv, out[1].ev) == (False, "5512345678", True, False)
    assert (out[2].cn, out[2].pv, out[2].ev) == (None, False, False)
    assert (out[3].cn, out[3].pn, out[3].en, out[3].cv, out[3].pv, out[3].ev) == (
        None, None, None, False, False, False)
    assert (out[4].cv, out[4].pn, out[4].ev) == (True, "1234567890", False)


def test_price(spark):
    values = ["12.5", "12.50", "12", "12.505", "$12.50", "1,200.00", "-3.00", " 4.00", "N/D", None, "12."]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = df.select(price_is_valid("p"), price_to_decimal("p")).collect()
    assert [r[0] for r in got] == [True, True, True] + [False] * 8
    assert str(got[0][1]) == "12.50" and got[3][1] is None
