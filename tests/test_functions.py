"""Scalar column functions against hand-worked values and plain-Python statements of them."""

from __future__ import annotations

import urllib.parse
from decimal import Decimal

from pyspark.sql import functions as F

from labspark.functions import (
    collector_code, file_kind, file_name, haversine_km, like_contains, parse_collector_code,
    suggested_incentive, to_paise, uri_component,
)
from labspark.operators.leads import LAB_SITE, pincode_serviceable


def test_like_contains_folds_ascii_only(spark):
    names = ["Asha", "ASHOK", "Élan", None, "back\\slash", "50% off"]
    terms = ["ash", "a_h", "él", "k\\s", "%"]
    df = spark.createDataFrame([(n, t) for n in names for t in terms], "name string, term string")
    got = {(r.name, r.term) for r in df.filter(like_contains(F.col("name"), F.col("term"))).collect()}
    assert ("Asha", "ash") in got and ("ASHOK", "ash") in got
    assert ("Asha", "a_h") in got and ("ASHOK", "a_h") in got
    assert ("Élan", "él") not in got
    assert ("back\\slash", "k\\s") in got
    assert all(n is not None for n, _ in got)
    assert ("50% off", "%") in got


def test_uri_component_matches_javascript_rules(spark):
    samples = ["Hello, your City Lab report is ready.\nDownload here:\nhttps://x.example/a b.pdf",
               "it's (fine) ~ok* !", "ಕನ್ನಡ ₹100 + 5%", ""]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(uri_component(F.col("t"))).collect()]
    want = [urllib.parse.quote(s, safe="-_.!~*'()") for s in samples]
    assert got == want


def test_haversine_examples(spark):
    lat, lon = LAB_SITE
    df = spark.createDataFrame([(lat, lon), (lat + 0.0899, lon), (lat + 0.09, lon), (None, lon)], "la double, lo double")
    got = [r[0] for r in df.select(haversine_km(F.col("la"), F.col("lo"), F.lit(lat), F.lit(lon))).collect()]
    assert got[0] == 0.0
    assert round(got[1], 4) == 9.9964
    assert round(got[2], 4) == 10.0075
    assert got[3] is None


def test_collector_codes(spark):
    df = spark.createDataFrame([(7,), (1234,)], "id long")
    got = df.select(collector_code(F.col("id")).alias("c")).collect()
    assert [r.c for r in got] == ["RPID007", "RPID1234"]
    codes = spark.createDataFrame([("RPID007",), ("rpid007",), ("RPIDx",), (None,), ("RPIDRPID12",)], "c string")
    parsed = [r[0] for r in codes.select(parse_collector_code(F.col("c"))).collect()]
    assert parsed == [7, None, None, None, 12]


def test_paise_and_incentive(spark):
    df = spark.createDataFrame(
        [(Decimal("499.99"),), (Decimal("-12.50"),), (None,), (Decimal("0.00"),)], "a decimal(12,2)"
    )
    assert [r[0] for r in df.select(to_paise(F.col("a"))).collect()] == [49900, -1200, 0, 0]
    sal = spark.createDataFrame([(Decimal("22178.00"),), (Decimal("0.00"),), (None,), (Decimal("10.05"),)], "s decimal(12,2)")
    assert [r[0] for r in sal.select(suggested_incentive(F.col("s"))).collect()] == [
        Decimal("2217.80"), None, None, Decimal("1.01"),
    ]


def test_file_kind_and_pincode(spark):
    df = spark.createDataFrame(
        [("/static/prescriptions/f1.JPG",), ("a\\b\\c.pdf",), ("x.docx",), ("noext",), (None,)], "p string"
    )
    rows = df.select(file_name(F.col("p")), file_kind(F.col("p"))).collect()
    assert [r[0] for r in rows][:2] == ["f1.JPG", "c.pdf"]
    assert [r[1] for r in rows] == ["image", "pdf", "other", "other", "other"]
    pins = spark.createDataFrame([("560040",), ("560041",), (None,), ("560040 ",)], "p string")
    assert [r[0] for r in pins.select(pincode_serviceable(F.col("p"))).collect()] == [True, False, False, False]


def test_normalized_mobile(spark):
    from labspark.functions.text import normalized_mobile

    # Made-up phone numbers in the shapes bookings arrive in.
    raw = ["+91 6000123456", "06000123456", "60001 23456", "600012345", "", None, "916000123456"]
    df = spark.createDataFrame([(r,) for r in raw], "m string")
    got = [r[0] for r in df.select(normalized_mobile(F.col("m"))).collect()]
    assert got == ["6000123456", "6000123456", "6000123456", "600012345", None, None, "6000123456"]


def test_epoch_seconds_ignores_session_zone(spark):
    import datetime as dt

    from labspark.functions.times import epoch_seconds

    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 10, 30, 5),), (None,)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = [r[0] for r in df.select(epoch_seconds(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [int(dt.datetime(2024, 3, 1, 10, 30, 5, tzinfo=dt.timezone.utc).timestamp()), None]


def test_split_and_join_tests(spark):
    from labspark.functions.text import join_tests, split_tests

    df = spark.createDataFrame([("CBC, TSH",), ("",), ("CBC",), (",x",)], "t string")
    rows = df.select(split_tests(F.col("t")).alias("l")).select("l", join_tests(F.col("l")).alias("j")).collect()
    assert [r.l for r in rows] == [["CBC", " TSH"], [], ["CBC"], ["", "x"]]
    assert [r.j for r in rows] == ["CBC, TSH", "", "CBC", ",x"]


def test_payment_class(spark):
    from labspark.functions.text import payment_class

    df = spark.createDataFrame([("Paid",), ("paid ",), ("Failed",), ("created",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(payment_class(F.col("s"))).collect()]
    assert got == ["paid", "paid", "failed", "pending", "pending", "pending"]
