"""Column helpers on hand-picked values: sale dates, normalization, labels, day arithmetic."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from cubewright.functions.dates import micros_since_day_start, sale_date_format, sale_day, utc_day
from cubewright.functions.normalize import normalize_city, normalize_type
from cubewright.functions.text import cell_key_dash, cell_key_dollar


def test_sale_dates(spark):
    cases = [
        ("Wed May 21 00:00:00 EDT 2021", dt.date(2021, 5, 21), "long"),
        ("Mon May 21 12:30:00 PST 2021", dt.date(2021, 5, 21), "long"),   # weekday disagrees: still the date
        ("Tue Feb 30 00:00:00 EST 2021", None, "bad"),                    # no such day
        ("Wed may 21 00:00:00 EDT 2021", None, "bad"),                    # month not capitalized
        ("Wed May 1 00:00:00 EDT 2021", None, "bad"),                     # one-digit day
        ("2021-05-21", dt.date(2021, 5, 21), "iso"),
        ("2021-13-01", None, "bad"),
        ("2021-5-21", None, "bad"),
        ("", None, "bad"),
        (None, None, "null"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = [(r[0], r[1]) for r in df.select(sale_day(F.col("s")), sale_date_format(F.col("s"))).collect()]
    assert got == [(c[1], c[2]) for c in cases]


def test_day_arithmetic_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2021, 1, 31, 23, 30, tzinfo=dt.timezone.utc), dt.date(2021, 1, 1))],
                                   "ts timestamp, d date")
        row = df.select(utc_day(F.col("ts")).alias("day"), micros_since_day_start(F.col("ts"), F.col("d")).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["day"] == dt.date(2021, 1, 31)
    assert row["m"] == (30 * 24 * 3600 + 23 * 3600 + 30 * 60) * 1_000_000


def test_normalization(spark):
    composed = "SÃO PAULO"
    decomposed = unicodedata.normalize("NFD", composed)
    cities = [composed, decomposed, "  são   paulo ", "sao paulo", "   ", "Port\tAlder"]
    types = ["condo ", "RESIDENTIAL", "Residental", "multi-family", "", None]
    df = spark.createDataFrame(list(zip(cities, types)), "city string, type string")
    got = [(r[0], r[1]) for r in df.select(normalize_city(F.col("city")), normalize_type(F.col("type"))).collect()]
    assert [g[0] for g in got] == ["SÃO PAULO", "SÃO PAULO", "SÃO PAULO", "SAO PAULO", None, "PORT ALDER"]
    assert [g[1] for g in got] == ["Condo", "Residential", "RESIDENTAL", "Multi-Family", None, None]


def test_labels_render_types_and_nulls(spark):
    df = spark.createDataFrame([("a", 1, None), (None, None, "x")], "s string, i int, t string")
    got = [(r[0], r[1]) for r in df.select(cell_key_dollar([F.col("s"), F.col("i"), F.col("t")]),
                                           cell_key_dash([F.col("s"), F.col("i"), F.col("t")])).collect()]
    assert got == [("a$1$$", "a-1-"), ("$$x$", "--x")]
