"""Timestamp grammar, backup text and UTC calendar parts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hirelake.functions import timestamps as ts

UTC = dt.timezone.utc

INSERT_CASES = [
    ("2021-07-27T16:02:08Z", dt.datetime(2021, 7, 27, 16, 2, 8)),
    ("2021-07-27", dt.datetime(2021, 7, 27)),
    ("2021-07-27 16:02", dt.datetime(2021, 7, 27, 16, 2)),
    ("2021-07-27T16:02Z", dt.datetime(2021, 7, 27, 16, 2)),
    ("2021-07-27T16:02:08.123456+05:30", dt.datetime(2021, 7, 27, 10, 32, 8, 123456)),
    ("2021-12-31T23:30:00-05:00", dt.datetime(2022, 1, 1, 4, 30)),
    ("2021-07-27-16:02", dt.datetime(2021, 7, 27, 16, 2)),
    ("2020-02-29T12:00:00+18:00", dt.datetime(2020, 2, 28, 18, 0)),
    ("2021-07-27T16:02:08.5Z", None),
    ("2021-02-30T00:00:00Z", None),
    ("2021-07-27T24:00:00Z", None),
    ("2021-7-1", None),
    ("2021", None),
    ("now", None),
    ("2021-01-01T00:00:00+19:00", None),
    ("2021-01-01T00:00:00+05:99", None),
    ("0000-01-01", None),
    ("", None),
]


def _utc(values):
    return [None if v is None else v.replace(tzinfo=UTC) for v in values]


def _brute_force_parse(text, wide=False):
    """Brute-force reading of the grammar, group by group, in plain Python."""
    import re
    frac = r"\d{1,6}" if wide else r"\d{3}|\d{6}"
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:.([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)"
                     r"(?:\.(" + frac + r"))?)?)?(Z|[+-]\d{2}:\d{2})?)?", text, re.ASCII)
    if not m:
        return None
    y, mo, d, h, mi, s, f, off = m.groups()
    try:
        wall = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((f or "").ljust(6, "0") or 0))
    except ValueError:
        return None
    minutes = 0
    if off and off != "Z":
        oh, om = int(off[1:3]), int(off[4:6])
        if om > 59 or oh * 60 + om > 18 * 60:
            return None
        minutes = (oh * 60 + om) * (-1 if off[0] == "-" else 1)
    epoch = dt.datetime(1970, 1, 1)
    return (wall - epoch) // dt.timedelta(microseconds=1) - minutes * 60_000_000


def _parse_all(spark, texts, wide=False, micros=False):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = ts.parse_iso_instant(F.col("t"), wide)
    rows = df.select("i", (F.unix_micros(parsed) if micros else parsed).alias("p")).collect()
    return [r["p"] for r in sorted(rows, key=lambda r: r["i"])]


def test_insert_grammar_cases(spark):
    got = _parse_all(spark, [c for c, _ in INSERT_CASES])
    assert got == [e for _, e in INSERT_CASES]


def test_parse_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2021-07-27T16:02:08Z",), ("2021-07-27",)], "t string")
        micros = [r[0] for r in df.select(F.unix_micros(ts.parse_iso_instant(F.col("t"))))
                  .collect()]
        years = [r[0] for r in df.select(ts.utc_quarter(ts.parse_iso_instant(F.col("t"))))
                 .collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == [1627401728000000, 1627344000000000]
    assert years == [3, 3]


@pytest.mark.parametrize("wide", [False, True])
def test_parse_matches_brute_force_on_mutated_text(spark, wide):
    rng = random.Random(11)
    seeds = [c for c, _ in INSERT_CASES if c] + ["2021-07-27T16:02:08.1Z", "1999-12-31T23:59"]
    alphabet = "0123456789-:T .Z+x"
    texts = set(seeds)
    for seed in seeds:
        for _ in range(120):
            chars = list(seed)
            for _ in range(rng.randint(1, 2)):
                pos = rng.randrange(len(chars))
                op = rng.random()
                if op < 0.6:
                    chars[pos] = rng.choice(alphabet)
                elif op < 0.8:
                    del chars[pos]
                    if not chars:
                        break
                else:
                    chars.insert(pos, rng.choice(alphabet))
            texts.add("".join(chars))
    texts = sorted(texts)
    got = _parse_all(spark, texts, wide, micros=True)
    want = [_brute_force_parse(t, wide) for t in texts]
    assert got == want


def test_backup_text_round_trip(spark):
    cases = ["2021-07-27T16:02:08Z", "2021-07-27T16:02:08+00:00Z",
             "2021-08-15T12:00:00.500000+00:00Z", "2017-12-31T23:59:59.999999Z",
             "2021-08-15T12:00:00.5Z"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    rows = df.select("t", ts.encode_backup_text(ts.decode_backup_text(F.col("t"))).alias("v"),
                     ts.encode_backup_text(ts.decode_backup_text(F.col("t")), True).alias("l")
                     ).collect()
    got = {r["t"]: (r["v"], r["l"]) for r in rows}
    assert got["2021-07-27T16:02:08+00:00Z"] == ("2021-07-27T16:02:08Z",
                                                 "2021-07-27T16:02:08+00:00Z")
    assert got["2021-08-15T12:00:00.500000+00:00Z"][0] == "2021-08-15T12:00:00.500000Z"
    assert got["2021-08-15T12:00:00.5Z"][0] == "2021-08-15T12:00:00.500000Z"
    assert got["2017-12-31T23:59:59.999999Z"][0] == "2017-12-31T23:59:59.999999Z"


def test_backup_text_rejects_other_forms(spark):
    bad = ["2021-02-30T00:00:00Z", "2021-07-27 16:02:08Z", "2021-07-27T16:02:08",
           "2021-07-27T16:02:08+01:00Z", "2021-07-27T16:02:08.1234567Z"]
    df = spark.createDataFrame([(c,) for c in bad], "t string")
    assert all(r[0] is None for r in df.select(ts.decode_backup_text(F.col("t"))).collect())


def test_quarter_boundaries(spark):
    rows = [(dt.datetime(2021, 4, 1, tzinfo=UTC),),
            (dt.datetime(2021, 3, 31, 23, 59, 59, 999999, tzinfo=UTC),),
            (dt.datetime(2017, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [(r[0], r[1]) for r in df.select(ts.utc_year(F.col("ts")),
                                           ts.utc_quarter(F.col("ts"))).collect()]
    assert got == [(2021, 2), (2021, 1), (2017, 4)]
