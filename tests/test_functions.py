import datetime as dt
import random

from pyspark.sql import functions as F

import brute
from custlake.functions.customer import completed_years, exact_mean
from custlake.functions.parse import iso_date, quality_number, to_date, to_double, to_int32
from custlake.functions.text import strip_ws

DATE_CASES = {
    "2024-05-10": dt.date(2024, 5, 10),
    "20240510": dt.date(2024, 5, 10),
    "2024-W19-5": dt.date(2024, 5, 10),
    "2024W195": dt.date(2024, 5, 10),
    "2024-W19": dt.date(2024, 5, 6),
    "2024W19": dt.date(2024, 5, 6),
    "2020-W53-4": dt.date(2020, 12, 31),
    "0001-W01-1": dt.date(1, 1, 1),
    " \t2024-02-29　": dt.date(2024, 2, 29),
    "2024-5-1": None,
    "2024": None,
    "2024-02-30": None,
    "0000-01-01": None,
    "2024-05-10 10:00:00": None,
    "2021-W53": None,
    "2024-W00": None,
    "2024-W19-8": None,
    "2024-W195": None,
    "10/05/2024": None,
    "n/a": None,
    "not-a-date": None,
    "   ": None,
    "": None,
    None: None,
    "٢٠٢٤-٠٥-١٠": None,
    "9999-W52-7": None,
}


def _eval(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    rows = df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_iso_date_grammar(spark):
    values = list(DATE_CASES)
    assert _eval(spark, values, iso_date) == [DATE_CASES[v] for v in values]


def test_iso_date_matches_python_on_generated_text(spark):
    rng = random.Random(7)
    alphabet = "0123456789-W :T"
    values = []
    for _ in range(3000):
        n = rng.choice([4, 7, 8, 9, 10, 11])
        values.append("".join(rng.choice(alphabet) for _ in range(n)))
    for _ in range(1000):
        y, w, d = rng.randint(0, 9999), rng.randint(0, 54), rng.randint(0, 8)
        values.append(rng.choice([f"{y:04d}-W{w:02d}-{d}", f"{y:04d}W{w:02d}{d}", f"{y:04d}-W{w:02d}"]))
        values.append(f"{y:04d}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}")
    assert _eval(spark, values, iso_date) == [brute.iso_date(v) for v in values]


def test_strip_keeps_inner_and_zero_width(spark):
    values = [" a b ", "\t\n x ", "​x​", "\x1fy\x1c", " z  ", None, "　"]
    assert _eval(spark, values, strip_ws) == [brute.strip(v) for v in values]


def test_typed_conversions(spark):
    ints = ["7", "0007", "+5", "-12", " 7 ", "7.0", "2147483647", "2147483648", "-2147483648", "", None, "C10", "7\n"]
    assert _eval(spark, ints, to_int32) == [brute.typed_int(v) for v in ints]
    doubles = ["1.5", ".5", "5.", "-1e3", "NaN", "Infinity", "-Infinity", "inf", "1d", "0x1p3", " 1", "1,5", "", None]
    got = _eval(spark, doubles, to_double)
    want = [brute.typed_double(v) for v in doubles]
    assert [str(g) for g in got] == [str(w) for w in want]
    dates = ["2024-02-29", "2023-02-29", "20240229", " 2024-01-01", "0000-01-01", "2024-01-01 ", None]
    assert _eval(spark, dates, to_date) == [brute.typed_date(v) for v in dates]


def test_income_grammar(spark):
    passes = ["-0.0", ".5", "5.", "1e3", "1_000", "inf", " 12.5 ", "1_0.0_1e1_0", "INFINITY"]
    fails = ["nan", "NaN", "1d", "0x1p3", "1,5", "", "-1", "abc", "n/d", "R$ 1.234,56", "1__0", "_1", "1_", None]
    values = passes + fails
    got = _eval(spark, values, lambda c: F.coalesce((quality_number(c) >= 0) & ~F.isnan(quality_number(c)), F.lit(False)))
    assert got == [brute.income_ok(v) for v in values]
    assert got == [True] * len(passes) + [False] * len(fails)


def test_completed_years_and_leap_birthdays(spark):
    births = [dt.date(2000, 2, 29), dt.date(1990, 7, 12), dt.date(1990, 7, 13), dt.date(1, 1, 1)]
    for on in [dt.date(2026, 2, 28), dt.date(2026, 3, 1), dt.date(2026, 7, 12), dt.date(2024, 2, 29)]:
        got = _eval(spark, births, lambda c, on=on: completed_years(c, on), kind="date")
        assert got == [brute.completed_years(b, on) for b in births]


def test_exact_mean_rounds_half_up(spark):
    cases = [(1, 8), (5, 8), (2, 3), (1, 3), (0, 0), (7481, 100), (15, 200)]
    df = spark.createDataFrame(cases, "t long, n long")
    got = [r[0] for r in df.select(exact_mean(F.col("t"), F.col("n"))).collect()]
    assert got == [brute.round_half_up(t, n) for t, n in cases]
