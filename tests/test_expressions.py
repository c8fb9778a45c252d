"""Hand-made rows for the null, ratio, parsing and text rules."""

import math

from pyspark.sql import functions as F

from learnlens.functions import exprs as X


def test_ratio_and_clip(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (2, 4), (5, 2), (None, 3)], "a int, b int")
    rows = df.select(X.ratio("a", "b").alias("r"), X.clip1(X.ratio("a", "b")).alias("c")).collect()
    assert math.isinf(rows[0].r) and rows[0].c == 1.0
    assert rows[1].r is None and rows[1].c is None
    assert rows[2].r == 0.5 and rows[2].c == 0.5
    assert rows[3].r == 2.5 and rows[3].c == 1.0
    assert rows[4].r is None


def test_code_parts(spark):
    df = spark.createDataFrame([("7.RP.A.1",), ("HS",), ("1.2.3.4.5",), (None,), ("6.EE",)], "c string")
    rows = df.select(X.code_grade("c").alias("g"), X.code_domain("c").alias("d"),
                     *[X.code_part("c", i).alias(f"p{i}") for i in range(1, 5)]).collect()
    assert tuple(rows[0]) == ("7", "7.RP", "7", "RP", "A", "1")
    assert tuple(rows[1]) == ("HS", "HS", "HS", None, None, None)
    assert tuple(rows[2]) == ("1", "1.2", "1", "2", "3", "4")
    assert tuple(rows[3]) == (None,) * 6
    assert tuple(rows[4]) == ("6", "6.EE", "6", "EE", None, None)


def test_list_items(spark):
    df = spark.createDataFrame([("[a,b,c]",), ("[a, b]",), ("[]",), (None,), ("[a,a]",)], "t string")
    rows = [r[0] for r in df.select(X.list_items("t")).collect()]
    assert rows == [["a", "b", "c"], ["a", "b"], [], None, ["a", "a"]]


def test_parse_vector(spark):
    good = "[" + ", ".join(str(i) for i in range(31)) + ", 3.19e-05]"
    short = "[" + ",".join(str(i) for i in range(31)) + "]"
    bad = "[" + ",".join(["x"] + [str(i) for i in range(31)]) + "]"
    df = spark.createDataFrame([(good,), (short,), (bad,), (None,)], "t string")
    rows = [r[0] for r in df.select(X.parse_vector("t")).collect()]
    assert rows[0][:2] == [0.0, 1.0] and rows[0][31] == 3.19e-05 and len(rows[0]) == 32
    assert rows[1:] == [None, None, None]


def test_clean_text_laws(spark):
    # Made-up descriptions with accents, symbols, no-break spaces and tabs.
    texts = ["  Équation de  la DROITE!! ", "a\tb\nc", None, "x²+y²=z²", "Ratio & Rates: 7.RP"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = [r[0] for r in df.select(X.clean_text("t")).collect()]
    assert once == ["quation de la droite", "a b c", "", "xyz", "ratio rates 7rp"]
    twice = [r[0] for r in spark.createDataFrame([(t,) for t in once], "t string")
             .select(X.clean_text("t")).collect()]
    assert twice == once
    upper = [r[0] for r in df.select(X.clean_text(F.upper("t"))).collect()]
    assert upper == once


def test_after_first_dash(spark):
    df = spark.createDataFrame([("Unit 5 - Integers",), ("Unit 5",), ("Unit 1 - A - B",), (None,)], "t string")
    assert [r[0] for r in df.select(X.after_first_dash("t")).collect()] == ["Integers", None, "A - B", None]
