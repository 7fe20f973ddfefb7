"""Rounding, exact means and the rule boundaries of the retention workload."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.functions.numeric import exact_mean, r1, round_half_away, scaled_long
from churnlens.functions.text import derived_category, label_normalize, label_recognized, phrase_override


def exact_round(x, digits):
    return float(Decimal(x).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)) + 0.0


def one_col(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_round_half_away_matches_exact_decimal(spark):
    rng = random.Random(3)
    values = [rng.uniform(-200, 200) for _ in range(3000)]
    values += [k / 20 for k in range(-2000, 2000)]  # decimal ties of one digit
    values += [0.125, -0.125, 0.03125, -2.5e-05, 56.65, 54.35, 53.85, 55.75, 1e-300, -0.04]
    for digits in (1, 4):
        got = one_col(spark, values, lambda c: round_half_away(c, digits))
        want = [exact_round(v, digits) for v in values]
        assert got == want
    assert one_col(spark, [None], r1) == [None]


def test_r1_never_negative_zero(spark):
    got = one_col(spark, [-0.04, -0.0, 0.04], r1)
    assert [str(g) for g in got] == ["0.0", "0.0", "0.0"]


def test_exact_mean_is_nearest_double(spark):
    vals = [0.1234, -0.5, 0.3333, 0.0001, 0.7777, -0.1]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.agg(exact_mean(F.sum(scaled_long("x", 4)), F.count("x"), 4)).first()[0]
    exact = sum(Decimal(str(v)) for v in vals) / len(vals)
    assert got == float(exact)


@pytest.mark.parametrize(
    "score,v1,v2",
    [(0.2, "Neutral", "Neutral"), (0.2001, "Positive", "Neutral"), (0.3, "Positive", "Positive"),
     (0.2999, "Positive", "Neutral"), (-0.1, "Neutral", "Negative"), (-0.1001, "Negative", "Negative"),
     (None, "Neutral", "Neutral")],
)
def test_sentiment_labels(spark, score, v1, v2):
    assert one_col(spark, [score], rules.sentiment_label_v1) == [v1]
    assert one_col(spark, [score], rules.sentiment_label_v2) == [v2]


def test_priorities(spark):
    df = spark.createDataFrame(
        [(-0.3001, "Low"), (-0.3, "Low"), (-0.2, "High"), (-0.1, "High"), (-0.2, None), (-0.2, "Urgent")],
        "s double, p string",
    )
    got = [r[0] for r in df.select(rules.priority_from_score(F.col("s"), F.col("p"))).collect()]
    assert got == ["High", "Low", "High", "Low", None, "Urgent"]


def test_synced_score(spark):
    rows = [(" negative ", 0.4, -0.75), ("Negative", -0.1, -0.1), ("POSITIVE", 0.0, 0.75), ("Positive", 0.1, 0.1),
            ("Neutral", None, 0.0), ("Negative", None, None), (None, 0.4, 0.4), ("n/a", 0.4, 0.4)]
    df = spark.createDataFrame([r[:2] for r in rows], "l string, s double")
    got = [r[0] for r in df.select(rules.synced_score(label_normalize(F.col("l")), F.col("s"))).collect()]
    assert got == [r[2] for r in rows]


def test_label_normalize(spark):
    raw = [" negative ", "POSITIVE", "Neutral\t", " Negative", "", "   ", None, "n/a", "Mixed"]
    df = spark.createDataFrame([(r,) for r in raw], "l string")
    got = df.select(label_normalize(F.col("l")).alias("n")).select("n", label_recognized(F.col("n"))).collect()
    assert [r[0] for r in got] == ["Negative", "Positive", "Neutral", "Negative", "", "", None, "N/a", "Mixed"]
    assert [r[1] for r in got] == [True, True, True, True, False, False, False, False, False]


def test_mrr_class_and_risk_rules(spark):
    assert one_col(spark, [5000, 4999, 1500, 1499, None], rules.mrr_class, "bigint") == [
        "High MRR", "Medium MRR", "Medium MRR", "Low MRR", "Low MRR"]
    df = spark.createDataFrame(
        [(-0.1, 4.0), (-0.1, 5.0), (0.0, 5.0), (None, 4.0), (None, None)], "s double, l double")
    assert [r[0] for r in df.select(rules.risk_joint(F.col("s"), F.col("l"))).collect()] == [
        "High Risk", "Medium Risk", "Low Risk", "Medium Risk", "Low Risk"]
    df = spark.createDataFrame([(-0.5, 100.0), (None, 1.9), (0.5, 2.0), (0.0, 5.0)], "s double, l double")
    assert [r[0] for r in df.select(rules.risk_threshold(F.col("s"), F.col("l"))).collect()] == [
        "High Risk", "High Risk", "Medium Risk", "Low Risk"]
    df = spark.createDataFrame(
        [("Churned", 90.0, "High MRR"), ("Active", 75.0, "Low MRR"), ("Active", 49.9, "High MRR"),
         (None, 75.0, "High MRR"), ("Active", None, "High MRR"), ("Active", 50.0, "Medium MRR")],
        "st string, p double, c string")
    got = [r[0] for r in df.select(rules.risk_matrix(F.col("st"), F.col("p"), F.col("c"))).collect()]
    assert got == [None, "Medium Risk", "Low Risk", "High Risk", "Low Risk", "Medium Risk"]


def test_probability_health_and_momentum(spark):
    assert one_col(spark, [-1.0, 0.0, 1.0, 0.375, None], rules.churn_probability) == [100.0, 50.0, 0.0, 31.3, None]
    df = spark.createDataFrame([(70.0, -0.5), (70.0, None)], "e double, s double")
    assert [r[0] for r in df.select(rules.health_score_master(F.col("e"), F.col("s"))).collect()] == [47.5, None]
    df = spark.createDataFrame([(77.5, 50.0), (75.5, 50.0), (77.2, 13.0), (73.5, 20.0)], "e double, p double")
    assert [r[0] for r in df.select(rules.health_score_profile(F.col("e"), F.col("p"))).collect()] == [
        55.8, 54.3, 56.6, 53.8]
    df = spark.createDataFrame([(80, 100), (5, 0), (0, 5), (15, 10), (None, 3)], "c bigint, p bigint")
    assert [r[0] for r in df.select(rules.momentum(F.col("c"), F.col("p"))).collect()] == [
        -20.0, None, -100.0, 50.0, None]
    assert one_col(spark, [87.5, 60.1, 60.0], rules.alert_score) == [12, 39, 40]


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("API down", None), ("api down", None), ("Integration broke", None), ("reintegrations", None),
         (None, None), ("", None)], "t string, s double")
    assert [r[0] for r in df.select(derived_category(F.col("t"))).collect()] == [
        "Technical", "Account", "Technical", "Technical", "Account", "Account"]
    df = spark.createDataFrame(
        [("pricing question", 0.5), ("Costing Us", -0.9), ("unlimited", 0.8), ("questioning", -0.4),
         (None, 0.3), ("fine", 0.2)], "t string, s double")
    got = [r[0] for r in df.select(phrase_override(F.col("t"), F.col("s"))).collect()]
    assert got == [-0.6, -0.9, 0.0, 0.0, 0.0, 0.2]
