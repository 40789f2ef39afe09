import math
from fractions import Fraction

from pyspark.sql.functions import col

from blockgauge.functions.levels import mastery_level, size_level
from blockgauge.functions.names import quote_name, quote_text
from blockgauge.functions.numbers import (
    finite,
    round_percent,
    format_percent,
    scaled_floor,
)


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_mastery_levels(spark):
    levels = {
        None: None,
        -8: -1,
        -1: 0,
        0: 0,
        1: 1,
        7: 1,
        8: 2,
        14: 2,
        15: 3,
        21: 3,
        22: 4,
    }
    actual = evaluate(spark, mastery_level(col("value")), "long", list(levels))
    assert actual == list(levels.values())


def test_size_levels(spark):
    levels = {None: None, math.nan: None, math.inf: None, -1.0: "small", 299.5: "small"}
    levels |= {300.0: "large", 300.5: "medium", 999.0: "medium", 1000.0: "large"}
    actual = evaluate(spark, size_level(finite("value")), "double", list(levels))
    assert actual == list(levels.values())


def test_percentages_use_exact_half_even_rounding(spark):
    ratios = [
        (part, whole) for whole in (3, 800, 4000, 20_000) for part in range(0, 250)
    ]
    ratios += [(10**12 + 1, 8 * 10**14), (10**12, 8 * 10**14)]
    expected = [float(round(Fraction(100 * part, whole), 2)) for part, whole in ratios]
    rows = [*ratios, (0, 0), (None, 5)]
    schema = "part long, whole long"
    assert evaluate(spark, round_percent("part", "whole"), schema, rows) == [
        *expected,
        None,
        None,
    ]
    formatted = [f"{value:.2f}%" for value in expected]
    assert evaluate(spark, format_percent("part", "whole"), schema, rows) == [
        *formatted,
        None,
        None,
    ]


def test_scaled_floor_avoids_floating_point_error(spark):
    ratios = [(part, 10_000) for part in range(300)]
    ratios += [
        (7 * 10**14 - 1, 10**15),
        (7 * 10**14, 10**15),
        (1, 10**15),
        (2**70, 2**71),
    ]
    rows = [(float(part), float(whole)) for part, whole in ratios]
    expected = [10**6 * part // whole for part, whole in ratios]
    assert expected != [math.floor(part / whole * 10**6) for part, whole in rows]
    assert (
        evaluate(spark, scaled_floor("a", "b", 10**6), "a double, b double", rows)
        == expected
    )


def test_quoting_escapes_special_characters(spark):
    for name in [
        "a.b",
        "it's",
        "a`tick",
        "a\\slash",
        "${env:HOME}",
        "line\nbreak",
        "\\u0041",
    ]:
        row = (
            spark.range(1)
            .selectExpr(f"{quote_text(name)} AS {quote_name(name[:6])}")
            .first()
        )
        assert row.asDict() == {name[:6]: name}
