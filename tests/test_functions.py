"""Column functions: flag and number parsing, cell labels, names and SUS scoring."""

import pytest
from pyspark.sql import functions as F

from factorlab.functions import (cell_label, cell_order, humanize_id, parse_decimal, parse_flag, sus_band,
                                 sus_band_order, truncated_count)
from factorlab.functions.cells import active_factors
from factorlab.functions.scoring import sus_score


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_flag_accepts_only_true_texts(spark):
    values = ["true", "TRUE", "1", "t", "yes", " True", "True\t", "y", "false", "0", "f", "no", "n", "", None,
              "ye s", "T"]
    expected = [True, True, True, True, True, True, True, False, False, False, False, False, False, False, False,
                True, True]
    assert _one(spark, parse_flag, values) == expected


def test_truncated_count_handles_junk(spark):
    values = ["0", "12", "", None, "abc", "n/a", "NaN", "inf", "1e1", "3.7", " 4 ", "-1", "-0", "2.0", "-3.7",
              "3d", "+5", ".5", "1e400", "Infinity", "99999999999999999999",
              "9007199254740993"]
    expected = [0, 12, 0, 0, 0, 0, 0, 0, 10, 3, 4, -1, 0, 2, -3, 0, 5, 0, 0, 0, 0, 9007199254740993]
    assert _one(spark, truncated_count, values) == expected


def test_parse_decimal_is_null_for_junk(spark):
    values = ["3", " 4", "4.0", "3.5", "x", "", None, "0", "6", "NaN"]
    assert _one(spark, parse_decimal, values) == [3.0, 4.0, 4.0, 3.5, None, None, None, 0.0, 6.0, None]


def test_cell_labels_and_order(spark):
    rows = [(o, c, e) for o in (False, True) for c in (False, True) for e in (False, True)]
    df = spark.createDataFrame(rows, "hide_tests boolean, show_tries boolean, try_timer boolean")
    out = df.select(cell_label().alias("cell")).select("cell", cell_order("cell").alias("o"),
                                                       active_factors("cell").alias("a")).collect()
    got = {r.cell: (r.o, r.a) for r in out}
    assert got == {"---": (0, 0), "O--": (1, 1), "-C-": (2, 1), "--E": (3, 1), "OC-": (4, 2), "O-E": (5, 2),
                   "-CE": (6, 2), "OCE": (7, 3)}


@pytest.mark.parametrize("slug,name", [
    ("o'neil-mcd", "O'Neil Mcd"), ("función_max", "Función Max"), ("loop_10x", "Loop 10X"),
    ("ciclos_2", "Ciclos 2"), ("SUMA-DOS ", "Suma Dos"), ("ab2cd", "Ab2Cd"), ("  _x_ ", "X"),
])
def test_humanize_matches_python_title_case(spark, slug, name):
    assert _one(spark, humanize_id, [slug]) == [name]


def test_sus_score_extremes(spark):
    cols = [f"q{i}" for i in range(1, 11)]
    rows = [(5.0, 1.0) * 5, (3.0,) * 10, (1.0, 5.0) * 5, (4.0, 2.0, 4.0, 2.0, 4.0, 2.0, 4.0, 2.0, 4.0, 3.0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    assert [r[0] for r in df.select(sus_score()).collect()] == [100.0, 50.0, 0.0, 72.5]


def test_sus_bands_are_half_open(spark):
    values = [-2.5, 0.0, 24.9, 25.0, 38.9, 39.0, 52.0, 72.5, 73.0, 85.9, 86.0, 100.0, 102.5, None]
    bands = _one(spark, sus_band, values, "double")
    orders = _one(spark, sus_band_order, values, "double")
    assert bands == [None, "Peor imaginable", "Peor imaginable", "Pobre", "Pobre", "OK", "Bueno", "Bueno",
                     "Excelente", "Excelente", "Mejor imaginable", "Mejor imaginable", None, None]
    assert orders == [None, 1, 1, 2, 2, 3, 4, 4, 5, 5, 6, 6, None, None]
