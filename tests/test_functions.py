from pyspark.sql import functions as F

from trialworks.functions.recode import code_to_string, if_else, level_order, recode_values, sentinel_to_null
from trialworks.functions.scoring import GAD7, PHQ9, UCLA3, all_periods_active, row_sum_skip_nulls, score_scale
from trialworks.functions.text import (clean_name, clean_name_py, normalize_email, parse_number, replace_first, unique_names,
                                       unique_names_in_order)


def test_normalize_email(spark):
    # Made-up addresses with the kinds of stray white space hand typing produces.
    raw = [(" Ana.Silva@Example.ORG ",), ("ana.silva@example.org\t",), (" ana.silva@example.org\n",),
           ("a  b@example.org",), ("   ",), (None,), ("\t\n",)]
    got = [r[0] for r in spark.createDataFrame(raw, "e string").select(normalize_email("e")).collect()]
    assert got == ["ana.silva@example.org"] * 3 + ["a b@example.org", None, None, None]


def test_clean_name_examples(spark):
    headers = ["Orientação Sexual", "N of Logins", "data-phq9-usa_medicacao", "% Renda", "1a Consulta",
               "estadoCivilAnterior", "x", "X", "Cor/Raça", "Número #"]
    want = ["orientacao_sexual", "n_of_logins", "data_phq9_usa_medicacao", "percent_renda", "x1a_consulta",
            "estado_civil_anterior", "x", "x", "cor_raca", "numero_number"]
    got = [r[0] for r in spark.createDataFrame([(h,) for h in headers], "h string").select(clean_name("h")).collect()]
    assert got == want
    assert [clean_name_py(h) for h in headers] == want


def test_scores_and_ranges(spark):
    rows = [tuple([2] * 9 + [4] * 7 + [3] * 3), tuple([None] + [1] * 8 + [1] * 7 + [1] * 3),
            tuple([5] + [1] * 8 + [1] * 7 + [0, 1, 1])]
    cols = list(PHQ9.items) + list(GAD7.items) + list(UCLA3.items)
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in cols))
    got = df.select(score_scale(PHQ9), score_scale(GAD7), score_scale(UCLA3)).collect()
    assert [tuple(r) for r in got] == [(9, 21, 9), (None, 0, 3), (None, 0, None)]


def test_row_sum_and_adherence_flags(spark):
    df = spark.createDataFrame([(3, 1, 2), (3, 0, 2), (3, None, 2), (0, None, 2), (None, None, None)],
                               "a int, b int, c int")
    got = df.select(row_sum_skip_nulls(["a", "b", "c"]).alias("s"),
                    all_periods_active(["a", "b", "c"]).alias("ok")).collect()
    assert [(r.s, r.ok) for r in got] == [(6, True), (5, False), (5, None), (2, False), (0, None)]


def test_recoding_helpers(spark):
    df = spark.createDataFrame([("assess", 99, 1.0, "Parda"), ("x", 3, None, "Amarela")],
                               "s string, f int, c double, cor string")
    r = df.select(replace_first("s", "ss", "s").alias("a"), sentinel_to_null("f", 99).alias("f"),
                  code_to_string("c").alias("c"),
                  recode_values("cor", {"Branca": "White", ("Parda", "Preta"): "Non-white"}).alias("cor"),
                  level_order("cor", ["Branca", "Parda"]).alias("o"),
                  if_else(F.col("c") > 0, F.lit("y"), F.lit("n")).alias("i")).collect()
    assert [tuple(x) for x in r] == [("asess", None, "1", "Non-white", 2, "y"), ("x", 3, None, None, None, None)]


def test_parse_number(spark):
    df = spark.createDataFrame([("T3_WL",), ("neq_07",), ("none",)], "s string")
    assert [r[0] for r in df.select(parse_number("s")).collect()] == [3.0, 7.0, None]


def test_cleaned_names_are_unique_and_without_accents(spark):
    names = ["x", "x_2", "x", "x", "y"]
    want = ["x", "x_2", "x_3", "x_4", "y"]
    assert unique_names(names) == want
    assert spark.createDataFrame([(names,)], "n array<string>").select(unique_names_in_order(F.col("n"))).first()[0] == want
    assert spark.createDataFrame([("Tiếng Việt",)], "h string").select(clean_name("h")).first()[0] == clean_name_py("Tiếng Việt") == "tieng_viet"
