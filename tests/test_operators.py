import random

import pytest

from pyspark.sql import functions as F

from trialworks.operators.relational import BoundedField, top_per_group, top_per_group_bounded


def test_bounded_top_row_equals_struct_maximum(spark):
    rng = random.Random(7)
    ids = [-(2 ** 63), 2 ** 63 - 1, 0, -1, 1]
    rows = []
    for i in range(3000):
        key = rng.choice(["a", "b", "c", "hot", "hot", "hot"])
        wave = rng.randint(0, 3)
        sid = rng.choice(ids) if i < 40 else rng.randint(-10 ** 12, 10 ** 12)
        rows.append((key, wave, rng.randint(0, 27), rng.randint(0, 21), sid, rng.randint(3, 9)))
    rows += [("tie", 0, 5, 5, 11, 4), ("tie", 0, 5, 5, 10, 9), ("tie", 0, 5, 5, 10, 9), ("tie", 0, 5, 4, 1, 3)]
    df = spark.createDataFrame(rows, "k string, wave int, phq int, gad int, sid long, ucla int")
    order = [BoundedField("phq", F.col("phq"), 0, 27, out_type="int"),
             BoundedField("gad", F.col("gad"), 0, 21, out_type="int"),
             BoundedField("sid", F.col("sid"), -(2 ** 63), 2 ** 63 - 1, descending=True)]
    carry = [BoundedField("ucla", F.col("ucla"), 3, 9, out_type="int")]
    got = top_per_group_bounded(df, ["k", "wave"], order, carry)
    best = {}
    for k, wave, phq, gad, sid, ucla in rows:
        rank = (phq, gad, -sid)
        if (k, wave) not in best or rank > best[(k, wave)][0]:
            best[(k, wave)] = (rank, (k, wave, phq, gad, sid, ucla))
    want = sorted(row for _, row in best.values())
    assert dict(got.dtypes)["phq"] == "int" and dict(got.dtypes)["sid"] == "bigint"
    cols = ["k", "wave", "phq", "gad", "sid", "ucla"]
    assert sorted(map(tuple, got.select(cols).collect())) == want
    middle = df.filter(F.col("sid").between(-(2 ** 62), 2 ** 62))
    struct_max = top_per_group(middle, ["k", "wave"], [F.col("phq"), F.col("gad"), -F.col("sid")],
                               ["phq", "gad", "sid", "ucla"])
    packed = top_per_group_bounded(middle, ["k", "wave"], order, carry)
    assert sorted(map(tuple, packed.select(cols).collect())) == sorted(map(tuple, struct_max.select(cols).collect()))
    assert got.filter(F.col("k") == "tie").select("sid", "ucla").first() == (10, 9)


def test_bounded_top_row_rejects_too_many_digits(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    wide = BoundedField("a", F.col("a"), -(2 ** 63), 2 ** 63 - 1)
    try:
        top_per_group_bounded(df, [], [wide, BoundedField("b", F.col("b"), -(2 ** 63), 2 ** 63 - 1)])
    except ValueError:
        return
    raise AssertionError("two 20-digit fields must not fit in 38 digits")


def test_salted_join_equals_plain_join(spark):
    from trialworks.operators.skew import salted_join
    rng = random.Random(3)
    big_rows = [(i, "hot" if i % 3 else rng.choice(["a", "b", None]), rng.randint(0, 2)) for i in range(2000)]
    small_rows = [("hot", 0, "x"), ("hot", 1, "y"), ("a", 0, "z"), ("a", 0, "z2"), ("c", 1, "w"), (None, 0, "n")]
    big = spark.createDataFrame(big_rows, "id long, email string, wave int")
    small = spark.createDataFrame(small_rows, "email string, wave int, tag string")
    keys = big.select("email")
    for how in ("inner", "left"):
        for on, hot_on in ((["email"], None), (["email", "wave"], None), (["email", "wave"], ["email"])):
            side = small if on == ["email", "wave"] else small.drop("wave")
            plain = big.join(side, on, how)
            salted = salted_join(big, side, on, how, salt_source=["id"], hot_rows=100, buckets=7,
                                 counts_from=keys if hot_on else None, hot_on=hot_on)
            cols = sorted(plain.columns)
            def rows(df):
                return sorted((tuple(r) for r in df.select(cols).collect()),
                              key=lambda r: tuple((v is None, str(v)) for v in r))
            assert rows(salted) == rows(plain), (how, on, hot_on)


def test_bounded_top_row_fails_on_a_value_out_of_range(spark):
    df = spark.createDataFrame([("a", 3), ("a", 12)], "k string, v int")
    field = BoundedField("v", F.col("v"), 0, 9)
    with pytest.raises(Exception, match="outside its declared range"):
        top_per_group_bounded(df, ["k"], [field]).collect()
