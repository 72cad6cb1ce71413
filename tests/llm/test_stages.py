"""Removal of copies as a pipeline stage, on rows that are made up for the tests."""

from trialworks.llm.stages import drop_copies

SCHEMA = "doc_id long, text string, row_id int, key string, bucket string"


def test_one_row_of_each_text_stays_with_all_its_columns(spark, table):
    rows = [(1, "a b", 1, "x", "p"), (2, "ab", 2, "y", None), (3, None, 3, None, "q"), (4, " ", 4, "z", "r"), (5, "c", 5, "z", "s")]
    kept = drop_copies(spark, table(rows, SCHEMA), "unused")
    assert kept.columns == ["doc_id", "text", "row_id", "key", "bucket"]
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[3], rows[4]]


def test_rows_without_an_id_or_with_a_repeated_one_stand_for_themselves(spark, table):
    rows = [(7, "same", 1, "", ""), (7, "same", 2, "", ""), (7, "other", 3, "", ""), (None, "third", 4, "", ""), (None, "same", 5, "", "")]
    kept = drop_copies(spark, table(rows, SCHEMA), "unused").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("other", 7), ("same", 7), ("third", None)]


def test_an_empty_table_stays_empty(spark, table):
    assert drop_copies(spark, table([], SCHEMA), "unused").collect() == []
