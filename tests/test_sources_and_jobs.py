import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from trialworks.compare import rows_of
from trialworks.plans import cleaning, effects, incremental, pipeline
from trialworks.sources import xlsx
from trialworks.sources.csv import read_csv_export
from trialworks.sources.store import TableStore
from trialworks.sources.xlsx import read_workbooks
from trialworks.streaming.wave_completion import SOURCE_SCHEMA, run_wave_completion, wave_completion_counts

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def small_workbook(shared, sheet_rows):
    """A minimal workbook with shared strings; contents are made up for the test."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="S" sheetId="1" '
                           'r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                      f'relationships"><Relationship Id="rId1" Type="{REL}/worksheet" '
                                      'Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return buffer.getvalue()


def test_workbook_reader(spark, tmp_path):
    shared = ["Nome Completo", "Idade", "Ativo", "Ana", "Bia"]
    sheet = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
             '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><v>31</v></c><c r="C2" t="b"><v>1</v></c></row>'
             '<row r="3"><c r="A3" t="s"><v>4</v></c><c r="C3" t="inlineStr"><is><t>nao</t></is></c></row>')
    for i in range(2):
        (tmp_path / f"book{i}.xlsx").write_bytes(small_workbook(shared, sheet))
    df = read_workbooks(spark, str(tmp_path))
    assert df.columns == ["file", "row", "nome_completo", "idade", "ativo"]
    assert dict(df.dtypes)["idade"] == "bigint"
    rows = sorted((os.path.basename(r.file), r.row, r.nome_completo, r.idade, r.ativo) for r in df.collect())
    assert rows[:2] == [("book0.xlsx", 1, "Ana", 31, "true"), ("book0.xlsx", 2, "Bia", None, "nao")]
    assert len(rows) == 4


def _cells(book: bytes) -> dict:
    return {(r, c): v for c, (rows, texts) in xlsx.decode_workbook(book).items() for r, v in zip(rows.tolist(), texts.to_pylist())}


def test_sheets_of_plain_cells_need_no_xml_parser(monkeypatch):
    sheet = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" s="4" t="inlineStr"><is><t xml:space="preserve"> a &lt;&#33; </t></is></c></row>'
             '<row r="3"><c r="A3" s="2"/><c r="B3"><v>-1.5</v></c><c r="C3" t="b"><v>0</v></c><c r="D3" t="inlineStr"><is><t> </t></is></c></row>')
    book = small_workbook(["x &amp; y"], sheet)
    want = {(1, 1): "x & y", (1, 28): "a <!", (3, 2): "-1.5", (3, 3): "false"}
    parser = xlsx._parsed_cells
    monkeypatch.setattr(xlsx, "_parsed_cells", lambda *_: pytest.fail("the XML parser read a plain sheet"))
    assert _cells(book) == want
    monkeypatch.setattr(xlsx, "_parsed_cells", parser)
    monkeypatch.setattr(xlsx, "_plain_columns", lambda *_: None)
    assert _cells(book) == want


@pytest.mark.parametrize("cells, want", [
    ('<c><v>1</v></c><c t="str"><f>1+1</f><v>2</v></c>', {(2, 1): "1", (2, 2): "2"}),
    ('<c r="A2"><v>1</v></c><!-- <c r="B2"><v>7</v></c> -->', {(2, 1): "1"}),
    ('<c r="B2" t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c>', {(2, 2): "ab"}),
    ("<c r='A2'><v>1</v></c>", {(2, 1): "1"}),
    ('<c r="A2" t="inlineStr"><is><t><![CDATA[a<b]]></t></is></c>', {(2, 1): "a<b"}),
])
def test_other_cells_are_left_to_the_xml_parser(cells, want):
    assert _cells(small_workbook([], f'<row r="2">{cells}</row>')) == want


def test_csv_reader_tokens_and_names(spark, tmp_path):
    path = tmp_path / "usage.csv"
    path.write_text("Record ID,N of Logins,E-mail\n1,NA,a@example.org\n2,,b@example.org\n3,7,NA\n")
    df = read_csv_export(spark, str(path))
    assert df.columns == ["record_id", "n_of_logins", "e_mail"]
    assert [tuple(r) for r in df.orderBy("record_id").collect()] == [(1, None, "a@example.org"),
                                                                    (2, None, "b@example.org"), (3, 7, None)]


def test_codes_and_long_numbers_keep_their_text(spark, tmp_path):
    rows = ["ticket,room,zip,version,score,n", "12345678901234567891,12D,01234,1.10,2.5,7", "12345678901234567892,3F,99999,1.2,-3,-12"]
    (tmp_path / "codes.csv").write_text("\n".join(rows) + "\n")
    df = read_csv_export(spark, str(tmp_path / "codes.csv"))
    assert [tuple(r) for r in df.orderBy("ticket").collect()] == [
        ("12345678901234567891", "12D", "01234", "1.10", 2.5, 7), ("12345678901234567892", "3F", "99999", "1.2", -3.0, -12)]
    declared = read_csv_export(spark, str(tmp_path / "codes.csv"), schema="zip int, score string")
    assert sorted(map(tuple, declared.collect())) == [(1234, "2.5"), (99999, "-3")]


def test_workbooks_with_a_declared_schema(spark, tmp_path):
    sheet = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
             '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>31</v></c></row>')
    (tmp_path / "book.xlsx").write_bytes(small_workbook(["Room", "Idade", "12D"], sheet))
    assert [tuple(r)[1:] for r in read_workbooks(spark, str(tmp_path)).collect()] == [(1, "12D", 31)]
    got = read_workbooks(spark, str(tmp_path), schema="idade double, absent string").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 31.0, None)]


def test_stream_counts_survive_restart(spark, smallest, tmp_path):
    raw = spark.read.parquet(os.path.join(smallest, "questionnaire_responses.parquet")) \
        .select(*[f.name for f in SOURCE_SCHEMA.fields])
    landing = str(tmp_path / "landing")
    first, second = raw.filter(F.col("received_at") < "2023-09-01"), raw.filter(F.col("received_at") >= "2023-09-01")
    first.repartition(3).write.parquet(f"{landing}/a")
    manifest = spark.read.parquet(os.path.join(smallest, "wave_manifest.parquet"))
    work = str(tmp_path / "work")
    run_wave_completion(spark, f"{landing}/*", manifest, work)
    second.repartition(3).write.parquet(f"{landing}/b")
    run_wave_completion(spark, f"{landing}/*", manifest, work)
    run_wave_completion(spark, f"{landing}/*", manifest, work)
    got = {r.label: r.n_subjects for r in wave_completion_counts(spark, manifest, work).collect()}
    scored = cleaning.complete_rows(cleaning.StudyInputs(spark, smallest))
    labels = manifest.select("source_file", "label")
    want = {r.label: r.n for r in scored.join(labels, "source_file").groupBy("label")
            .agg(F.count_distinct("email").alias("n")).collect()}
    assert got == {label: want.get(label, 0) for label in got}


def test_incremental_equals_full_rebuild_and_is_idempotent(spark, smallest, tmp_path):
    store = str(tmp_path / "store")
    incremental.refresh_assessments(spark, smallest, store, received_before="2023-08-01")
    once = incremental.refresh_assessments(spark, smallest, store, received_from="2023-08-01").toPandas()
    twice = incremental.refresh_assessments(spark, smallest, store, received_from="2023-08-01").toPandas()
    full = cleaning.change_table(spark, smallest).toPandas()
    cols = list(full.columns)
    assert rows_of(once, cols, 9) == rows_of(full, cols, 9)
    assert rows_of(twice, cols, 9) == rows_of(full, cols, 9)
    version = incremental._read_pointer(spark, store)
    stored = spark.read.parquet(f"{store}/v{version}/assessments").toPandas()
    rebuilt = cleaning.assessments_table(spark, smallest).toPandas()
    assess_cols = ["email", "wave", "arm", "submission_id", "phq", "gad", "ucla"]
    assert rows_of(stored, assess_cols, 9) == rows_of(rebuilt, assess_cols, 9)


def test_pipeline_resumes_and_matches(spark, smallest):
    first = pipeline.treatment_effects_end_to_end(spark, smallest).toPandas()
    again = pipeline.treatment_effects_end_to_end(spark, smallest).toPandas()
    direct = effects.treatment_effects(spark, smallest).toPandas()
    cols = list(direct.columns)
    assert rows_of(first, cols, 9) == rows_of(direct, cols, 9) == rows_of(again, cols, 9)
    assert len(first) == 6


def test_export_report_keeps_order_and_values(spark, tmp_path):
    from trialworks.sources.report import export_report
    rows = [("GCBT", 8, "neq_02", 3, 10.0), ("App", 4, "neq_01", 1, None), ("App", 4, "neq_10", 0, 0.0),
            ("GCBT", 4, "neq_01", 2, 50.0)]
    df = spark.createDataFrame(rows, "arm string, week int, item string, n_yes long, pct double").repartition(3)
    path = export_report(df, str(tmp_path / "report"), ["arm", "week", "item"])
    back = spark.read.option("header", True).schema(df.schema).csv(path)
    parts = sorted(os.listdir(path))
    ordered = []
    for name in parts:
        if name.startswith("part-"):
            ordered += [tuple(r) for r in spark.read.option("header", True).schema(df.schema)
                        .csv(os.path.join(path, name)).collect()]
    assert ordered == sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    assert back.count() == len(rows)


def test_csv_fields_survive_quotes_line_breaks_and_repeated_headers(spark, tmp_path):
    # Made-up export rows with the characters that break careless readers.
    (tmp_path / "export.csv").write_text('x,x 2,X,code\n1,"say ""hi"", then",a,0051\n2,"two\nlines",b,0052\n')
    rows = read_csv_export(spark, str(tmp_path / "export.csv")).orderBy("x").collect()
    assert [tuple(r) for r in rows] == [(1, 'say "hi", then', "a", "0051"), (2, "two\nlines", "b", "0052")]
    assert rows[0].__fields__ == ["x", "x_2", "x_3", "code"]


def test_a_rebuilt_table_leaves_earlier_frames_readable(spark, tmp_path):
    store = TableStore(spark, "scope", str(tmp_path))
    first = store.write(spark.range(3).toDF("n"), "numbers")
    second = store.write(spark.range(5).toDF("n"), "numbers")
    assert (first.count(), second.count(), store.read("numbers").count()) == (3, 5, 5)
