"""Read many spreadsheet workbooks (.xlsx) in parallel into typed rows.

A workbook is a zip of XML parts and cannot be split, so the unit of
parallelism is the file: ``binaryFile`` lists and reads the files and a
``mapInPandas`` task decodes each one (first sheet, shared and inline
strings, booleans, skipped cells). A first pass parses only the header rows,
cleans them to snake_case (repeated names suffixed per file) and gathers the
union of names, a list as long as the distinct headers. The second pass
decodes every file once straight into wide rows of that union, each task
naming its own file's columns from its header row, so no cell is shuffled.
The decoded rows are written once under the session's store folder; the type
of each column (the narrowest of long, double or string that holds all of its
values) is read from that copy, and the typed rows are returned from it, so
types and values come from the same decode. Rows are tagged with their file
and 1-based data-row number; rows without any value are skipped.
"""

from __future__ import annotations

import io
import re
import sys
import uuid
import zipfile
from collections.abc import Iterator
from itertools import takewhile
from typing import IO
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialworks.functions.text import clean_name_py, unique_names
from trialworks.session import store_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[unique_names.__module__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# What follows "<c " in a cell as spreadsheet programs write it, other ways to start a cell, and an encoding other than UTF-8.
_PLAIN_CELL = (r'^r="(?P<letters>[A-Z]+)(?P<row>[0-9]+)"(?: s="[0-9]+")?(?: t="(?P<kind>[a-zA-Z]+)")?(?:/>|>(?:<v>(?P<value>[^<]*)</v>|'
               r'<is><t(?: xml:space="preserve")?>(?P<inline>[^<]*)</t></is>)?</c>)')
_OTHER_CELLS = (b"<c>", b"<c/", b"<c\t", b"<c\n", b"<c\r")
_OTHER_ENCODING = re.compile(rb"""\s*<[?]xml[^>]*encoding=["'](?!(?i:utf-8)["'])""")

#: Cells of a sheet by column number: their rows (from 1) and texts.
Columns = dict[int, tuple[np.ndarray, pa.Array]]


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    return [_text(si) for si in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).findall("m:si", _NS)]


def _plain_columns(data: bytes, shared: list[str]) -> Columns | None:
    """The non-empty cells of a sheet whose cells all look as spreadsheet programs write them; None for any other sheet.

    Much faster than the XML parser, to which comments, CDATA, formulas, rich text, cells without a reference, namespace
    prefixes and other encodings are left."""
    if (b"<sheetData" not in data or not data.rstrip().endswith(b"</worksheet>") or b"<!" in data or _OTHER_ENCODING.match(data)
            or any(start in data for start in _OTHER_CELLS) or data.count(b"\r") != data.count(b"\r\n<")):
        return None
    found = pc.extract_regex(pc.split_pattern(pa.array([data.decode("utf-8")], pa.large_string()), "<c ").flatten()[1:], _PLAIN_CELL)
    if found.null_count:
        return None
    letters, row, kind, value, inline = found.flatten()
    value = pc.if_else(pc.equal(kind, "inlineStr"), inline, value)
    if pc.any(escaped := pc.match_substring(value, "&")).as_py():
        texts = [ElementTree.fromstring(f"<t>{v}</t>").text for v in value.filter(escaped).to_pylist()]
        value = pc.replace_with_mask(value, escaped, pa.array(texts, value.type))
    filled = pc.not_equal(value, "")
    if pc.any(where := pc.and_(filled, pc.equal(kind, "s"))).as_py():
        value = pc.replace_with_mask(value, where, pa.array(shared, value.type).take(value.filter(where).cast(pa.int64())))
    if pc.any(where := pc.and_(filled, pc.equal(kind, "b"))).as_py():
        value = pc.if_else(where, pc.if_else(pc.equal(value, "1"), "true", "false"), value)
    value = pc.utf8_trim_whitespace(value)
    filled = pc.not_equal(value, "")
    letters, row, value = letters.filter(filled).dictionary_encode(), row.filter(filled).cast(pa.int64()).to_numpy(), value.filter(filled)
    codes = letters.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    cuts = np.searchsorted(codes[order], np.arange(len(letters.dictionary) + 1))
    return {_column_number(name): (row[order[a:b]], value.take(pa.array(order[a:b])).cast(pa.string()))
            for name, a, b in zip(letters.dictionary.to_pylist(), cuts[:-1], cuts[1:])}


def _parsed_cells(sheet: IO[bytes], shared: list[str]) -> Iterator[tuple[int, int, str]]:
    """The non-empty cells of any sheet, by the XML parser."""
    row = column = 0
    for event, node in ElementTree.iterparse(sheet, ("start", "end")):
        if event == "start":
            if node.tag == f"{{{_NS['m']}}}row":
                row, column = int(node.get("r", row + 1)), 0
            continue
        if node.tag != f"{{{_NS['m']}}}c":
            continue
        # A cell without a reference follows the one before it.
        if match := _CELL_REF.match(node.get("r", "")):
            row, column = int(match.group(2)), _column_number(match.group(1))
        else:
            column += 1
        kind = node.get("t", "n")
        value_node = node.find("m:v", _NS)
        if kind == "inlineStr":
            value = _text(node)
        elif value_node is None or value_node.text is None:
            value = None
        elif kind == "s":
            value = shared[int(value_node.text)]
        elif kind == "b":
            value = "true" if value_node.text == "1" else "false"
        else:
            value = value_node.text
        node.clear()
        if value is not None and value.strip() != "":
            yield row, column, value.strip()


def header_cells(content: bytes) -> list[tuple[int, str]]:
    """(column, text) of the filled cells in row 1 of the first sheet; parsing stops at the first one past it."""
    with zipfile.ZipFile(io.BytesIO(content)) as book, book.open(_first_sheet_path(book)) as sheet:
        return [(c, v) for _, c, v in takewhile(lambda cell: cell[0] == 1, _parsed_cells(sheet, _shared_strings(book)))]


def decode_workbook(content: bytes) -> Columns:
    """The non-empty cells of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared, path = _shared_strings(book), _first_sheet_path(book)
        columns = _plain_columns(book.read(path), shared)
        if columns is None:
            cells: dict[int, dict[int, str]] = {}
            with book.open(path) as sheet:
                for r, c, v in _parsed_cells(sheet, shared):
                    cells.setdefault(c, {})[r] = v
            columns = {c: (np.array(list(texts)), pa.array(texts.values(), pa.string())) for c, texts in cells.items()}
    return columns


def _header_names(header: list[tuple[int, str]]) -> dict[int, str]:
    """Column number to cleaned, per-file unique name, from a file's header row."""
    header = sorted(header)
    return dict(zip([c for c, _ in header], unique_names([clean_name_py(v) for _, v in header])))


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            names = _header_names(header_cells(bytes(content)))
            rows += [(path, col, name) for col, name in names.items()]
        yield pd.DataFrame(rows, columns=["file", "col", "name"])


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern) \
        .option("recursiveFileLookup", "true").load(folder)


def header_names(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> list[str]:
    """Union of the cleaned header names of all workbooks, ordered by first column seen."""
    headers = _list_files(spark, folder, pattern).select("path", "content") \
        .mapInPandas(_headers, "file string, col int, name string")
    first_seen = headers.groupBy("name").agg(F.min("col").alias("col")).collect()
    return [r.name for r in sorted(first_seen, key=lambda r: (r.col, r.name))]


def _wide_rows(names: list[str]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                columns = decode_workbook(content.as_py())
                header = _header_names([(c, texts[int(np.flatnonzero(rows == 1)[-1])].as_py())
                                        for c, (rows, texts) in columns.items() if (rows == 1).any()])
                by_name = {name: columns[c] for c, name in header.items()}
                rows = np.unique(np.concatenate([np.empty(0, np.int64), *[rows[rows > 1] for rows, _ in by_name.values()]]))
                data = [pa.array([path.as_py()] * len(rows), pa.string()), pa.array(rows - 1)]
                for name in names:
                    place = np.full(len(rows), -1)
                    if name in by_name:
                        own, texts = by_name[name]
                        place[np.searchsorted(rows, own[own > 1])] = np.flatnonzero(own > 1)
                        data.append(texts.take(pa.array(place, mask=place < 0)))
                    else:
                        data.append(pa.nulls(len(rows), pa.string()))
                yield pa.RecordBatch.from_arrays(data, names=["file", "row", *names])
    return decode


#: Numbers that read back as they were written: no leading zeros, no letters, no more digits than the type holds.
_LONG, _DOUBLE = r"-?(0|[1-9][0-9]{0,17})", r"-?(?=[0-9.]{1,16}$)(0|[1-9][0-9]*)([.][0-9]*[1-9])?"


def typed_columns(df: DataFrame, columns: list[str], schema: StructType | None = None) -> list[Column]:
    """Text columns in their declared type or, without a schema, as long or double where that keeps every value.

    Codes such as ``012``, ``12D``, ``1.10`` or numbers of twenty digits stay text. A value that does not fit a declared
    type fails the job."""
    if schema is not None:
        return [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    row = df.agg(*[F.count_if(~F.col(c).rlike(f"^{pattern}$")).alias(f"{c}__{kind}")
                   for c in columns for kind, pattern in (("long", _LONG), ("double", _DOUBLE))]).first()
    kinds = {c: next((kind for kind in ("long", "double") if row[f"{c}__{kind}"] == 0), "string") for c in columns}
    return [F.col(c).cast(kinds[c]).alias(c) for c in columns]


def as_schema(schema: StructType | str | None) -> StructType | None:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx", schema: StructType | str | None = None) -> DataFrame:
    """Rows of all workbooks in ``folder``: file, row, then one typed column per cleaned header.

    With a ``schema`` (cleaned names and types) only its columns are read, and no pass over the files is needed to find
    their headers and types; a workbook without one of them has NULL there."""
    schema = as_schema(schema)
    names = schema.names if schema is not None else header_names(spark, folder, pattern)
    text = ", ".join(["file string", "row long", *[f"`{n}` string" for n in names]])
    wide = _list_files(spark, folder, pattern).select("path", "content").mapInArrow(_wide_rows(names), text)
    if schema is None:
        copy = f"{store_root(spark)}/workbook-scans/{uuid.uuid4().hex}"
        wide.write.parquet(copy)
        wide = spark.read.parquet(copy)
    return wide.select("file", "row", *typed_columns(wide, names, schema))
