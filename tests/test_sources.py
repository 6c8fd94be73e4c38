"""File sources and sinks: workbook decoding, archives, CSV round trips, fallbacks."""

import io
import os
import tempfile
import zipfile

import pytest

from tally.plans import incidents
from tally.sources.files import CSV_OPTIONS, csv_scan, first_available_scan
from tally.sources.sinks import append_rows, csv_sink, materialize
from tally.sources.workbooks import archive_scan, binary_files, read_workbook, workbook_scan
from tests.conftest import data_root

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _xlsx(sheets: list[str], shared: list[str]) -> bytes:
    """A minimal workbook built by hand for the test."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        entries = "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets)))
        zf.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="worksheet"/>'
            for i in range(len(sheets))
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        # One rich-text string made of two runs.
        sst += "<si><r><t>Known</t></r><r><t>\nOffenders3</t></r></si>"
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        for i, body in enumerate(sheets):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def _s(ref, idx):
    return f'<c r="{ref}" t="s"><v>{idx}</v></c>'


def _n(ref, v):
    return f'<c r="{ref}"><v>{v}</v></c>'


SHARED = ["Offenses by category, Testland, 2024", "Offense Category", "Incidents1", "Offenses", "Victims2", "Total", "Alpha"]
SHEET0 = (
    f'<row r="1">{_s("A1", 0)}</row>'
    f'<row r="4">{_s("A4", 1)}{_s("C4", 2)}{_s("D4", 3)}{_s("E4", 4)}{_s("F4", 7)}</row>'
    f'<row r="5">{_s("A5", 5)}{_n("C5", 10)}{_n("D5", 12)}{_n("E5", 13)}{_n("F5", 9)}</row>'
    f'<row r="6">{_s("A6", 6)}{_n("C6", 10)}<c r="D6" t="inlineStr"><is><t>1,2</t></is></c>{_n("E6", 13.5)}</row>'
)
SHEET1 = '<row r="1"><c r="A1" t="inlineStr"><is><t>Notes</t></is></c></row>'


def test_read_workbook_grid():
    rows = read_workbook(_xlsx([SHEET0, SHEET1], SHARED))
    grid = {(s, r): cells for s, r, cells in rows}
    assert sorted(grid) == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (1, 0)]
    assert grid[(0, 1)] == [None] * 6
    assert grid[(0, 3)] == ["Offense Category", None, "Incidents1", "Offenses", "Victims2", "Known\nOffenders3"]
    assert grid[(0, 5)] == ["Alpha", None, "10", "1,2", "13.5", None]
    assert grid[(1, 0)] == ["Notes"]


def test_workbook_scan_feeds_offense_clean(spark):
    folder = tempfile.mkdtemp(prefix="tally-xlsx-")
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(_xlsx([SHEET0, SHEET1], SHARED))
    grid = workbook_scan(binary_files(spark, folder, "*.xlsx"))
    assert grid.count() == 2 * 7
    clean = incidents.offense_clean(grid).collect()
    alpha = [r for r in clean if r.offense_category == "Alpha"]
    assert len(alpha) == 2 and alpha[0].incidents == 10.0 and alpha[0].offenses is None
    assert alpha[0].known_offenders is None
    assert sum(r.is_total for r in clean) == 2


def test_archive_scan(spark):
    folder = tempfile.mkdtemp(prefix="tally-zip-")
    with zipfile.ZipFile(os.path.join(folder, "books.zip"), "w") as zf:
        zf.writestr("2024/one.xlsx", _xlsx([SHEET0], SHARED))
        zf.writestr("readme.txt", "not a workbook")
    members = archive_scan(spark, folder)
    names = [r.file_name for r in members.collect()]
    assert len(names) == 1 and names[0].endswith("books.zip!2024/one.xlsx")
    assert workbook_scan(members, sheet=0).count() == 6
    with pytest.raises(FileNotFoundError):
        archive_scan(spark, folder, glob="*.xls")


def test_csv_round_trip_keeps_quotes_and_spaces(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tally-csv-"), "export")
    # Made-up values with quotes, padding and embedded newlines.
    rows = [(1, ' padded "quoted" ', 2.5), (2, "line\nbreak", None), (3, "", -1.0)]
    df = spark.createDataFrame(rows, "id long, label string, value double")
    csv_sink(df, out)
    back = spark.read.options(
        **CSV_OPTIONS, multiLine="true"
    ).schema(df.schema).csv(out)
    got = sorted(back.collect())
    assert [r.label for r in got][:2] == [' padded "quoted" ', "line\nbreak"]
    assert got[2].label in ("", None)


def test_materialize_and_append(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tally-sink-"), "t")
    df = spark.range(5)
    assert materialize(df, path) == 5
    assert materialize(df, path) == 5
    append_rows(df, path)
    assert spark.read.parquet(path).count() == 10


def test_first_available_scan(spark):
    good = os.path.join(data_root(), "sf0.001", "population_estimates.parquet")
    missing = os.path.join(tempfile.mkdtemp(prefix="tally-none-"), "nothing.parquet")
    assert first_available_scan(spark, [missing, good]).count() == 58
    with pytest.raises(Exception):
        first_available_scan(spark, [missing])
