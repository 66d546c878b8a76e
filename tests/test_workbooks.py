"""Workbook decoding: shared strings, serial dates, sparse cells and header order."""

import zipfile

from sprayguard.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# A made-up export: headers in another order than usual, one shared string table, a date
# stored as a spreadsheet serial number, a date stored as text and a row without a reason.
SHARED = ["Mittel", "Datum", "Anlage", "Grund", "Kontakt", "Hofwiese Gala 2015", "Apfelschorf", "01/05/2025"]
SHEET_ROWS = """
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>
<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2"><v>45778</v></c><c r="C2" t="s"><v>5</v></c><c r="D2" t="s"><v>6</v></c></row>
<row r="3"><c r="A3" t="s"><v>4</v></c><c r="B3" t="s"><v>7</v></c><c r="C3" t="s"><v>5</v></c></row>
"""


def _workbook(path):
    strings = "".join(f"<si><t>{s}</t></si>" for s in SHARED)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets><sheet name="Liste" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId7" Type="{RELS}/worksheet" Target="worksheets/liste.xml"/></Relationships>',
        )
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{strings}</sst>')
        zf.writestr("xl/worksheets/liste.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{SHEET_ROWS}</sheetData></worksheet>')


def test_decode_shared_strings_serial_dates_and_gaps(spark, tmp_path):
    folder = tmp_path / "landing" / "farm_id=7"
    folder.mkdir(parents=True)
    _workbook(folder / "Behandlungen_2025.xlsx")
    (folder / "Behandlungen_2025.xlsx.part").write_bytes(b"unfinished download")
    rows = sorted(read_workbooks(spark, str(tmp_path)).collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in rows] == [1, 2]
    first, second = rows
    assert (first.datum, first.anlage, first.mittel, first.grund) == ("01/05/2025", "Hofwiese Gala 2015", "Kontakt", "Apfelschorf")
    assert (second.datum, second.grund, second.menge) == ("01/05/2025", None, None)
    assert first.path.endswith("landing/farm_id=7/Behandlungen_2025.xlsx")
