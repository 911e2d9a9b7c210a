"""Workbook files read from a folder into one history."""

import datetime as dt
import shutil
import zipfile

from ecoledger import jobs
from ecoledger.sources.xlsx import workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_book(path, sheet, months):
    """A workbook with shared strings and plain numbers; ``months`` maps a month's name to electricity."""
    words = ["時間", "項目", "用電量", *months]
    path.parent.mkdir(parents=True, exist_ok=True)
    head = "".join(f'<c r="{ref}1" t="s"><v>{words.index(word)}</v></c>' for ref, word in
                   [("A", "時間"), ("B", "項目"), *zip("DEFGH", months)])
    body = "".join(f'<c r="{ref}2"><v>{value}</v></c>' for ref, value in zip("DEFGH", months.values()) if value is not None)
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets><sheet name="{sheet}" r:id="a"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="/xl/one.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><r><t>{w}</t></r></si>" for w in words) + "</sst>")
        book.writestr("xl/one.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1">{head}</row><row r="2"><c r="A2"><v>2024</v></c>'
                                    f'<c r="B2" t="s"><v>2</v></c><c r="C2" t="s"/>{body}</row></sheetData></worksheet>'.replace('<c r="C2" t="s"/>', ""))


def test_files_replace_the_span_they_report(spark, tmp_path):
    folder, table = tmp_path / "in", str(tmp_path / "history")
    write_book(folder / "2024-05-01/monthly_report_1.xlsx", "P", {"Jan": 5, "Feb": 6, "Mar": None, "Apr": 8})
    write_book(folder / "2024-06-01/monthly_report_1.xlsx", "P", {"Jan": 5, "Feb": None, "Mar": 7})
    (folder / "2024-06-01/monthly_report_2.xlsx").write_text("not a workbook")
    cells, unreadable = workbook_cells(spark, str(folder))
    assert {(r.row_idx, r.col_idx, r.value) for r in cells.where("path = '2024-06-01/monthly_report_1.xlsx'").collect()} == {
        (0, 0, "時間"), (0, 1, "項目"), (0, 3, "Jan"), (0, 4, "Feb"), (0, 5, "Mar"), (1, 0, "2024"), (1, 1, "用電量"),
        (1, 3, "5"), (1, 5, "7")}
    assert [r.path for r in unreadable.collect()] == ["2024-06-01/monthly_report_2.xlsx"]
    expected = {(1, 5.0, "2024-06-01"), (3, 7.0, "2024-06-01"), (4, 8.0, "2024-05-01")}
    rows = jobs.load_workbook_folder(spark, str(folder), table).collect()
    assert {(r.period_start.month, r.amount, r.path[:10]) for r in rows} == expected
    # The last file alone, loaded again into the stored history, changes nothing.
    shutil.copytree(folder / "2024-06-01", tmp_path / "again/2024-06-01")
    rows = jobs.load_workbook_folder(spark, str(tmp_path / "again"), table).collect()
    assert {(r.period_start.month, r.amount) for r in rows} == {(m, a) for m, a, _ in expected}
    assert all(r.period_start >= dt.date(2024, 1, 1) for r in rows)
