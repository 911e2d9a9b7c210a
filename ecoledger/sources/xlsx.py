"""Workbook files (.xlsx) decoded into a cell table, many files at a time."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from urllib.parse import urlparse
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SCHEMAS

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _text(element) -> str:
    return "".join(part.text or "" for part in element.iter(f"{MAIN}t"))


def _column(reference: str) -> int:
    """Zero-based column of a cell reference such as 'AB12'."""
    number = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        number = 26 * number + ord(letter) - 64
    return number - 1


def _sheets(book: zipfile.ZipFile) -> Iterator[tuple[str, str]]:
    """Name and file of each sheet."""
    links = {link.get("Id"): link.get("Target") for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    for sheet in ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{MAIN}sheet"):
        target = links[sheet.get(RELATION)]
        yield sheet.get("name"), target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def read_cells(content: bytes) -> Iterator[tuple[str, int, int, str]]:
    """(sheet, row, column, value as text) of every cell that holds something, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(item) for item in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
        for name, file in _sheets(book):
            with book.open(file) as stream:
                for _, row in ElementTree.iterparse(stream):
                    if row.tag != f"{MAIN}row":
                        continue
                    for cell in row.iter(f"{MAIN}c"):
                        value = cell.findtext(f"{MAIN}v")
                        if cell.get("t") == "inlineStr":
                            value = _text(cell)
                        elif cell.get("t") == "s":
                            value = shared[int(value)]
                        if value:
                            yield name, int(row.get("r")) - 1, _column(cell.get("r")), value
                    row.clear()


def workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> tuple[DataFrame, DataFrame]:
    """All workbooks under ``folder``: their cells, and the files that can't be read with the reason.

    ``path`` is a file's path below the folder. Numbers keep the text they are stored as.
    """
    base = urlparse(folder).path.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(folder)
             .select(F.substring("path", F.instr("path", base) + len(base), F.length("path")).alias("path"), "content"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = [(path, *cell, None) for cell in read_cells(content)]
                except (zipfile.BadZipFile, ElementTree.ParseError, KeyError) as unreadable:
                    rows = [(path, None, None, None, None, f"{type(unreadable).__name__}: {unreadable}")]
                yield pd.DataFrame(rows, columns=[*SCHEMAS["report_cells"].names, "reason"], dtype=object)

    schema = SCHEMAS["report_cells"].simpleString()[7:-1] + ",reason:string"
    found = files.mapInPandas(decode, schema.replace(":", " "))
    return found.where("reason IS NULL").drop("reason"), found.where("reason IS NOT NULL").select("path", "reason")
