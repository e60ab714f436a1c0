"""Brute-force reference implementation of the workbook jobs, using a DOM parser and no logic from the library."""

import io
import math
import posixpath
import re
import zipfile
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

from termtide.layout import NULL_MARKERS
from termtide.schema import DIMENSION_HEADERS, HISTORY_HEADERS, REQUIRED_HEADERS

FEED_PATH_PATTERN = re.compile(
    r"([^/]*)/drops/([^/]*)/(primary|secondary)/(?!\.|~\$)([^/]*)\.xlsx"
)
NUMBER_PATTERN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
KEYWORD_INDEX = DIMENSION_HEADERS.index("Keywords")


@dataclass
class Sheet:
    name: str
    header: list
    rows: dict[int, list]
    date1904: bool

    def under(self, cells: list, column_name: str, default=None):
        return (
            get_cell(cells, self.header.index(column_name))
            if column_name in self.header
            else default
        )


def read_sheets(content: bytes) -> list[Sheet] | None:
    """Return a workbook's sheets in tab order, or None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    trees = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    (workbook_path,) = [
        name for name, tree in trees.items() if tree.tag.endswith("}workbook")
    ]
    folder, name = posixpath.split(workbook_path)
    targets = {
        rel.get("Id"): rel.get("Target") for rel in trees[f"{folder}/_rels/{name}.rels"]
    }
    strings = [
        _element_text(item)
        for tree in trees.values()
        if tree.tag.endswith("}sst")
        for item in tree
    ]
    date1904 = trees[workbook_path].find("{*}workbookPr[@date1904='1']") is not None
    sheets = []
    for tab in trees[workbook_path].iterfind(".//{*}sheet"):
        (rel_id,) = [value for key, value in tab.items() if key.endswith("}id")]
        tree = trees[
            posixpath.normpath(posixpath.join(folder, targets[rel_id])).lstrip("/")
        ]
        numbered_rows = enumerate(tree.iterfind(".//{*}row"), 1)
        rows = {
            int(row.get("r", row_no)): cells
            for row_no, row in numbered_rows
            if (cells := _cells(row, strings))
        }
        sheets.append(Sheet(tab.get("name"), rows.pop(1, []), rows, date1904))
    return sheets


def sheet_values(content: bytes) -> list[list]:
    """Parse a workbook written by the library into rows of typed Python values, header first."""
    (sheet,) = read_sheets(content)
    archive = zipfile.ZipFile(io.BytesIO(content))
    styles, data = (
        ElementTree.fromstring(archive.read(f"xl/{name}.xml"))
        for name in ("styles", "worksheets/sheet1")
    )
    format_ids = [style.get("numFmtId") for style in styles.find("{*}cellXfs")]
    cells_by_ref = {cell.get("r"): cell for cell in data.iterfind(".//{*}c")}

    def parse_value(text: str, cell):
        if cell.get("t"):
            return text if cell.get("t") == "s" else text == "TRUE"
        if format_ids[int(cell.get("s", 0))] == "0":
            return float(text) if volume(text) is None else volume(text)
        timestamp = datetime(1899, 12, 30) + timedelta(
            seconds=round(float(text) * 86_400)
        )
        return timestamp.date() if format_ids[int(cell.get("s"))] == "14" else timestamp

    rows = [sheet.header]
    for row_no, cells in sheet.rows.items():
        padded = enumerate(cells + [None] * (len(sheet.header) - len(cells)))
        rows.append(
            [
                text and parse_value(text, cells_by_ref[f"{chr(ord('A') + i)}{row_no}"])
                for i, text in padded
            ]
        )
    return rows


def _element_text(element) -> str:
    return "".join(text.text or "" for text in element.iterfind(".//{*}t"))


def _cells(row, shared_strings: list[str]) -> list:
    texts = {}
    for index, cell in enumerate(row):
        value = cell.findtext("{*}v")
        text_by_type = {
            "inlineStr": _element_text(cell),
            "b": {"1": "TRUE", "0": "FALSE"}.get(value),
            "e": None,
        }
        if text := (
            shared_strings[int(value)]
            if cell.get("t") == "s"
            else text_by_type.get(cell.get("t"), value)
        ):
            texts[ord(cell.get("r")[0]) - ord("A") if cell.get("r") else index] = text
    return [texts.get(position) for position in range(max(texts, default=-1) + 1)]


def get_cell(cells: list, position: int) -> str | None:
    return (
        cells[position]
        if position < len(cells) and cells[position] not in NULL_MARKERS
        else None
    )


def volume(text: str | None) -> int | None:
    if text and NUMBER_PATTERN.fullmatch(text) and -(2**63) <= Decimal(text) < 2**63:
        return int(Decimal(text)) if Decimal(text) == int(Decimal(text)) else None
    return None


def lower(text: str | None) -> str | None:
    return text and text.lower()


def period(header: list) -> tuple[str, int, date] | None:
    column_name = (header[13:14] or [""])[0] or ""
    try:
        month_start = datetime.strptime(
            f"{column_name[15:18]} {column_name[19:23]}", "%b %Y"
        ).date()
    except ValueError:
        return None
    return (
        (column_name[15:18], month_start.year, month_start)
        if month_start.year >= 1900
        else None
    )


class Account:
    """One account's workbooks, fully loaded into memory."""

    def __init__(self, name: str, files: dict[str, bytes]):
        self.name = name
        self.books = {
            path: read_sheets(content)
            for path, content in files.items()
            if path.startswith(f"{name}/")
        }
        self.feeds = {
            match.groups()[1:]: path
            for path in self.books
            if (match := FEED_PATH_PATTERN.fullmatch(path))
        }
        self.catalog = {
            sheet.name: sheet for sheet in self.books.get(f"{name}/catalog.xlsx") or []
        }
        self.history_sheet = (self.books.get(f"{name}/history.xlsx") or [None])[0]
        self.has_history = bool(self.history_sheet) and set(HISTORY_HEADERS) <= set(
            self.history_sheet.header
        )
        self.complete = bool(self.catalog) and self.has_history

    def faults(self) -> list[tuple[str, str]]:
        errors = [
            (path, error)
            for feed_key, path in self.feeds.items()
            for error in self._feed_faults(*feed_key)
        ]
        for path in (f"{self.name}/catalog.xlsx", f"{self.name}/history.xlsx"):
            if not self.books.get(path):
                errors.append((path, "unreadable" if path in self.books else "absent"))
        if self.history_sheet and not self.has_history:
            errors.append((f"{self.name}/history.xlsx", "bad_history_header"))
        return errors

    def _feed_faults(self, drop: str, feed: str, market: str) -> list[str]:
        sheets = self.books[self.feeds[drop, feed, market]]
        if not sheets:
            return ["unreadable"]
        header = sheets[0].header
        is_primary = feed == "primary"
        catalog_sheet = self.catalog.get(market)
        checks = {
            "no_keywords_sheet": all(sheet.name != "Keywords" for sheet in sheets),
            "too_narrow": (
                len(header) < 14
                if is_primary
                else len(header) < 5 and (drop, "primary", market) in self.feeds
            ),
            "bad_first_header": is_primary and header[:1] != ["Keywords"],
            "bad_period": is_primary and not period(header),
            "no_catalog_sheet": is_primary and self.catalog and not catalog_sheet,
            "bad_catalog_sheet": is_primary
            and catalog_sheet
            and not set(REQUIRED_HEADERS) <= set(catalog_sheet.header),
        }
        return [error for error, failed in checks.items() if failed]

    def entries(self):
        for market, sheet in self.catalog.items():
            for row_no, cells in (
                sheet.rows.items() if set(REQUIRED_HEADERS) <= set(sheet.header) else []
            ):
                dims = [sheet.under(cells, column, "-") for column in DIMENSION_HEADERS]
                dims[KEYWORD_INDEX] = lower(dims[KEYWORD_INDEX])
                yield market, row_no, tuple(dims)

    def history(self) -> dict[tuple, tuple]:
        """Map each key to the row number, date, volume and note of its last row, plus its occurrence count."""
        sheet, latest_by_key = self.history_sheet, {}
        for row_no, cells in sorted(sheet.rows.items()) if self.has_history else []:
            *texts, year, serial, searches, note = [
                sheet.under(cells, column) for column in (*HISTORY_HEADERS, "Note")
            ]
            row_date = None
            if serial and NUMBER_PATTERN.fullmatch(serial):
                days = math.floor(float(serial))
                epoch = (
                    date(1904, 1, 1)
                    if sheet.date1904
                    else date(1899, 12, 31 if days < 60 else 30)
                )
                row_date = epoch + timedelta(days)
            key = (*texts, volume(year))
            latest_by_key[key] = (
                row_no,
                row_date,
                volume(searches),
                note,
                latest_by_key.get(key, [0])[-1] + 1,
            )
        return latest_by_key

    def deliveries(self):
        """Yield (drop, market, primary header, has secondary feed, ordered feed rows), highest precedence first."""
        invalid_drops = {
            feed_key[0] for feed_key in self.feeds if self._feed_faults(*feed_key)
        }
        valid = [
            (drop, market)
            for drop, feed, market in self.feeds
            if feed == "primary" and drop not in invalid_drops
        ]
        for drop, market in (
            sorted(sorted(valid, reverse=True), key=lambda pair: pair[0])
            if self.complete
            else []
        ):
            rows = []
            for feed, keyword_col, volume_col in (
                ("primary", 0, 13),
                ("secondary", 1, 4),
            ):
                if path := self.feeds.get((drop, feed, market)):
                    ordered = [
                        cells for _, cells in sorted(self.books[path][0].rows.items())
                    ]
                    rows += [
                        (
                            get_cell(cells, keyword_col),
                            volume(get_cell(cells, volume_col)),
                        )
                        for cells in ordered
                    ]
            header = self.books[self.feeds[drop, "primary", market]][0].header
            yield drop, market, header, (drop, "secondary", market) in self.feeds, rows

    def merged_lines(self):
        for drop, market, header, has_secondary, rows in self.deliveries():
            merged_rows = [
                row
                for i, row in enumerate(rows)
                if not has_secondary or row[0] not in dict(rows[i + 1 :])
            ]
            for line_no, row in enumerate(merged_rows, 1):
                yield self.name, drop, market, line_no, *row, header[13]

    def additions(self):
        """Yield the new history rows, each with its drop and market."""
        seen_keys = set(self.history())
        for drop, market, header, _, rows in self.deliveries():
            month, year, month_start = period(header)
            volumes = {lower(keyword): searches for keyword, searches in rows}
            for catalog_market, _, dims in self.entries():
                if catalog_market == market and (*dims, month, year) not in seen_keys:
                    seen_keys.add((*dims, month, year))
                    yield self.name, *dims, month, year, month_start, volumes.get(
                        dims[KEYWORD_INDEX]
                    ), drop, market

    def refreshed(self) -> list[tuple]:
        existing_rows = [
            (self.name, *key, *values[1:4]) for key, values in self.history().items()
        ]
        return (
            existing_rows + [(*row[:-2], None) for row in self.additions()]
            if self.complete
            else []
        )


def accounts(files: dict[str, bytes]) -> list[Account]:
    return [
        Account(name, files)
        for name in {path.partition("/")[0] for path in files if "/" in path}
    ]
