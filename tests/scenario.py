"""Builders for small test inputs, as tables or as an account's workbooks. All names and numbers are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from termtide.schema import DIMS, HISTORY_HEADERS, REQUIRED_HEADERS, column_name

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us")
TEXTS = pa.list_(pa.string())
FEED_SCHEMA = {"file_id": NUMBER, "row_no": NUMBER, "cells": TEXTS}
FILE_SCHEMA = {
    "file_id": NUMBER,
    "drop_id": NUMBER,
    "feed": TEXT,
    "file_name": TEXT,
    "delivered_at": TIME,
}
MEASURE_SCHEMA = {
    "month": TEXT,
    "year": NUMBER,
    "date": TIME,
    "search_volume": NUMBER,
    "note": TEXT,
}
TABLE_SCHEMAS = {
    "feed_files": {**FILE_SCHEMA, "sheet_names": TEXTS, "header": TEXTS},
    "primary_feed": FEED_SCHEMA,
    "secondary_feed": FEED_SCHEMA,
    "catalog_sheets": {"market": TEXT, "header": TEXTS},
    "catalog_rows": {"market": TEXT, "row_no": NUMBER, "cells": TEXTS},
    "volume_history": {"row_no": NUMBER, **dict.fromkeys(DIMS, TEXT), **MEASURE_SCHEMA},
    "workbooks": {"path": TEXT, "modified_at": TIME, "content": pa.binary()},
}
SECONDARY_HEADER = ["Database", "Keyword", "List", "Tags", "Volume"]

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Cell formats: general, custom date, built-in datetime, day count, and elapsed hours.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/><numFmt numFmtId="166" formatCode="[h]:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
    '<xf numFmtId="164"/><xf numFmtId="22"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs>'
)


def primary_header(month: str = "Nov 2021") -> list[str]:
    return ["Keywords", *["Other"] * 12, f"Search Volume ({month})"]


class Scenario:
    """Builder for the input tables, adding one file, sheet or history row at a time."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = {name: [] for name in TABLE_SCHEMAS}

    def file(
        self,
        drop_id: int,
        feed: str,
        name: str,
        header,
        rows: Iterable[list] = (),
        sheets=("Keywords",),
    ):
        file_id = 5_000_000_000 + len(self.rows["feed_files"])
        delivered_at = datetime(2022, 1, 30, 23, 30) + timedelta(
            days=drop_id, hours=file_id % 3
        )
        self._add(
            "feed_files", file_id, drop_id, feed, name, delivered_at, sheets, header
        )
        for row_no, cells in enumerate(rows, 2):
            self._add(
                "secondary_feed" if feed == "secondary" else "primary_feed",
                file_id,
                row_no,
                cells,
            )
        return self

    def primary(
        self,
        drop_id: int,
        market: str,
        volumes: Iterable[tuple] = (),
        month: str = "Nov 2021",
    ):
        rows = [
            [keyword, *[None] * 12, _str_or_none(volume)] for keyword, volume in volumes
        ]
        return self.file(
            drop_id, "primary", f"{market}.xlsx", primary_header(month), rows
        )

    def two_months(
        self,
        drop_id: int,
        market: str,
        volumes: Iterable[tuple],
        months=("Oct 2021", "Nov 2021"),
    ):
        """Add a primary file with each keyword's volumes for an earlier month and the reporting month."""
        header = [
            "Keywords",
            *["Other"] * 11,
            *(f"Search Volume ({month})" for month in months),
        ]
        rows = [
            [keyword, *[None] * 11, *map(_str_or_none, monthly_volumes)]
            for keyword, *monthly_volumes in volumes
        ]
        return self.file(drop_id, "primary", f"{market}.xlsx", header, rows)

    def secondary(self, drop_id: int, market: str, volumes: Iterable[tuple] = ()):
        rows = [
            ["db", keyword, None, None, _str_or_none(volume)]
            for keyword, volume in volumes
        ]
        return self.file(drop_id, "secondary", f"{market}.xlsx", SECONDARY_HEADER, rows)

    def sheet(self, market: str, header: Sequence, rows: Iterable[Sequence] = ()):
        self._add("catalog_sheets", market, header)
        for row_no, cells in enumerate(rows, 2):
            self._add("catalog_rows", market, row_no, cells)
        return self

    def track(self, market: str, *keywords: str | None, country: str | None = None):
        """Add a catalog sheet with only the required columns, using the same defaults as ``history``."""
        rows = [
            ["A", "Affluent", "Generic", keyword, country or market, "xx"]
            for keyword in keywords
        ]
        return self.sheet(market, REQUIRED_HEADERS, rows)

    def history(self, country, keyword, month, year, volume, **overrides):
        defaults = {
            "bank": "A",
            "segment": "Affluent",
            "keywords_grouping": "Generic",
            "language": "xx",
        }
        values = {
            "country": country,
            "keywords": keyword,
            "month": month,
            "year": year,
            "search_volume": volume,
        }
        row_no = 2 + len(self.rows["volume_history"])
        self.rows["volume_history"].append(
            {
                "row_no": row_no,
                **dict.fromkeys(DIMS, "-"),
                **defaults,
                **values,
                **overrides,
            }
        )
        return self

    def workbooks(self, files: Mapping[str, bytes]):
        for path, content in files.items():
            self._add("workbooks", path, datetime(2022, 1, 1), content)
        return self

    def write(
        self, folder: Path, tables: Iterable[str] = TABLE_SCHEMAS, parts: int = 1
    ) -> str:
        """Append the rows to the Parquet tables in ``folder``, writing ``parts`` new files per table."""
        for name in tables:
            table_dir = folder / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            for part in range(parts):
                table = pa.Table.from_pylist(
                    self.rows[name][part::parts], pa.schema(TABLE_SCHEMAS[name])
                )
                pq.write_table(
                    table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
                )
        return str(folder)

    def account_files(self, account: str) -> dict[str, bytes]:
        """Serialize the scenario as one account's workbooks, keyed by path."""
        catalog = {
            sheet["market"]: [
                sheet["header"],
                *self._cells("catalog_rows", "market", sheet["market"]),
            ]
            for sheet in self.rows["catalog_sheets"]
        }
        headers = ["Note", *reversed(HISTORY_HEADERS)]
        history = [
            [row.get(column_name(header)) for header in headers]
            for row in self.rows["volume_history"]
        ]
        files = {
            "catalog.xlsx": build_workbook(catalog),
            "history.xlsx": build_workbook({"Main": [headers, *history]}),
        }
        for file in self.rows["feed_files"]:
            table = "secondary_feed" if file["feed"] == "secondary" else "primary_feed"
            sheets = {name: [] for name in file["sheet_names"] or []}
            for first_sheet in list(sheets)[:1]:
                sheets[first_sheet] = [
                    file["header"],
                    *self._cells(table, "file_id", file["file_id"]),
                ]
            path = f"drops/{file['drop_id']:03}/{file['feed']}/{file['file_name']}"
            files[path] = build_workbook(sheets) if sheets else b""
        return {f"{account}/{path}": content for path, content in files.items()}

    def _add(self, table: str, *values) -> None:
        self.rows[table].append(dict(zip(TABLE_SCHEMAS[table], values, strict=True)))

    def _cells(self, table: str, column: str, value) -> list[list]:
        return [row["cells"] for row in self.rows[table] if row[column] == value]


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]], date1904: bool = False
) -> bytes:
    """Build a workbook from rows of strings (inline), numbers, booleans, datetimes (unstyled), dates and ``None``."""
    epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)

    def serialize_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is></c>'
        if isinstance(value, datetime):
            value = (value - epoch) / timedelta(days=1)
        elif isinstance(value, date):
            return f'<c s="1"><v>{(value - epoch.date()).days}</v></c>'
        elif isinstance(value, bool):
            return f'<c t="b"><v>{value:d}</v></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    sheet_data = {
        name: "".join(f"<row>{''.join(map(serialize_cell, row))}</row>" for row in rows)
        for name, rows in sheets.items()
    }
    return build_xlsx_package(sheet_data, date1904=date1904)


def build_xlsx_package(
    sheet_data: Mapping[str, str], shared_strings: str = "", date1904: bool = False
) -> bytes:
    """Build a workbook from raw sheet XML. ZIP members have nonstandard names and are stored in reverse tab order."""

    def build_rels_xml(targets: Iterable[tuple[str, str, str]]) -> str:
        items = "".join(
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in targets
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{items}</Relationships>'

    sheet_ids = range(len(sheet_data), 0, -1)
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="t{n}"/>'
        for n, name in zip(sheet_ids, sheet_data)
    )
    parts = [
        (f"t{n}", "worksheet", f"/tabs/{n}.xml" if n % 2 else f"../tabs/{n}.xml")
        for n in sheet_ids
    ]
    members = {
        "_rels/.rels": build_rels_xml([("b", "officeDocument", "book/main.xml")]),
        "book/main.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{date1904:d}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "book/_rels/main.xml.rels": build_rels_xml(
            [*parts, ("s", "sharedStrings", "texts.xml"), ("f", "styles", "looks.xml")]
        ),
        "book/looks.xml": f'<styleSheet xmlns="{MAIN}">{STYLES_XML}</styleSheet>',
        "book/texts.xml": f'<sst xmlns="{MAIN}">{shared_strings}</sst>',
    }
    for sheet_id, rows_xml in zip(sheet_ids, sheet_data.values()):
        members[f"tabs/{sheet_id}.xml"] = (
            f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in sorted(members):
            archive.writestr(name, members[name])
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def snapshot_files(folder: Path | str, pattern: str = "*") -> dict[str, bytes]:
    """Return the content of every matching file under ``folder``, keyed by relative path."""
    paths = [path for path in Path(folder).rglob(pattern) if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def current_version_dir(output_dir: str, account: str) -> Path:
    return max(Path(output_dir, "histories", account).glob("[0-9]*"))


def read_current_histories(output_dir: str) -> dict[str, bytes]:
    """Return the files of each account's latest history version, keyed by their equivalent input path."""
    version_dirs = {
        folder.name: current_version_dir(output_dir, folder.name)
        for folder in Path(output_dir, "histories").iterdir()
    }
    return {
        f"{account}/{path}": data
        for account, folder in version_dirs.items()
        for path, data in snapshot_files(folder).items()
    }


def _str_or_none(value) -> str | None:
    return None if value is None else str(value)
