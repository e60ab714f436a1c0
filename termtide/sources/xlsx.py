"""Read cell text and kinds from xlsx files (ECMA-376). Formulas aren't evaluated, and styles only identify dates."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import cache, cached_property, partial
from itertools import chain
from string import digits
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)

from termtide.schema import STAMP_NAME, CellKind

# Errors raised by non-xlsx, truncated or corrupt content. Some only surface when rows are read.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
    OSError,
)

# Characters that are invalid in XML are escaped as _xHHHH_.
ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
MAX_COLUMNS = 16_384
BLOCK_BYTES = 16_384

# IDs of the built-in date and time-of-day number formats.
DATE_FORMAT_IDS = frozenset(
    map(str, (*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)))
)
# Parts of a custom number format that don't indicate a date: literals and elapsed-time tokens.
FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
ELAPSED_TIME = re.compile(r"\[(h+|m+|s+)\]")
EXCEL_EPOCHS = {False: datetime(1899, 12, 30), True: datetime(1904, 1, 1)}
NO_KIND = " "
CELL_KINDS_BY_TYPE = {
    **dict.fromkeys(("s", "inlineStr", "str"), CellKind.TEXT.value),
    "b": CellKind.TRUTH.value,
}


class Workbook:
    """An in-memory workbook exposing its ``sheet_names`` in tab order, date system and optional export ``stamp``."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        self._parts = self._links(workbook_part)
        root = self._parse(workbook_part)
        self.date1904 = any(
            entry.get("date1904") in ("1", "true")
            for entry in root.iterfind("{*}workbookPr")
        )
        stamp = root.findtext(
            f"{{*}}definedNames/{{*}}definedName[@name='{STAMP_NAME}']", ""
        )
        self.stamp = int(stamp) if re.fullmatch("[0-9]{1,9}", stamp) else None
        self.sheet_names, self._sheet_parts = [], []
        for sheet in root.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.sheet_names.append(_unescape(attributes["name"]))
            self._sheet_parts.append(self._parts[attributes["id"]])
        if not self.sheet_names:
            raise ValueError("A workbook has at least one sheet.")

    def rows(self, sheet_no: int) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cells of each non-empty row, from column A to its last non-empty cell."""
        for row_no, elements, namespace in self._items(sheet_no):
            if cells := self._texts(elements, namespace):
                yield row_no, cells

    def typed_rows(self, sheet_no: int) -> Iterator[tuple[int, list[str | None], str]]:
        """Like ``rows``, but add a one-letter kind code per cell. Empty strings have a kind despite having no text.

        Rows without text are also yielded, deduplicated to the first occurrence of each pattern of empty strings.
        """
        seen_blank_patterns = set()
        for row_no, elements, namespace in self._items(sheet_no):
            kinds_by_position = {}
            cells = self._texts(elements, namespace, kinds_by_position)
            kinds = "".join(
                [
                    kinds_by_position.get(position, NO_KIND)
                    for position in range(max(kinds_by_position, default=-1) + 1)
                ]
            )
            if cells or kinds not in seen_blank_patterns:
                yield row_no, cells, kinds
            if not cells:
                seen_blank_patterns.add(kinds)

    def columns(
        self, sheet_no: int, positions: Sequence[int]
    ) -> Iterator[tuple[int, list[str | None]]]:
        """Like ``rows``, but select only the cells at the given column positions."""
        for row_no, elements, namespace in self._items(sheet_no):
            # Fast path: in a dense row, element index equals column position, so other cells needn't be decoded.
            candidates = [
                elements[position]
                for position in positions
                if position < len(elements) and elements[position].get("r")
            ]
            cells = self._texts(candidates, namespace)
            if len(cells) <= max(positions) or not all(
                [cells[position] for position in positions]
            ):
                cells = self._texts(elements, namespace)
            if cells:
                yield row_no, [
                    cells[position] if position < len(cells) else None
                    for position in positions
                ]

    def _items(self, sheet_no: int) -> Iterator[tuple[int, list[Element], str]]:
        row_no = 0
        for row, namespace in self._stream(
            self._sheet_parts[sheet_no], "{*}sheetData", "row"
        ):
            row_no = int(row.get("r", row_no + 1))
            yield row_no, row.findall(namespace + "c"), namespace

    def _texts(
        self,
        elements: list[Element],
        namespace: str,
        kinds: dict[int, str] | None = None,
    ) -> list[str | None]:
        """Return a row's cell text by column position. If given, ``kinds`` is populated with the kind codes."""
        shared_strings = self._shared_strings
        cells = []
        position = -1
        value_tag = namespace + "v"
        for cell in elements:
            address, cell_type = cell.get("r"), cell.get("t")
            position = (
                _column_position(address.rstrip(digits)) if address else position + 1
            )
            text = cell.findtext(value_tag)
            if cell_type == "s":
                text = text and shared_strings[int(text)]
            elif cell_type == "inlineStr":
                text = _parse_string_item(cell.find(namespace + "is"), namespace)
            elif cell_type == "str":
                text = text and _unescape(text)
            elif cell_type == "b":
                text = text and ("TRUE" if text in ("1", "true") else "FALSE")
            if kinds is not None and text is not None:
                if cell_type in CELL_KINDS_BY_TYPE:
                    kinds[position] = CELL_KINDS_BY_TYPE[cell_type]
                elif text and cell_type != "e":
                    kinds[position], text = self._number_or_date(cell, text)
            if not text or cell_type == "e":
                continue
            if position == len(cells):
                cells.append(text)
            else:
                cells.extend([None] * (position + 1 - len(cells)))
                cells[position] = text
        return cells

    def _number_or_date(self, cell: Element, text: str) -> tuple[str, str]:
        """Return the kind and text of a non-string cell, converting ISO 8601 dates to Excel serial numbers."""
        if cell.get("t") != "d":
            return (
                CellKind.DATE
                if cell.get("s", "0") in self._date_styles
                else CellKind.NUMBER
            ).value, text
        try:
            days = (
                datetime.fromisoformat(text).replace(tzinfo=None)
                - EXCEL_EPOCHS[self.date1904]
            ) / timedelta(days=1)
        except ValueError:
            return CellKind.TEXT.value, text
        return CellKind.DATE.value, repr(days).removesuffix(".0")

    @cached_property
    def _date_styles(self) -> set[str]:
        """Indices of the cell styles that format a number as a date or time of day."""
        if self._parts.get("styles") not in self._archive.namelist():
            return set()
        styles = self._parse(self._parts["styles"])
        custom_formats = {
            fmt.get("numFmtId"): fmt.get("formatCode", "")
            for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
        }
        date_format_ids = DATE_FORMAT_IDS.difference(custom_formats).union(
            format_id
            for format_id, code in custom_formats.items()
            if _is_date_format(code)
        )
        format_ids = [
            style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
        ]
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if format_id in date_format_ids
        }

    @cached_property
    def _shared_strings(self) -> list[str]:
        part = self._parts.get("sharedStrings")
        return (
            [
                _parse_string_item(item, namespace)
                for item, namespace in self._stream(part, ".", "si")
            ]
            if part
            else []
        )

    def _links(self, part: str) -> dict[str, str]:
        """Return the archive members a part references, keyed by both relationship ID and relationship type."""
        folder, name = posixpath.split(part)
        targets = {}
        for relationship in self._parse(
            posixpath.join(folder, "_rels", f"{name}.rels")
        ):
            member = posixpath.normpath(
                posixpath.join("/", folder, relationship.attrib["Target"])
            ).lstrip("/")
            targets[relationship.attrib["Id"]] = targets[
                posixpath.basename(relationship.attrib["Type"])
            ] = member
        return targets

    def _parse(self, member: str) -> Element:
        return fromstring(self._archive.read(member))

    def _stream(
        self, member: str, parent_path: str, tag: str
    ) -> Iterator[tuple[Element, str]]:
        """Stream matching elements and their namespace from an archive member, holding one block in memory at a time."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._archive.open(member) as stream:
            for block in chain(iter(partial(stream.read, BLOCK_BYTES), b""), [None]):
                if block:
                    parser.feed(block)
                else:
                    parser.close()
                for parent in document.iterfind(f"*/{parent_path}"):
                    # Before EOF, the last element may be only partially parsed.
                    completed, namespace = (
                        parent[: -1 if block else None],
                        parent.tag[: parent.tag.find("}") + 1],
                    )
                    del parent[: len(completed)]
                    yield from (
                        (element, namespace)
                        for element in completed
                        if element.tag == namespace + tag
                    )


def _parse_string_item(item: Element | None, namespace: str) -> str:
    """Return a string item's plain text or concatenated rich-text runs, excluding phonetic hints."""
    if item is None:
        return ""
    return _unescape(
        "".join(
            [
                run.findtext(namespace + "t", "")
                for run in (item, *item.findall(namespace + "r"))
            ]
        )
    )


def _is_date_format(code: str) -> bool:
    code = code.lower()
    return not ELAPSED_TIME.search(code) and any(
        letter in "dmyhs" for letter in FORMAT_LITERALS.sub("", code)
    )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


@cache
def _column_position(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"No sheet has a column {letters!r}.")
    return number - 1
