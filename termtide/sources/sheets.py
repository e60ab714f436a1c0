"""Decode workbooks into a single DataFrame of rows, parallelized by file."""

import json
import zlib
from collections.abc import Callable, Iterator, Sequence
from enum import Enum, auto
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.pandas.types import from_arrow_schema

from termtide.executors import ship_package, spread
from termtide.sources import xlsx
from termtide.sources.files import FileTree

# Sentinel values: neither is a valid sheet name.
FIRST_SHEET, ALL_SHEETS = "[first]", "[all]"

ROWS_PER_BATCH = 10_000
STRING_LIST_TYPE = pa.list_(pa.string())
SHEET_ROWS_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet", pa.string()),
        ("header", STRING_LIST_TYPE),
        ("date1904", pa.bool_()),
        ("sheet_names", STRING_LIST_TYPE),
        ("row_count", pa.int64()),
        ("checksum", pa.int64()),
        ("stamp", pa.int32()),
        ("row_no", pa.int64()),
        ("cells", STRING_LIST_TYPE),
        ("kinds", pa.string()),
    ]
)


class RowSelection(Enum):
    """Which row data to return to Spark, which can't push pruning down into the Python worker."""

    NONE = auto()
    CELLS = auto()
    CELLS_AND_HEADER = auto()


def decode(
    files: DataFrame,
    sheet: Column | str = FIRST_SHEET,
    tree: FileTree | None = None,
    rows: RowSelection = RowSelection.CELLS,
    typed: Column | bool = False,
    positions: Sequence[int] = (),
) -> DataFrame:
    """Return the data rows of the requested sheets, plus one summary row per sheet with a null ``row_no``.

    ``files`` needs a ``path`` column, and ``content`` unless ``tree`` is given. Summary rows contain ``header``,
    ``sheet_names``, ``row_count`` and the export ``stamp``, if any. A workbook missing the requested sheet produces a
    summary row with a null ``sheet``; an unreadable file produces one with only ``path`` set.

    ``typed`` files are read with ``Workbook.typed_rows``: their rows include ``kinds`` and may have empty ``cells``, and
    their summary has a ``checksum`` of both. Other files are pruned to the cells at ``positions``, if provided.
    """
    ship_package(files.sparkSession)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            requests = zip(
                *(batch[name].to_pylist() for name in ("path", "wanted", "typed"))
            )
            for index, (path, requested_sheet, is_typed) in enumerate(requests):
                # Read outside the ``try`` so that I/O errors fail the task.
                content = tree.read(path) if tree else batch["content"][index].as_py()
                try:
                    workbook = xlsx.Workbook(content)
                    read_untyped = (
                        partial(workbook.columns, positions=positions)
                        if positions
                        else workbook.rows
                    )
                    decoded = list(
                        _read_workbook_batches(
                            path,
                            workbook,
                            workbook.typed_rows if is_typed else read_untyped,
                            requested_sheet,
                            rows,
                        )
                    )
                except xlsx.READ_ERRORS:
                    decoded = [_single_row_batch(path=path)]
                yield from decoded

    option_columns = lit(sheet).alias("wanted"), lit(typed).alias("typed")
    requests = spread(
        files.select("path", *option_columns, *([] if tree else ["content"])), "path"
    )
    return requests.mapInArrow(
        lambda batches: _coalesce_batches(decode_files(batches)),
        from_arrow_schema(SHEET_ROWS_SCHEMA),
    )


def is_summary() -> Column:
    """True for the summary row of a sheet or file."""
    return isnull("row_no")


def is_unreadable() -> Column:
    """True for the placeholder row of an unreadable file."""
    return is_summary() & isnull("sheet_names")


def is_data_row_or_empty_sheet() -> Column:
    """True for data rows and for the summary row of a sheet with no data, which preserves its header."""
    return ~is_summary() | (col("row_count") == 0)


def _read_workbook_batches(
    path: str,
    workbook: xlsx.Workbook,
    read_rows: Callable[[int], Iterator[tuple]],
    requested_sheet: str,
    rows: RowSelection,
) -> Iterator[pa.RecordBatch]:
    sheet_names = workbook.sheet_names
    sheet_numbers = [
        sheet_no
        for sheet_no, name in enumerate(sheet_names)
        if requested_sheet in (ALL_SHEETS, FIRST_SHEET, name)
    ]
    if not sheet_numbers:
        yield _single_row_batch(path=path, sheet_names=sheet_names)
    for sheet_no in (
        sheet_numbers if requested_sheet == ALL_SHEETS else sheet_numbers[:1]
    ):
        metadata = {
            "path": path,
            "sheet_no": sheet_no,
            "sheet": sheet_names[sheet_no],
            "date1904": workbook.date1904,
        }
        row_iter = read_rows(sheet_no)
        header = []
        row_count = 0
        checksum = 0
        while chunk := list(islice(row_iter, ROWS_PER_BATCH)):
            if read_rows == workbook.typed_rows:
                checksum = zlib.crc32(json.dumps(chunk).encode(), checksum)
            if chunk[0][0] == 1:
                header = chunk.pop(0)[1]
            row_count += len(chunk)
            if chunk and rows is not RowSelection.NONE:
                yield _build_data_batch(
                    chunk,
                    **metadata,
                    header=header if rows is RowSelection.CELLS_AND_HEADER else None,
                )
        stats = {"row_count": row_count, "checksum": checksum}
        yield _single_row_batch(
            **metadata,
            **stats,
            header=header,
            sheet_names=sheet_names,
            stamp=workbook.stamp,
        )


def _single_row_batch(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array([values], pa.struct(SHEET_ROWS_SCHEMA))
    )


def _build_data_batch(data_rows: list[tuple], **metadata) -> pa.RecordBatch:
    data_columns = dict(zip(("row_no", "cells", "kinds"), zip(*data_rows)))
    metadata_batch = _single_row_batch(**metadata).take(
        pa.repeat(pa.scalar(0, pa.int8()), len(data_rows))
    )
    fields = zip(SHEET_ROWS_SCHEMA.names, SHEET_ROWS_SCHEMA.types)
    columns = [
        (
            pa.array(data_columns[name], dtype)
            if name in data_columns
            else metadata_batch[name]
        )
        for name, dtype in fields
    ]
    return pa.record_batch(columns, SHEET_ROWS_SCHEMA)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches from small workbooks to reduce Spark's per-batch overhead."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += len(batch)
        if row_count >= ROWS_PER_BATCH:
            yield pa.concat_batches(pending)
            pending, row_count = [], 0
    if pending:
        yield pa.concat_batches(pending)
