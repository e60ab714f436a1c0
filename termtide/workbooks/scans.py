"""Read workbooks as tables of raw cells, or import them as typed feed, catalog and history tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)

from termtide import scratch
from termtide.layout import STANDARD_LAYOUT, Layout
from termtide.operators import catalog
from termtide.operators.rows import keep_last
from termtide.schema import HISTORY_KEY, KEYWORDS_SHEET
from termtide.sinks.outputs import Outputs
from termtide.sources.sheets import (
    RowSelection,
    is_data_row_or_empty_sheet,
    is_summary,
    is_unreadable,
)
from termtide.workbooks.accounts import (
    build_catalog_tables,
    load_and_validate_accounts,
    describe_faults,
    file_fault,
)
from termtide.workbooks.folders import (
    CATALOG,
    FEED,
    HISTORY,
    AccountFiles,
    parse_file_paths,
)
from termtide.workbooks.histories import Histories


def read_first_sheets(source: AccountFiles, outputs: Outputs) -> DataFrame:
    """Return the rows of the first sheet of every feed and history workbook, each with its sheet's header."""
    decoded = _decode_and_report(
        source, outputs, FEED, HISTORY, rows=RowSelection.CELLS_AND_HEADER
    )
    return decoded.filter(is_data_row_or_empty_sheet()).select(
        "path", "row_no", "sheet", "header", "cells"
    )


def read_catalog_cells(source: AccountFiles, outputs: Outputs) -> DataFrame:
    """Return one row per non-empty cell of every catalog sheet, so that sheets with different columns share a schema."""
    rows = _decode_and_report(
        source, outputs, CATALOG, rows=RowSelection.CELLS_AND_HEADER
    ).filter(is_data_row_or_empty_sheet())
    cells = rows.select("*", posexplode_outer("cells").alias("position", "value"))
    return cells.filter(is_summary() | isnotnull("value")).select(
        "path",
        "sheet_no",
        "row_no",
        "position",
        "sheet",
        get("header", "position").alias("header"),
        "value",
    )


def read_named_sheets(
    source: AccountFiles, sheet_name: str = KEYWORDS_SHEET
) -> DataFrame:
    """Return the rows of the named sheet of every feed workbook, or one row whose ``status`` explains why there are none."""
    status = (
        when(is_unreadable(), "unreadable")
        .when(isnull("sheet"), "no_keywords_sheet")
        .otherwise("ok")
    )
    decoded = source.decode(FEED, sheet=sheet_name, rows=RowSelection.CELLS_AND_HEADER)
    sheet_rows = decoded.filter(is_data_row_or_empty_sheet() | isnull("sheet"))
    return sheet_rows.select(
        "path", "row_no", status.alias("status"), "sheet_no", "header", "cells"
    )


def import_catalogs(source: AccountFiles, outputs: Outputs) -> DataFrame:
    """Store the entries of all readable catalogs as one table, overwriting existing rows for these accounts."""
    decoded = _decode_and_report(source, outputs, CATALOG)
    sheets, rows = build_catalog_tables(
        decoded.filter(is_summary()), decoded.filter(~is_summary())
    ).values()
    outputs.report("account_catalog_faults", catalog.find_sheet_faults(sheets))
    key = ["account", "market", "row_no"]
    return outputs.store(
        "account_catalogs",
        catalog.conform_catalog(sheets, rows),
        key,
        ["market"],
        source.accounts(),
    )


def import_histories(
    source: AccountFiles, outputs: Outputs, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Store all readable histories by month, deduplicated by key, overwriting existing rows for these accounts."""
    decoded = _decode_and_report(source, outputs, HISTORY)
    rows = Histories.of(decoded, layout).rows.drop("extra_cells")
    deduplicated = keep_last(
        rows, ["account", *HISTORY_KEY], ["row_no"], copies=count("*")
    )
    return (
        outputs.history(deduplicated, "account_histories")
        .replace_where(source.accounts(), deduplicated)
        .values("row_no")
    )


def import_feeds(
    source: AccountFiles, outputs: Outputs, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Store the typed rows of all valid drops of the complete accounts. Rows from archived drops are retained."""
    inputs = load_and_validate_accounts(source, outputs, layout).inputs
    key = ["account", "drop_name", "market", "feed", "row_no"]
    rows = inputs.feed_rows.withColumnRenamed("drop_id", "drop_name")
    rows = rows.select(*key, "keywords", "search_volume", "period")
    delivered_drops = inputs.inspected.select(
        "account", col("drop_id").alias("drop_name")
    )
    return outputs.store("account_feeds", rows, key, ["period"], delivered_drops)


def _decode_and_report(
    source: AccountFiles,
    outputs: Outputs,
    *roles: str,
    rows: RowSelection = RowSelection.CELLS
) -> DataFrame:
    decoded = parse_file_paths(
        scratch.as_table(source.decode(*roles, rows=rows), "sheets")
    )
    outputs.report(
        "workbook_faults",
        describe_faults(decoded.filter(is_summary()).withColumn("fault", file_fault())),
    )
    return decoded
