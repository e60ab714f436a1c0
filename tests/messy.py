"""Generate small random test inputs from edge-case values. All data, including the corrupted files, is synthetic."""

import random
from datetime import datetime
from pathlib import Path

from termtide.schema import (
    DIMENSION_HEADERS,
    DIMS,
    HISTORY_HEADERS,
    REQUIRED_HEADERS,
    column_name,
)
from tests.scenario import SECONDARY_HEADER, Scenario, primary_header, build_workbook

LONG_TEXT = " ".join(f"word{i}" for i in range(300))
KEYWORDS = [
    *(
        None,
        "",
        "N/A",
        " NA",
        "None",
        "Null",
        "-",
        " ",
        "360",
        "=1+1",
        "<b>&amp;",
        "a",
        "b",
        "ab",
        "ba",
    ),
    *("gold card", "Gold Card", "GOLD CARD", "gold card ", "gold  card"),
    *("gold\u00a0card", "ｇold card", "gold cart"),
    *(
        "café loan",
        "cafe\u0301 loan",
        "CAFÉ LOAN",
        "优先理财",
        "优先理",
        "вклад",
        "ВКЛАД",
    ),
    *("pay 💳", "pay 💰", "pay "),
    *(
        "home loan rates today",
        "home loan rates todays",
        "home\tloan\nrates today",
        LONG_TEXT,
        LONG_TEXT + "s",
    ),
]
VOLUMES = [
    *(
        None,
        "",
        "n/a",
        "#N/A",
        "-",
        "1,200",
        "12.5",
        " 5",
        "5\n",
        "<10",
        "1.",
        ".5",
        "0x10",
        "١٢",
        "1e400",
        "1e-400",
    ),
    *(
        "9223372036854775808",
        "99999999999999999999.5",
        "1.0000000000000000000000000000000000000000001",
    ),
    *(
        "120.0",
        "1.2e+2",
        "1E3",
        "+7",
        "007",
        "-5",
        "0",
        "-0.0",
        "0e999999999999",
        "1200e-2",
        "9007199254740993",
    ),
    *map(str, [10, 20, 30, 60, 90, 270] * 6),
]
DIMENSION_VALUES = {
    "bank": ["A", "B", "b", "C", "", None],
    "local_bank_name": ["Alfa", "Beta", "-", None],
    "segment": ["Affluent", "Retail", None],
    "keywords_grouping": ["Brand", "Generic", "generic", None],
    "en_translations": ["Gold Card", "deposit", "вклад", "-", None],
    "country": ["Nord", "Süd", "", None],
    "language": ["xx", None],
}
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
GUARD_HEADERS = ["English Full Segment Specific Name", "Local Full Segment Name"]
IGNORED_FILES = [
    ("primary", ".007.xlsx"),
    ("secondary", "~$007.xlsx"),
    ("primary", "a.XLSX"),
    ("old", "007.xlsx"),
]
SHEET_HEADERS = {
    "Hong Kong": [*DIMENSION_HEADERS, *GUARD_HEADERS],
    "hong kong": [*reversed(DIMENSION_HEADERS), "Search Volume"],
    "Dún+vara": [*REQUIRED_HEADERS, None, "Segment", "EN translations "],
    "x=y%41": [*REQUIRED_HEADERS, GUARD_HEADERS[0]],
    "007": REQUIRED_HEADERS,
    "_Empty": REQUIRED_HEADERS,
}


def write_tables(output_dir: Path, seed: int = 1) -> str:
    return scenario(seed).workbooks(account_files(seed)).write(output_dir, parts=3)


def scenario(seed: int, num_rows: int = 25) -> Scenario:
    rng, builder = random.Random(seed), Scenario()
    series = _add_catalog(builder, rng, num_rows)
    _add_valid_drops(builder, rng, num_rows)
    _add_invalid_drops(builder)
    _add_history(builder, rng, rng.sample(series, num_rows * 2))
    return builder


def account_files(seed: int) -> dict[str, bytes]:
    """Build files for two accounts with random edge-case data, plus one account for each kind of incomplete input."""
    baseline = (
        Scenario()
        .track("SG", "Gold", None)
        .primary(1, "SG", [("gold", 5)])
        .primary(2, "XX")
    )
    files = {
        "stray.xlsx": b"",
        "only junk/notes.txt": b"x",
        "plain/drops/001/primary/old/SG.xlsx": b"x",
    }
    for account, builder in {
        "Ac & Me+1%20": scenario(seed + 1, 6),
        "b-2": scenario(seed + 2, 6),
    }.items():
        files |= builder.account_files(account)
    for account in (
        "plain",
        "no catalog",
        "cut catalog",
        "no history",
        "cut history",
        "narrow history",
        "mac",
    ):
        files |= baseline.account_files(account)
    del files["no catalog/catalog.xlsx"], files["no history/history.xlsx"]
    for path in ("cut catalog/catalog.xlsx", "cut history/history.xlsx"):
        files[path] = files[path][:-40]
    files["narrow history/history.xlsx"] = build_workbook(
        {"Keywords": [HISTORY_HEADERS[1:], ["x"]]}
    )
    dates_by_year = {"2021": datetime(2021, 10, 1, 18), 2020: "1 Oct"}
    history_rows = [
        [*["x"] * 11, "Oct", year, date, "1e2"] for year, date in dates_by_year.items()
    ]
    files["mac/history.xlsx"] = build_workbook(
        {"Old": [HISTORY_HEADERS, *history_rows, [], ["N/A"]], "More": []},
        date1904=True,
    )
    return files


def _add_catalog(builder: Scenario, rng: random.Random, num_rows: int) -> list[dict]:
    series = []
    for market, header in SHEET_HEADERS.items():
        entries = [
            _random_dimensions(rng)
            for _ in range(0 if market == "_Empty" else num_rows)
        ]
        entries += entries[:2] + series[-3:] if entries else []
        cells = [
            [entry.get(column_name(title or ""), "extra") for title in header]
            for entry in entries
        ]
        builder.sheet(
            market, header, [row[: rng.choice([4, 99, 99, 99, 99])] for row in cells]
        )
        missing_column_defaults = {
            column_name(title): "-"
            for title in DIMENSION_HEADERS
            if title not in header
        }
        series += [entry | missing_column_defaults for entry in entries]
    builder.sheet(
        "Unusable",
        REQUIRED_HEADERS[:-1],
        [["A", "Retail", "Brand", "gold card", "Nord"]],
    )
    builder.rows["catalog_rows"].append(
        {"market": "No sheet", "row_no": 2, "cells": ["A"]}
    )
    return series


def _add_valid_drops(builder: Scenario, rng: random.Random, num_rows: int) -> None:
    for drop, last_month_offset in {1: 34, 3: 35, 4: 35, 6: 20, 9: 36}.items():
        for market in rng.sample(list(SHEET_HEADERS), 5):
            months = [
                _month_at_offset(last_month_offset - rng.choice([0, 0, 1]) - lag, rng)
                for lag in range(11, -1, -1)
            ]
            header = [
                "Keywords",
                "Average",
                *[f"Search Volume ({month} {year})" for month, year in months],
            ]
            header[rng.randrange(2, 13)] = rng.choice(
                [None, "Search Volume (Okt 2021)", "Search Volume (Jan 1899)"]
            )
            market_keywords = random.Random(market).sample(KEYWORDS, 22)
            count = 0 if (drop, market) in [(9, "007"), (3, "Hong Kong")] else num_rows
            cells = [
                [
                    rng.choice(market_keywords),
                    *rng.choices(VOLUMES, k=rng.choice([5, 13, 13, 15])),
                ]
                for _ in range(count)
            ]
            builder.file(
                drop, "primary", f"{market}.xlsx", header, cells, ["Cover", "Keywords"]
            )
            if rng.random() < 0.7:
                builder.secondary(
                    drop,
                    market,
                    [
                        (rng.choice(market_keywords), rng.choice(VOLUMES))
                        for _ in range(count)
                    ],
                )
        builder.file(
            drop,
            "secondary",
            "Lonely.xlsx",
            ["Narrow"],
            [["db", "gold card", None, None, "1"], []],
        )
        for feed, name in IGNORED_FILES:
            builder.file(drop, feed, name, None, [["gold card"] * 14], None)
    first_file_id = builder.rows["feed_files"][0]["file_id"]
    builder.rows["secondary_feed"].append(
        {"file_id": first_file_id, "row_no": 2, "cells": ["in", "the wrong table"]}
    )


def _add_invalid_drops(builder: Scenario) -> None:
    valid_header = primary_header("Mar 2023")
    invalid_files = {
        2: ("primary", "Hong Kong.xlsx", valid_header, [], ["keywords"]),
        5: ("primary", "Hong Kong.xlsx", valid_header[:13]),
        7: ("primary", "Hong Kong.xlsx", [None, *valid_header[1:]]),
        8: (
            "primary",
            "Hong Kong.xlsx",
            [*valid_header[:13], "Search Volume (Mar 23)"],
        ),
        10: ("primary", "No sheet.xlsx", valid_header),
        11: ("primary", "Unusable.xlsx", valid_header),
        12: ("secondary", "007.xlsx", SECONDARY_HEADER[:4]),
        13: ("secondary", "Lonely.xlsx", None, [], None),
        14: ("primary", "Hong Kong.xlsx", None, [], None),
    }
    for drop, file_args in invalid_files.items():
        builder.primary(drop, "007", [("gold card", 1), ("a", "1,5")], "Mar 2023").file(
            drop, *file_args
        )
    builder.file(15, "primary", "notes.txt", None, [], None)


def _add_history(builder: Scenario, rng: random.Random, series: list[dict]) -> None:
    for dimensions in series:
        keyword = dimensions["keywords"] and rng.choice([str.lower] * 5 + [str.upper])(
            dimensions["keywords"]
        )
        coverage_rate, anomaly_rate = rng.choice([(1, 0), (0.9, 0.1), (0.3, 0.3)])
        for offset in [
            offset for offset in range(35) if rng.random() < coverage_rate
        ] + rng.sample(range(35), 3):
            month, year = _month_at_offset(offset, rng)
            first_day = datetime(year, offset % 12 + 1, 1)
            row = dimensions | {
                "keywords": keyword,
                "month": month,
                "year": year,
                "date": rng.choice(
                    [first_day] * 5
                    + [first_day.replace(hour=23), datetime(1900, 1, 15), None]
                ),
                "search_volume": (
                    None
                    if rng.random() < anomaly_rate
                    else rng.choice([10, 20, 30, 30, 60, 90, 270, 0])
                ),
                "note": rng.choice([None, None, "by hand", "N/A"]),
            }
            if rng.random() < anomaly_rate:
                grouping_override = {
                    "keywords_grouping": rng.choice(
                        DIMENSION_VALUES["keywords_grouping"]
                    )
                }
                row |= rng.choice([{"search_volume": -40}, grouping_override])
            builder.rows["volume_history"].append(row)
    malformed_months = [
        (None, None),
        ("", 2021),
        ("Sept", 2021),
        ("10", 2021),
        ("Oct", 21),
        ("Oct", 10**12),
        ("Oct ", 2021),
    ]
    for month, year in malformed_months * 2:
        builder.history("Nord", "gold card", month, year, rng.choice([None, 5]))
    builder.history("Nord", "last", "Dec", 9999, 1).history(
        "Nord", "first", "jan", 1900, 1, bank="D"
    )
    rng.shuffle(builder.rows["volume_history"])
    for i, row in enumerate(builder.rows["volume_history"]):
        row["row_no"] = i * 3_000_000_000 - 7


def _random_dimensions(rng: random.Random) -> dict:
    return {
        name: rng.choice(
            KEYWORDS
            if name == "keywords"
            else DIMENSION_VALUES.get(name, ["x", "-", None])
        )
        for name in DIMS
    }


def _month_at_offset(offset: int, rng: random.Random) -> tuple[str, int]:
    """Return the (month name, year) ``offset`` months after January 2020, occasionally uppercasing the name."""
    return rng.choice([str] * 7 + [str.upper])(MONTHS[offset % 12]), 2020 + offset // 12
