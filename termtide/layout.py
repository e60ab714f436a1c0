"""Vendor sheet layout configuration. Pass a custom ``Layout`` when an export format changes."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Cell values that are treated as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Supported volume data types. WHOLE is exact; FRACTIONAL accepts any decimal number.
WHOLE, FRACTIONAL = "bigint", "double"

# Older histories populated these two catalog columns only if the sheet also had the mapped header.
LEGACY_GUARDS = {
    "English Full Segment Name": "English Full Segment Specific Name",
    "Local Full Segment Specific Name": "Local Full Segment Name",
}


@dataclass(frozen=True)
class Layout:
    """Parsing options for vendor sheets. All positions and offsets are zero-based.

    In the primary feed, prior months run from ``first_earlier_volume`` up to the current month at
    ``primary_volume``. The offsets index into a header such as ``Search Volume (Nov 2024)``.
    ``guards`` maps a catalog header to another header that must be present, or the column is ignored.
    ``volume_type`` is ``WHOLE`` or ``FRACTIONAL``; numbers that don't fit the type are quarantined as malformed.
    """

    primary_keyword: int = 0
    first_earlier_volume: int = 2
    primary_volume: int = 13
    secondary_keyword: int = 1
    secondary_volume: int = 4
    month_offset: int = 15
    year_offset: int = 19
    missing_words: tuple[str, ...] = NULL_MARKERS
    guards: Mapping[str, str] = field(default_factory=dict)
    volume_type: str = WHOLE

    def __post_init__(self):
        if self.volume_type not in (WHOLE, FRACTIONAL):
            raise ValueError(
                f"Volumes are {WHOLE} or {FRACTIONAL}, not {self.volume_type}."
            )


STANDARD_LAYOUT = Layout()
LEGACY_LAYOUT = Layout(guards=LEGACY_GUARDS)
