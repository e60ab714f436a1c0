"""Tests for the journal of volume changes in a history, and for using it to roll back a drop."""

import random

import pytest

from termtide.plans import queries, refresh, steps
from termtide.plans.undo import undo_load
from termtide.sinks.step_log import StepLog
from tests.compare import rows_of
from tests.scenario import Scenario

VOLUME_COLUMNS = ("keywords", "month", "search_volume")
# (earlier month, reporting month) per drop and market. Both markets share a country, so their keys overlap.
MONTHS_BY_DROP = {
    1: {"SG": ("Oct", "Nov")},
    2: {"HK": ("Sep", "OCT"), "SG": ("Oct", "Nov")},
    3: {"HK": ("Nov", "Dec"), "SG": ("Sep", "Dec")},
    4: {"HK": ("Oct", "Nov"), "SG": ("Oct", "Nov")},
}
KEYWORDS_BY_MARKET = {
    "HK": [f"k{i}" for i in range(60)],
    "SG": [f"k{i}" for i in range(30, 90)],
}


class ReferenceHistory:
    """Reference model that generates random drops and applies the write rules to a dict, one record at a time."""

    def __init__(self):
        rng = random.Random(5)
        self.scenario = Scenario()
        self.files = {}
        self.sheet = {
            (keyword, rng.choice(["Oct", "Nov"])): rng.choice([None, 1])
            for keyword in KEYWORDS_BY_MARKET["SG"][::3]
        }
        for (keyword, month), volume in self.sheet.items():
            self.scenario.history("X", keyword, month, 2021, volume)
        for market, keywords in KEYWORDS_BY_MARKET.items():
            self.scenario.track(market, *keywords, country="X")
        for drop_id, market, months in (
            (drop_id, *file)
            for drop_id, files in MONTHS_BY_DROP.items()
            for file in files.items()
        ):
            rows = [
                (keyword, *rng.choices([None, 1, 2, 3], k=2))
                for keyword in KEYWORDS_BY_MARKET[market]
            ]
            self.scenario.two_months(
                drop_id, market, rows, [f"{month} 2021" for month in months]
            )
            self.files[drop_id, market] = months, rows

    def after(self, operations: list[tuple[str, list[int]]]) -> list[tuple]:
        state = dict(self.sheet)
        for action, drop_ids in operations:
            files = sorted(
                (file for file in self.files if file[0] in drop_ids),
                reverse=action != "restate",
            )
            for file in (
                sorted(files, key=lambda file: file[0]) if action == "load" else files
            ):
                (earlier_month, month), rows = self.files[file]
                for keyword, earlier_volume, volume in rows:
                    if action == "load":
                        state.setdefault((keyword, month), volume)
                    elif action == "restate":
                        state[keyword, month] = volume or state.get((keyword, month))
                    elif (
                        earlier_volume
                        and not {
                            (keyword, earlier_month),
                            (keyword, earlier_month.upper()),
                        }
                        & state.keys()
                    ):
                        state[keyword, earlier_month] = earlier_volume
        return [(*key, volume) for key, volume in state.items()]


@pytest.fixture(scope="module")
def plain() -> ReferenceHistory:
    return ReferenceHistory()


def twice_corrected_scenario(drop_ids=(1, 2, 3)) -> Scenario:
    scenario = (
        Scenario()
        .track("SG", "gold", "plan")
        .history("SG", "plan", "Nov", 2021, 1, note="seen")
    )
    rows_by_drop = {
        1: [("gold", 4, 5)],
        2: [("plan", None, 2), ("Gold", 4, 5)],
        3: [("gold", 999, 999), ("plan", 999, 999)],
    }
    for drop_id in drop_ids:
        scenario.two_months(drop_id, "SG", rows_by_drop[drop_id])
    return scenario.secondary(2, "SG", [("gold", 6)])


VERSION_COLUMNS = (
    "keywords",
    "month",
    "version",
    "action",
    "search_volume",
    "drop_id",
    "feed",
    "feed_row_no",
    "next_drop_id",
)
EXPECTED_WITHOUT_THIRD_DROP = [
    ("gold", "Oct", 4),
    ("gold", "Nov", 6),
    ("plan", "Nov", 2),
]


def test_repeated_step_reuses_number_unless_it_overrides_later_step(spark, out):
    log = StepLog(spark, out)
    assert [
        log.once("load", [2, 1]),
        log.latest("restate", [1]),
        log.latest("restate", [1]),
    ] == [1, 2, 2]
    assert [
        log.latest("edit"),
        log.once("load", [1, 2]),
        log.latest("restate", [1]),
    ] == [3, 1, 4]
    log.once("undo", [2])
    assert StepLog(spark, out).undone() == [2]
