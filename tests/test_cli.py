from pathlib import Path

import pytest

from termtide.cli import JOBS, main
from tests.compare import assert_rows_equal
from tests.scenario import Scenario


def test_job_prints_and_saves_result(spark, tmp_path, out, capsys):
    folder = (
        Scenario()
        .track("SG", "gold")
        .primary(1, "SG", [("Gold", 4711)])
        .write(tmp_path / "in")
    )
    main(
        [
            "refresh_history",
            folder,
            out,
            "--legacy-guards",
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert "4711" in capsys.readouterr().out
    for table_dir in (f"{out}/history", str(tmp_path / "saved")):
        assert_rows_equal(
            spark.read.parquet(table_dir), [("gold", 4711)], "keywords", "search_volume"
        )


def test_strict_mode_exits_with_validation_errors(spark, tmp_path, out):
    with pytest.raises(SystemExit, match="Atlantis.xlsx"):
        main(
            [
                "refresh_history",
                Scenario().primary(1, "Atlantis").write(tmp_path / "in"),
                out,
                "--strict",
            ]
        )


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    usage = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in JOBS if name not in usage or f"`{name}`" not in readme
    ] == []
