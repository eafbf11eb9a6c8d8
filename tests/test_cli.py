"""Test the command-line interface and settings validation."""

import pytest

from nextclose import Boosting, Study
from nextclose.cli import main
from nextclose.plans.scans import scan_bars


@pytest.mark.parametrize(
    "option", ["colour=red", "study.start=soon", "study.train_fraction=1"]
)
def test_invalid_options_are_rejected_before_spark_starts(option, capsys):
    with pytest.raises(SystemExit):
        main(["target_range", "--data", "nowhere", "--set", option])
    assert option.split("=")[0].split(".")[-1] in capsys.readouterr().err


def test_result_is_printed_and_written_to_parquet(spark, rough_dir, tmp_path, capsys):
    main(["target_range", "--data", rough_dir, "--output", str(tmp_path)])
    assert "^MAIN" in capsys.readouterr().out
    assert not spark.read.parquet(str(tmp_path / "target_range")).isEmpty()


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="GDP"):
        Study(macro_series=("FedFunds", "CPI", "Unemployment"))
    with pytest.raises(ValueError):
        Boosting(row_fraction=0)
