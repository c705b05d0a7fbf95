from datetime import date

import pytest

from cyclefloor import Inputs, plans
from cyclefloor.errors import InputError
from tests.support import assert_same_rows, read_stored

# Synthetic data with errors typical of a manually edited file.
HAND_EDITED_CSV = """\
tlb,note,country,x_multiplier_choice
,first try,north,1
2001Q2,second try,north,0.5
,,"south, ""outer""\",2
,typo,east,1.o
2001-Q2,,west,1
,no name,,1
,, north,1
"""


def test_load_parameters_numbers_validates_and_quarantines_lines(
    spark, tmp_path, out_dir
):
    (tmp_path / "country_parameters.csv").write_text(HAND_EDITED_CSV)
    assert_same_rows(
        plans.load_parameters(spark, str(tmp_path), out_dir),
        [
            ("north", 0.5, "2001Q2", date(2001, 4, 1), "valid", 2, 2),
            ('south, "outer"', 2.0, None, None, "valid", 3, 1),
            ("east", None, None, None, "bad_multiplier", 4, 1),
            ("west", 1.0, None, None, "bad_bound", 5, 1),
            (" north", 1.0, None, None, "valid", 7, 1),
        ],
    )
    assert_same_rows(
        read_stored(spark, f"{out_dir}/quarantine/parameter_lines").select(
            "line_no", "issue"
        ),
        [(1, "overridden"), (4, "bad_multiplier"), (5, "bad_bound"), (6, "nameless")],
    )


def test_later_file_overrides_earlier_file(spark, tmp_path):
    parameters_dir = tmp_path / "country_parameters.csv"
    parameters_dir.mkdir()
    (parameters_dir / "2_overrides.csv").write_text(
        "country,x_multiplier_choice,tlb\nb,3,\n"
    )
    (parameters_dir / "1_defaults.csv").write_text(
        "country,x_multiplier_choice,tlb\r\na,1,\r\nb,1\r\n"
    )
    parameters_df = plans.load_parameters(spark, str(tmp_path))
    assert_same_rows(
        parameters_df.select("country", "multiplier", "status", "line_no"),
        [("a", 1.0, "valid", 1), ("b", 3.0, "valid", 3)],
    )


def test_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "country_parameters.csv").write_text(
        "country,multiplier,tlb\nnorth,1,\n"
    )
    with pytest.raises(InputError, match="lacks x_multiplier_choice"):
        plans.load_parameters(spark, str(tmp_path))


def test_unknown_table_name_raises(spark, tmp_path):
    with pytest.raises(InputError, match="parameters"):
        Inputs(spark, str(tmp_path), parameters="elsewhere")


def test_proposed_parameters_can_be_loaded_as_input(spark, awkward_dir, out_dir):
    calibration_df = plans.calibrate_multipliers(spark, awkward_dir, out_dir)
    best_multipliers = dict(
        calibration_df.select("country", "best_multiplier").collect()
    )
    current_rows = (
        plans.load_parameters(spark, awkward_dir).filter("status = 'valid'").collect()
    )
    proposed_df = plans.load_parameters(
        spark,
        Inputs(
            spark, awkward_dir, country_parameters=f"{out_dir}/proposed_parameters.csv"
        ),
    )
    assert_same_rows(
        proposed_df.select("country", "multiplier", "start_quarter"),
        [
            (name, best_multipliers.get(name, multiplier), start)
            for name, multiplier, start, *_ in current_rows
        ],
    )
