import pandas as pd
import pytest

from tabsift.__main__ import main
from tabsift.catalog import jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert jobs().keys() <= set(capsys.readouterr().out.split())


def test_runs_job_with_cli_arguments(spark, data_dir, tmp_path):
    path_args = [
        "--data-dir",
        data_dir,
        "--out-dir",
        f"{tmp_path}/out",
        "--result",
        f"{tmp_path}/result",
    ]
    main(["cut_bins", *path_args, "--age-bins", "0", "5", "50.5"])
    assert set(pd.read_parquet(tmp_path / "result").age_bin) == {"(5, 50.5]", None}
    counts = (
        pd.read_parquet(tmp_path / "out/age_bin_counts").set_index("bin_label").n_values
    )
    assert counts["(0, 5]"] == 0 < counts["(5, 50.5]"]
