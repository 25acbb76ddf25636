import pytest

from fundspark.cli import main
from fundspark.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, tiny_dir, tmp_path, capsys):
    aggregation_args = ["--measures", '["total_transactions"]', "--by", '["year"]']
    filter_args = ["--where", '{"year": [2023, 2024]}']
    main(
        [
            "kpi_cards",
            tiny_dir,
            *aggregation_args,
            *filter_args,
            "--save",
            f"{tmp_path}/cards",
        ]
    )
    assert "total_transactions" in capsys.readouterr().out
    assert {row.year for row in spark.read.parquet(f"{tmp_path}/cards").collect()} == {
        2023,
        2024,
    }


def test_missing_input_exits_with_clear_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds no nav_history"):
        main(["max_drawdown", str(tmp_path)])
