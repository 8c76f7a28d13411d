import json

import pytest

from shelfcast.cli import JOBS, main


@pytest.mark.parametrize("command", [[], *([name] for name in JOBS)], ids=str)
def test_every_job_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0
    assert "usage: shelfcast" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, five_day_shop, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "top_k_hit_rate",
                five_day_shop,
                "--list-sizes",
                "2",
                "9",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert set(spark.read.parquet(output_path).select("k", "listed").collect()) == {
        (2, 2),
        (9, 3),
    }


def test_accepts_layout_and_rule_as_strings(spark, awkward_shop, capsys):
    layout = json.dumps({"products": "products", "product_id": "product_id"})
    options = [
        "--layout",
        layout,
        "--rule",
        "0.125",
        "--horizon-days",
        "1",
        "--show",
        "3",
    ]
    assert main(["custom_scorer_forecast", awkward_shop, *options]) == 0
    assert capsys.readouterr().out.count("|0.125 ") == 3
