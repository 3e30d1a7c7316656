"""Test the CLI and the job registry."""

from pathlib import Path

import pytest

from marketgauge.cli import main
from marketgauge.jobs import JOBS
from marketgauge.sources.tables import output_table


def test_every_job_is_listed_and_documented_in_readme(capsys):
    main(["list"])
    listing = capsys.readouterr().out.split()
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [
        name for name in JOBS if name not in listing or f"`{name}`" not in readme
    ] == []


def test_options_are_passed_to_job(spark, tiny_dir, tmp_path):
    path_args = ["--source", tiny_dir, "--output", str(tmp_path)]
    main(
        [
            "run",
            "customer_scores",
            *path_args,
            "--option",
            'card={"weights": [1, 0, 0]}',
        ]
    )
    scores = output_table(spark, str(tmp_path), "customer_scores").read().collect()
    assert scores
    assert all(row.customer_value_score == row.recency_score for row in scores)


def test_report_is_written_and_supersedes_previous_version(
    spark, tiny_dir, tmp_path, capsys
):
    for _ in range(2):
        main(
            [
                "run",
                "payment_reconciliation",
                "--source",
                tiny_dir,
                "--output",
                str(tmp_path),
            ]
        )
    capsys.readouterr()
    main(["superseded", str(tmp_path)])
    first_version, _ = sorted(tmp_path.glob("payment_reconciliation/version=*"))
    assert capsys.readouterr().out.split() == [str(first_version)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["core_orders_upsert"], "needs --output"),
        (["seller_scores", "--option", "colour=1"], "has no option 'colour'"),
        (["seller_scores", "--option", 'card={"weights": [1, 1, 1, 1]}'], "sum to 1"),
        (["stream_daily_orders", "--option", 'pace={"speed": 1}'], "option pace"),
    ],
)
def test_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--source", "nowhere"])
    assert complaint in capsys.readouterr().err
