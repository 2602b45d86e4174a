import inspect
from pathlib import Path

import pytest

from amparo.cli import COMMANDS, build_parser, main
from amparo.jobs import JOBS
from amparo.plans.feed.sql import INCIDENT_FEED
from amparo.sources.outputs import Output
from tests.support.tables import to_multiset, collect_sql_rows


def test_job_runs_with_cli_options(spark, small_dir, out, capsys):
    main(
        [
            "feed_page_with_total",
            "--data",
            small_dir,
            "--page",
            "3",
            "--result-dir",
            out,
        ]
    )
    result_df = Output(spark, out).latest().read("result").drop("total_count")
    assert to_multiset(result_df) == to_multiset(
        sorted(collect_sql_rows(INCIDENT_FEED, small_dir))[10:15]
    )
    assert "total_count" in capsys.readouterr().out


def test_create_registry_does_not_require_data_dir(spark, out):
    main(["create_registry", "--output-dir", out, "--show", "0"])
    assert Output(spark, out).latest().tables.keys() == {
        "ongs",
        "incidents",
        "incident_counter",
    }


def test_every_job_accepts_its_parsed_options():
    parser = build_parser()
    for name, job in JOBS.items():
        signature = inspect.signature(job)
        output_args = (
            ["--output-dir", "out"] if "output_dir" in signature.parameters else []
        )
        options = vars(parser.parse_args([name, "--data", "tables", *output_args]))
        forwarded_options = options.keys() - {"job", "result_dir", "show"}
        assert forwarded_options == signature.parameters.keys() - {"spark"}


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []
