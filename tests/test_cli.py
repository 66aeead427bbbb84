"""Test the command-line interface."""

from pathlib import Path

import pytest

from payops.cli import parse_arguments
from payops.jobs import get_all_jobs
from payops.session import TUNING_CONFIG, build_session
from tests.compare import values


def test_every_job_has_help_and_is_in_the_readme(capsys):
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    for job_name in get_all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parse_arguments([job_name, "--help"])
        assert job_name in capsys.readouterr().out
        assert f"`{job_name}`" in readme


def test_deployment_config_overrides_tuning_defaults(spark):
    config_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    spark.conf.set(config_key, "7")
    assert build_session().conf.get(config_key) == "7"
    spark.conf.unset(config_key)
    assert build_session().conf.get(config_key) == TUNING_CONFIG[config_key]
