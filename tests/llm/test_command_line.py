"""Test the command-line interface for the corpus operators."""

import pytest

from payops.llm.__main__ import COMMANDS, main
from payops.llm.queries import read_table


def test_every_operator_has_help(capsys):
    for query in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([query.__name__, "--help"])
        assert query.__name__ in capsys.readouterr().out


def test_writes_result_and_archives(spark, sample, tmp_path):
    result_path = str(tmp_path / "records")
    archive_dir = tmp_path / "archives"
    main(["archived_pages", str(sample), result_path, "--output", str(archive_dir)])
    assert (
        spark.read.parquet(result_path).count()
        == read_table(spark, str(sample), "pages").count()
    )
    assert list(archive_dir.glob("*.warc.gz"))
