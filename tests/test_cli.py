"""Tests for the command-line interface."""

from __future__ import annotations

import zipfile

import pyarrow.parquet as pq
import pytest

from pixelferry import cli


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_query(query_name, *options):
        cli.main(
            [query_name, awkward_dir, "--result", str(tmp_path / query_name), *options]
        )
        return pq.read_table(tmp_path / query_name).to_pydict()

    return run_query


def test_options_are_passed_to_query(run):
    assert sorted(run("sample_annotations", "--size", "3", "--seed", "5")["draw"]) == [
        1,
        2,
        3,
    ]
    assert set(run("rows_at_position", "--requested", "2", "-2")["requested"]) == {
        2,
        -2,
    }
    assert run("search_catalog_batch", "--searches", "absent,", ",ANN/ZERO")[
        "search_no"
    ] == [2]
    changes = run("catalog_snapshot_upsert", "--cutoff", "2030-01-01")
    assert set(changes["change_kind"]) == {"untouched"}


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "merge_duplicate_groups" in capsys.readouterr().out


def test_build_codec_writes_jar(tmp_path):
    cli.main(["build_codec", str(tmp_path / "codec.jar")])
    assert (
        "pixelferry/codec/Decoder.class"
        in zipfile.ZipFile(tmp_path / "codec.jar").namelist()
    )
