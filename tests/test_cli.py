"""Tests for the command-line interface."""

import pytest

from featureloom.cli import discover_jobs, main
from featureloom.functions.times import now
from tests.support import assert_same_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_parsed_using_job_parameter_types(spark, awkward_dir, tmp_path):
    job = "serve_point_in_time_vectors"
    result_path = str(tmp_path / "result")
    options = [
        "--as-of",
        "2026-01-01",
        "--entity-id",
        "walk-in",
        "--features",
        "constant",
    ]
    main([job, str(awkward_dir), *options, "--result", result_path])
    assert_same_rows(spark.read.parquet(result_path), [("walk-in", 0.1)])


def test_verify_succeeds_after_build(spark, awkward_dir, folder, capsys):
    main(
        [
            "build_feature_store",
            str(awkward_dir),
            "--output",
            folder.path,
            "--drop-existing",
        ]
    )
    capsys.readouterr()
    main(["verify", folder.path])
    assert capsys.readouterr().out.count("|true") == 10


def test_verify_does_not_create_missing_namespace(spark, awkward_dir, folder, capsys):
    main(["build_feature_store", str(awkward_dir), "--output", folder.path])
    main(["verify", folder.path, "--namespace", "never_made"])
    assert "true" not in capsys.readouterr().out and not spark.catalog.databaseExists(
        "never_made"
    )
    main(["attach", folder.path, "--namespace", "never_made"])
    assert "false" not in capsys.readouterr().out
    main(["drop", folder.path, "--namespace", "never_made"])
    assert not spark.catalog.databaseExists("never_made")


def test_run_timestamp_defaults_to_current_time(spark, awkward_dir, tmp_path):
    start = now()
    result_path = str(tmp_path / "result")
    main(["snapshots_to_feature_log", str(awkward_dir), "--result", result_path])
    assert start <= spark.read.parquet(result_path).first().created_at <= now()
