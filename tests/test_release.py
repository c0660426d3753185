"""Tests for the release job, which has a single entry point and can resume from any stage."""

import pytest

from boomerang.errors import ChangedInputError, MissingInputError
from boomerang.operators.features import PRODUCTION_FEATURES, feature_rows
from boomerang.plans import steps
from boomerang.plans.training import jobs
from boomerang.plans.training.jobs import rebuild_release
from boomerang.sources import artifacts
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    configured,
    run_crosscheck,
    collect_records,
    read_sample_rows,
    write_tables,
)


def test_missing_input_raises_before_any_write(spark, tmp_path):
    with pytest.raises(MissingInputError, match="expected_keys"):
        rebuild_release(
            spark,
            write_tables(tmp_path / "data", expected_keys=None),
            tmp_path / "release",
        )
    assert not (tmp_path / "release").exists()


def test_interrupted_release_does_not_resume_with_changed_inputs(
    spark, tmp_path, monkeypatch
):
    def crash(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(Workspace, "write", crash)
    with pytest.raises(InterruptedError):
        rebuild_release(spark, write_tables(tmp_path / "data"), tmp_path / "release")
    changed_dir = write_tables(
        tmp_path / "data", labelled_orders=read_sample_rows("labelled_orders")[1:]
    )
    with pytest.raises(ChangedInputError, match="labelled_orders has changed"):
        rebuild_release(spark, changed_dir, tmp_path / "release")


def test_release_recovers_from_crash_at_every_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    release_dir = tmp_path / "new" / "release"
    original_write = Workspace.write
    pending_crashes = {
        "labelled_features",
        "reason_stats",
        "model",
        "predictions",
        "decisions",
    }

    def crash_mid_write(workspace, name, df, *args, **kwargs):
        if name not in pending_crashes:
            return original_write(workspace, name, df, *args, **kwargs)
        pending_crashes.remove(name)
        (release_dir / name / "v1").mkdir(parents=True)
        (release_dir / name / "v1" / "part-0").write_text(
            "a half-written file, made up for the test"
        )
        raise InterruptedError(name)

    monkeypatch.setattr(Workspace, "write", crash_mid_write)
    while pending_crashes:
        with pytest.raises(InterruptedError):
            rebuild_release(spark, sample_dir, release_dir)
    decisions = rebuild_release(spark, sample_dir, release_dir)

    workspace = Workspace(spark, release_dir)
    assert workspace.children("unlabelled_features") == ["v1"] and workspace.children(
        "model"
    ) == ["v1", "v2"]
    assert_same_rows(
        decisions.select("order_id", "score"), workspace.read("predictions")
    )

    deployed_dir = write_tables(
        tmp_path / "deployed", model_terms=collect_records(workspace.read("model"))
    )
    for query_name in ("score_orders", "listed_reason_groups"):
        expected = run_crosscheck(query_name, deployed_dir)
        common_columns = [
            column for column in expected.column_names if column in decisions.columns
        ]
        assert_same_rows(
            decisions.select(common_columns), expected.select(common_columns)
        )


def test_save_features_splits_single_large_partition(
    spark, sample_dir, tmp_path, monkeypatch
):
    prepared = steps.prepare_dataset(Tables(spark, sample_dir), "labelled").coalesce(1)
    partition_counts = []

    def feature_rows_spy(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return feature_rows(df)

    monkeypatch.setattr(artifacts, "feature_rows", feature_rows_spy)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        stored = artifacts.save_features(
            Workspace(spark, tmp_path), "labelled", prepared
        )
    assert partition_counts[0] > 1
    assert_same_rows(stored, feature_rows(prepared))


def test_compare_releases_materializes_all_training_rows_with_only_required_columns(
    spark, sample_dir, monkeypatch
):
    fit_inputs, original_fit = [], jobs.fit_logistic
    monkeypatch.setattr(
        jobs,
        "fit_logistic",
        lambda df, features: fit_inputs.append(df) or original_fit(df, features),
    )
    assert jobs.compare_releases(spark, sample_dir).count() == 16
    labelled = steps.labelled_features(Tables(spark, sample_dir))
    expected = labelled.select("order_placed_at", *PRODUCTION_FEATURES, "returned")
    assert_same_rows(spark.read.parquet(*fit_inputs[0].inputFiles()), expected)
