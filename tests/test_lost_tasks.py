"""Tests that tasks that crash mid-write leave no partial files in the output."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext

import pixelferry as ferry
from pixelferry.storage import Folder
from tests.tables import read_files_recursively, hub, make_hub_row


@pytest.mark.parametrize("job", [ferry.prepare_datasets, ferry.export_bundles])
def test_output_is_unchanged_when_every_write_task_crashes_once(
    spark, tmp_path, monkeypatch, job
):
    rows = [make_hub_row(i, None if i % 3 else "a.jpg", label=0) for i in range(40)]
    input_hub = hub(
        spark,
        rows,
        {"dataset_id": "ann/cats", "label_key": "label", "class_names": ["x"]},
    )
    baseline_run = job(input_hub, str(tmp_path / "undisturbed"))

    original_create = Folder.create
    crash_marker = tmp_path / "deaths"

    @contextmanager
    def crash_on_first_attempt(folder, relative):
        with original_create(folder, relative) as sink:
            task_context = TaskContext.get()
            if task_context and task_context.attemptNumber() == 0:
                sink.write(b"half")
                crash_marker.touch()
                os._exit(1)
            yield sink

    monkeypatch.setattr(Folder, "create", crash_on_first_attempt)
    retried_run = job(input_hub, str(tmp_path / "disturbed"))

    assert crash_marker.exists()
    images = [
        read_files_recursively(Path(run.folder, "saved_images"))
        for run in (baseline_run, retried_run)
    ]
    assert images[0] == images[1] != {}
    assert b"half" not in read_files_recursively(retried_run.folder).values()
