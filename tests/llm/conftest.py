"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from pixelferry.sinks import tables
from tests.compare import get_physical_plan


@pytest.fixture
def large_plans(configure):
    """Disable auto-broadcast and partition coalescing so small inputs get large-input plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of the intermediate tables materialized during the test."""
    plans, save_table = [], tables.save_table

    def save_table_spy(df, location):
        plans.append(get_physical_plan(df))
        return save_table(df, location)

    monkeypatch.setattr(tables, "save_table", save_table_spy)
    return plans
