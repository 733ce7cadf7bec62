"""Tests for physical plan properties that jobs need in order to scale to large tables."""

from __future__ import annotations

import re

import pytest

from modelyard.plans.jobs.health import job_runtime_by_tag
from modelyard.plans.jobs.settings import job_stats
from modelyard.plans.registry.projects import projects_list
from modelyard.plans.registry.reports import definitions_and_lookups_list
from modelyard.plans.tracking.experiments import experiment_summary
from modelyard.plans.tracking.run_analysis import experiment_best_run, metrics_plot_data
from modelyard.plans.tracking.searches import runs_filter, runs_top_k
from modelyard.plans.tracking.wide_models import (
    model_comparison,
    models_refresh,
    models_top_k,
)
from modelyard.plans.training.stored_lookups import stored_lookup_training_set
from modelyard.plans.training.training_sets import training_set
from tests.support import physical_plan, session_settings, watching_writes


@pytest.fixture
def plan_of(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda job: physical_plan(job(spark, sample_dir))


@pytest.mark.parametrize("job", [models_top_k, experiment_best_run])
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job))


def test_top_k_runs_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(runs_top_k)


@pytest.mark.parametrize("job", [projects_list, definitions_and_lookups_list])
def test_row_numbering_avoids_single_partition(plan_of, job):
    assert "SinglePartition" not in plan_of(job)


@pytest.mark.parametrize(
    "job, unread",
    [
        (experiment_summary, "metrics"),
        (job_stats, "tags"),
        (job_runtime_by_tag, "state"),
        (training_set, "account_note"),
    ],
)
def test_unused_fields_are_pruned(plan_of, job, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(job))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "job, pushed",
    [(runs_filter, "info.status,FINISHED"), (models_refresh, "experiment_id,")],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    plans = []
    with watching_writes(lambda df: plans.append(physical_plan(df))):
        plans.append(plan_of(job))
    scans = re.findall(
        r"FileScan.*(?:experiment_runs|logged_models)\.parquet.*", "\n".join(plans)
    )
    assert scans and all(f"EqualTo({pushed}" in scan for scan in scans)


@pytest.mark.parametrize(
    "job, shuffles", [(model_comparison, 0), (training_set, 0), (metrics_plot_data, 1)]
)
def test_reshaping_adds_no_shuffle(plan_of, job, shuffles):
    assert plan_of(job).count("Exchange hashpartitioning") == shuffles


def test_spine_is_shuffled_once_for_large_tables_with_same_join_key(
    plan_of, as_if_large
):
    assert (
        len(
            re.findall(
                r"SortMergeJoin .*_salt.* LeftOuter",
                plan_of(stored_lookup_training_set),
            )
        )
        == 1
    )
