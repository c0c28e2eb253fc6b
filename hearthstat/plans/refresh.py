"""Rebuild every tidy table, both marts and both feature tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthstat.operators.joins import union_all
from hearthstat.plans.directory.facilities import (
    DIRECTORY_TABLE,
    load_facility_directory,
)
from hearthstat.plans.directory.postal import POSTAL_TABLE, load_postal_codes
from hearthstat.plans.persons.features import person_features
from hearthstat.plans.reports import loaders
from hearthstat.plans.towns.features import town_features
from hearthstat.plans.towns.marts import county_mart, town_mart
from hearthstat.runtime import run_concurrently, new_scratch_path
from hearthstat.workspace import Workspace


class Step(NamedTuple):
    """A job with its output table, its direct raw inputs and the upstream loaders it depends on."""

    job: Callable[[SparkSession, str, str], DataFrame]
    table: str
    inputs: tuple[str, ...]
    after: tuple[Step, ...] = ()

    @property
    def name(self) -> str:
        """The job's name."""
        return self.job.__name__


_BUDGET_STEP = Step(
    loaders.load_household_budget, "family_income_exp", ("report_cells",)
)
_FERTILITY_STEP = Step(loaders.load_fertility, "fertility_rate", ("report_cells",))
_OWNERSHIP_STEP = Step(
    loaders.load_home_ownership, "home_ownership_rate", ("report_cells",)
)
_HOUSING_STEP = Step(
    loaders.load_housing_burden, "house_burden_data", ("housing_files",)
)
_KINDERGARTEN_STEP = Step(
    loaders.load_kindergarten, "kindergarten_data", ("report_cells",)
)
_LABOR_STEP = Step(
    loaders.load_labor_force, "labor_force_participation_rate", ("report_cells",)
)
_POSTAL_STEP = Step(load_postal_codes, POSTAL_TABLE, ("postal_files",))
_AREA_INPUTS = ("demographic", "unemployment_rate", "childcare_centers")

REFRESH_STEPS = (
    _BUDGET_STEP,
    _FERTILITY_STEP,
    _OWNERSHIP_STEP,
    _HOUSING_STEP,
    _KINDERGARTEN_STEP,
    _LABOR_STEP,
    _POSTAL_STEP,
    Step(
        load_facility_directory, DIRECTORY_TABLE, ("directory_pages",), (_POSTAL_STEP,)
    ),
    Step(town_mart, "town_mart", ("demographic",), (_POSTAL_STEP,)),
    Step(
        county_mart,
        "county_mart",
        _AREA_INPUTS,
        (
            _BUDGET_STEP,
            _FERTILITY_STEP,
            _OWNERSHIP_STEP,
            _HOUSING_STEP,
            _KINDERGARTEN_STEP,
            _LABOR_STEP,
        ),
    ),
    Step(
        town_features,
        "town_features",
        _AREA_INPUTS,
        (_BUDGET_STEP, _OWNERSHIP_STEP, _HOUSING_STEP, _KINDERGARTEN_STEP, _LABOR_STEP),
    ),
    Step(
        person_features,
        "person_features",
        ("simulation", *_AREA_INPUTS),
        (_HOUSING_STEP, _KINDERGARTEN_STEP, _LABOR_STEP),
    ),
)


def refresh_all_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    jobs: Sequence[str] = (),
    force: bool = False,
) -> DataFrame:
    """Run the named ``jobs`` (all twelve by default) after their upstream loaders and return their row counts.

    Once a job has written all its outputs, a completion marker records the fingerprint of its input files.
    Later runs skip the job while that fingerprint is unchanged, unless ``force`` is set. A restart therefore
    reruns only unfinished jobs, and new input reruns only the jobs that depend on it.
    """
    if unknown_jobs := set(jobs) - {step.name for step in REFRESH_STEPS}:
        raise ValueError(f"unknown jobs: {', '.join(sorted(unknown_jobs))}")
    workspace = Workspace(spark, data_dir, output_dir or new_scratch_path(spark))
    selected_steps = [step for step in REFRESH_STEPS if not jobs or step.name in jobs]
    required_steps = [
        step
        for step in REFRESH_STEPS
        if step in selected_steps
        or any(step in downstream.after for downstream in selected_steps)
    ]
    table_fingerprints = {
        table: workspace.fingerprint(table)
        for table in {table for step in required_steps for table in step.inputs}
    }

    def run_step(step: Step) -> None:
        input_fingerprints = [
            table_fingerprints[table]
            for source in (step, *step.after)
            for table in source.inputs
        ]
        fingerprint = hashlib.sha256(repr(input_fingerprints).encode()).hexdigest()
        if force or workspace.store.note(f"finished/{step.name}") != fingerprint:
            step.job(spark, data_dir, workspace.output_dir)
            workspace.store.set_note(f"finished/{step.name}", fingerprint)

    run_concurrently(
        spark, [partial(run_step, step) for step in required_steps if not step.after]
    )
    run_concurrently(
        spark, [partial(run_step, step) for step in required_steps if step.after]
    )
    return union_all(
        workspace.store.read(step.table).selectExpr(
            f"'{step.name}' AS job", "count(*) AS row_count"
        )
        for step in selected_steps
    )
