"""Check that streaming jobs match their batch definitions regardless of arrival order or restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthstat.sources.inputs import SCHEMAS
from hearthstat.sources.store import TableStore
from hearthstat.sql_definitions import build_standalone_sql
from hearthstat.streaming import report_merge
from hearthstat.streaming.facility_directory import stream_facility_directory
from hearthstat.streaming.person_scores import stream_person_scores
from hearthstat.streaming.report_merge import stream_report_merge
from hearthstat.streaming.town_totals import stream_town_totals
from tests.pages import make_facility_html, make_page_row
from tests.support import assert_same_rows, get_physical_plan, run_sql, to_sorted_tuples
from tests.workbooks import make_area_names, labor, make_reissue_rows

STREAMS = {
    "town_totals": (stream_town_totals, "demographic"),
    "streamed_person_scores": (stream_person_scores, "simulation"),
    "current_directory": (stream_facility_directory, "directory_pages"),
    "latest_report_figures": (stream_report_merge, "report_reissues"),
}


@pytest.mark.parametrize("definition", STREAMS)
def test_stream_matches_sql_with_out_of_order_input_and_batch_replay(
    spark, tiny_dir, tmp_path, definition
):
    job, source = STREAMS[definition]
    data_dir = shutil.copytree(
        tiny_dir, tmp_path / "data", ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    data_dir.chmod(0o755)
    (data_dir / f"{source}.parquet").mkdir()
    source_table = pq.read_table(Path(tiny_dir, f"{source}.parquet"))
    batch_indices = np.array_split(
        np.random.default_rng(12).permutation(len(source_table)), 2
    )
    if source in ("simulation", "report_reissues"):
        batch_indices[1] = np.concatenate([batch_indices[1], batch_indices[0][::2]])
    output_dir = tmp_path / "output"

    pq.write_table(
        source_table.take(batch_indices[0]),
        data_dir / f"{source}.parquet" / "0.parquet",
    )
    job(spark, str(data_dir), str(output_dir))
    # Delete the commit log entry to simulate a crash right after the batch was written.
    for commit_file in output_dir.glob("streams/*/commits/*0*"):
        commit_file.unlink()
    pq.write_table(
        source_table.take(batch_indices[1]),
        data_dir / f"{source}.parquet" / "1.parquet",
    )
    assert_same_rows(
        job(spark, str(data_dir), str(output_dir)),
        run_sql(build_standalone_sql(definition), tiny_dir),
    )
    assert "RocksDB" in next(output_dir.glob("streams/*/offsets/1")).read_text()
    assert any(output_dir.glob("streams/*/state")) == (
        source in ("demographic", "simulation")
    )


def test_falls_back_to_previous_workbook_when_late_cells_fail_validation(
    spark, table, inputs, tmp_path
):
    original_cells = make_reissue_rows(
        1, 1, labor(108, "marital", make_area_names(25), rate="51")
    )
    reissued_cells = make_reissue_rows(
        2, 2, labor(108, "marital", ["新區", *make_area_names(25)], rate="52")
    )
    data_dir = inputs(report_reissues=original_cells + reissued_cells[:-13])
    assert (
        stream_report_merge(spark, data_dir, str(tmp_path))
        .filter("workbook_id = 2")
        .count()
        == 25 * 12
    )

    table(SCHEMAS["report_reissues"], reissued_cells[-13:]).write.mode(
        "append"
    ).parquet(f"{data_dir}/report_reissues.parquet")
    result_df = stream_report_merge(spark, data_dir, str(tmp_path))
    assert to_sorted_tuples(result_df.groupBy("workbook_id", "figure").count()) == [
        (1, 51.0, 25 * 12)
    ]
    rejected_df = TableStore(spark, str(tmp_path)).read(
        "rejected/latest_report_figures"
    )
    assert to_sorted_tuples(rejected_df.select("workbook_id", "found")) == [(2, "26")]


def test_cached_cells_are_stored_validated_and_tidied_without_shuffle(
    spark, table, tmp_path, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(get_physical_plan(df).partition("InMemoryRelation")[0])
        return df

    store = TableStore(spark, str(tmp_path))
    original_append = store.append
    original_tidy = report_merge.tidy_figures
    original_check = report_merge.check_reissues
    monkeypatch.setattr(
        store,
        "append",
        lambda name, df, batch_no: original_append(name, capture_plan(df), batch_no),
    )
    monkeypatch.setattr(
        report_merge,
        "tidy_figures",
        lambda cells_df, **options: capture_plan(original_tidy(cells_df, **options)),
    )
    monkeypatch.setattr(
        report_merge,
        "check_reissues",
        lambda cells_df: capture_plan(original_check(cells_df)),
    )
    cells = make_reissue_rows(1, 1, labor(108, "marital", make_area_names(25)))
    for batch_no in (0, 1):
        report_merge.apply_cells(
            store, table(SCHEMAS["report_reissues"], cells[batch_no::2]), batch_no
        )
    assert len(plans) == 6 and not any("Exchange" in plan for plan in plans)
    assert store.read("latest_report_figures").count() == 25 * 12


@pytest.mark.parametrize("cells_per_task", [500, 5000], ids=["crowded", "even"])
def test_merge_handles_duplicate_invalid_and_null_id_workbooks(
    spark, inputs, tmp_path, monkeypatch, cells_per_task
):
    monkeypatch.setattr(report_merge, "CELLS_PER_TASK", cells_per_task)
    duplicate_cells = make_reissue_rows(
        1, 1, labor(108, "marital", make_area_names(25))
    )
    invalid_cells = make_reissue_rows(2, 2, labor(108, "marital", make_area_names(24)))
    null_id_cells = make_reissue_rows(
        None, 3, labor(107, "marital", make_area_names(25))
    )
    latest_df = stream_report_merge(
        spark,
        inputs(report_reissues=duplicate_cells * 5 + invalid_cells + null_id_cells),
        str(tmp_path),
    )
    assert to_sorted_tuples(latest_df.groupBy("workbook_id").count()) == [
        (None, 25 * 12),
        (1, 25 * 12),
    ]

    store = TableStore(spark, str(tmp_path))
    assert store.read("reissued_cells").count() == len(
        duplicate_cells + invalid_cells + null_id_cells
    )
    assert to_sorted_tuples(
        store.read("reissued_figures").groupBy("workbook_id").count()
    ) == [(None, 1), (1, 25 * 12), (2, 1)]
    assert to_sorted_tuples(
        store.read("rejected/latest_report_figures").select("workbook_id", "found")
    ) == [(2, "24")]


def test_empty_input_yields_no_figures(spark, inputs):
    assert stream_report_merge(spark, inputs(report_reissues=[])).isEmpty()


def test_directory_keeps_latest_usable_page_per_url(spark, table, inputs, tmp_path):
    data_dir = inputs(
        directory_pages=[
            make_page_row(
                1,
                make_facility_html(0, name="old")
                + make_facility_html(1, name="closed"),
                day=2,
            )
        ]
    )
    assert stream_facility_directory(spark, data_dir, str(tmp_path)).count() == 2
    for page_row in (
        make_page_row(2, make_facility_html(0, name="new"), day=3),
        make_page_row(3, make_facility_html(0), day=1),
        make_page_row(4, "busy", day=9),
    ):
        table(SCHEMAS["directory_pages"], [page_row]).write.mode("append").parquet(
            f"{data_dir}/directory_pages.parquet"
        )
    result_df = stream_facility_directory(spark, data_dir, str(tmp_path), batch_bytes=1)
    assert to_sorted_tuples(result_df.select("page_id", "name")) == [(2, "new")]
    assert to_sorted_tuples(
        TableStore(spark, str(tmp_path))
        .read("rejected/current_directory")
        .select("page_id")
    ) == [(4,)]
