"""Tests for reruns, restarts, incremental loads and the CLI."""

from pathlib import Path

import pytest

from hearthstat import cli
from hearthstat.plans.refresh import REFRESH_STEPS, refresh_all_tables
from hearthstat.plans.towns.features import build_town_features
from hearthstat.plans.towns.panel import birth_rate_direction, upsert_birth_rate_panel
from hearthstat.sources.inputs import SCHEMAS, read_input
from hearthstat.sources.store import TableStore
from hearthstat.sql_definitions import build_standalone_sql
from hearthstat.workspace import RAW_INPUTS, Workspace
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

JOB_NAMES = ["load_postal_codes", "town_mart"]


def test_restart_reruns_only_unfinished_jobs(
    spark, table, inputs, tmp_path, monkeypatch
):
    input_dir = inputs(postal_files=[("a.json", "[{}]")])
    store = TableStore(spark, str(tmp_path))

    def raise_disk_full(*_, **__):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(TableStore, "export_csv", raise_disk_full)
        refresh_all_tables(spark, input_dir, store.root, jobs=JOB_NAMES)
    postal_path = store.location("postal_code")
    counts = dict(
        refresh_all_tables(spark, input_dir, store.root, jobs=JOB_NAMES).collect()
    )
    mart_path = store.location("exports/town_mart")
    assert (
        store.location("postal_code") == postal_path
        and counts["load_postal_codes"] == 1
    )

    assert (
        dict(refresh_all_tables(spark, input_dir, store.root, jobs=JOB_NAMES).collect())
        == counts
    )
    assert store.location("exports/town_mart") == mart_path

    table(SCHEMAS["postal_files"], [("b.json", "[{}]")]).write.mode("append").parquet(
        f"{input_dir}/postal_files.parquet"
    )
    refresh_all_tables(spark, input_dir, store.root, jobs=["town_mart"])
    assert (
        store.read("postal_code").count() == 2
        and store.location("exports/town_mart") != mart_path
    )


def test_stored_table_is_reused_only_if_input_is_unchanged(
    spark, data_dir, tiny_dir, output_dir
):
    assert all(
        Workspace(spark, data_dir, output_dir).has_stored(table) for table in RAW_INPUTS
    )
    assert Workspace(spark, "no inputs are present", output_dir).has_stored(
        "town_features"
    )
    tiny_workspace = Workspace(spark, tiny_dir, output_dir)
    assert not any(tiny_workspace.has_stored(table) for table in RAW_INPUTS)
    rebuilt = tiny_workspace.stored_once(
        "town_features", lambda: build_town_features(tiny_workspace)
    )
    assert_same_rows(rebuilt, run_sql(build_standalone_sql("town_features"), tiny_dir))
    assert Workspace(spark, tiny_dir, output_dir).has_stored("town_features")


def test_reused_tables_declare_all_raw_inputs():
    required_inputs = {
        step.table: {name for source in (step, *step.after) for name in source.inputs}
        for step in REFRESH_STEPS
    }
    assert all(
        set(names) == required_inputs[table] for table, names in RAW_INPUTS.items()
    )


def test_rejects_unknown_jobs(spark, tiny_dir):
    with pytest.raises(ValueError, match="unknown jobs: load_weather"):
        refresh_all_tables(spark, tiny_dir, jobs=["load_weather"])


def test_town_mart_export_is_sorted_and_has_no_bom(spark, refreshed):
    files = sorted(
        Path(TableStore(spark, refreshed).location("exports/town_mart")).glob("*.csv")
    )
    texts = [file.read_text(encoding="utf-8") for file in files]
    positions = [
        int(line.split(",")[0]) for text in texts for line in text.splitlines()[1:]
    ]
    assert texts[0].startswith("position,year") and positions == list(
        range(1, len(positions) + 1)
    )


def test_upsert_overwrites_years_from_out_of_order_batches(spark, tiny_dir, tmp_path):
    villages = read_input(spark, tiny_dir, "demographic")
    store = TableStore(spark, str(tmp_path))
    late_batch = villages.filter("info_time = '106Y'")
    bad_batch = late_batch.selectExpr(
        "* EXCEPT (town_id)", "'99999999' AS town_id"
    ).limit(1)
    for batch in (
        bad_batch,
        villages.filter("info_time != '106Y'"),
        late_batch,
        late_batch,
        late_batch.filter("false"),
    ):
        panel = upsert_birth_rate_panel(store, batch)
    assert_same_rows(panel, birth_rate_direction(spark, tiny_dir))


def test_cli_runs_job_with_options(spark, tiny_dir, tmp_path, capsys):
    cli.main(["town_panel_ends", tiny_dir, str(tmp_path), "rows=2"])
    assert "tail" in capsys.readouterr().out
    assert TableStore(spark, str(tmp_path)).read("results/town_panel_ends").count() == 4
    with pytest.raises(SystemExit):
        cli.main(["town_panel_ends", tiny_dir, str(tmp_path), "lines=2"])
    assert "has no option lines; it has: rows" in capsys.readouterr().err
