"""Tests for scratch table cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from hearthstat.runtime import (
    run_concurrently,
    get_dir_size,
    new_scratch_path,
    temporary_results,
)


def write_scratch_dir(spark):
    scratch_path = new_scratch_path(spark)
    spark.range(3).write.parquet(scratch_path)
    return Path(urlparse(scratch_path).path)


def test_temporary_results_deletes_only_tables_created_in_scope(spark):
    existing_dir = write_scratch_dir(spark)
    with temporary_results(spark):
        (thread_dir,) = run_concurrently(spark, [lambda: write_scratch_dir(spark)])
        with temporary_results(spark):
            inner_dir = write_scratch_dir(spark)
        outer_dir = write_scratch_dir(spark)
        assert thread_dir.exists() and outer_dir.exists() and not inner_dir.exists()
    assert existing_dir.exists() and not thread_dir.exists() and not outer_dir.exists()
    assert outer_dir.parent not in write_scratch_dir(spark).parents


def test_temporary_results_cleans_up_on_exception(spark):
    with pytest.raises(LookupError), temporary_results(spark):
        scratch_dir = write_scratch_dir(spark)
        raise LookupError
    assert not scratch_dir.exists()


def test_get_dir_size_sums_file_sizes_recursively(spark, tmp_path):
    (tmp_path / "below").mkdir()
    (tmp_path / "one").write_bytes(b"abc")
    (tmp_path / "below" / "two").write_bytes(b"defg")
    assert get_dir_size(spark, str(tmp_path)) == 7
