"""Test that the external shuffle is lossless, balanced, random and reproducible."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from hearthstat.llm.draws import seeded_row_hash
from hearthstat.llm.queries import shuffled_shards
from hearthstat.llm.sharding import fisher_yates_permutation, shuffle_into_shards
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_checking_passthrough,
    random_text,
    sample,
)


def check_and_sort_shards(rows, shards):
    """Assert that shards are balanced and slots are contiguous, and return the rows sorted by shard and slot."""
    sizes = [sum(row.shard == shard for row in rows) for shard in range(shards)]
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in sorted_rows] == [
        slot for size in sizes for slot in range(size)
    ]
    return sorted_rows


def test_bucket_permutations_are_uniformly_distributed():
    permutation_counts = Counter(
        tuple(fisher_yates_permutation(3, random.Random(seed))) for seed in range(6000)
    )
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )


def test_order_depends_on_seed_not_partitioning(table):
    docs_df = table(DOCUMENTS_SCHEMA, [(min(n, 2000), "text") for n in range(3001)])
    runs = [(docs_df.coalesce(1), 1), (docs_df.repartition(5), 1), (docs_df, 2)]
    results = (
        shuffle_into_shards(df, 7, seed=seed, bucket_bytes=10_000).collect()
        for df, seed in runs
    )
    baseline, repartitioned, reseeded = (
        np.array([row.doc_id for row in check_and_sort_shards(rows, 7)])
        for rows in results
    )
    assert np.array_equal(baseline, repartitioned) and not np.array_equal(
        baseline, reseeded
    )
    assert abs(np.corrcoef(baseline, np.arange(3001))[0, 1]) < 0.06
    assert all(
        0.25 < np.mean(chunk == 2000) < 0.42 for chunk in np.array_split(baseline, 7)
    )


def test_shards_match_in_memory_shuffle(table):
    docs_df = table(DOCUMENTS_SCHEMA, [(n, f"text {n}") for n in range(500)])
    buckets, expected = [[] for _ in range(11)], []
    for row_hash, doc_id in sorted(
        docs_df.select(seeded_row_hash(docs_df, seed=3), "doc_id").collect()
    ):
        buckets[row_hash % len(buckets)].append(doc_id)
    for bucket in buckets:
        random.Random(f"3/{len(expected)}").shuffle(bucket)
        expected += bucket
    assert [
        row.doc_id
        for row in check_and_sort_shards(
            shuffle_into_shards(docs_df, 11, seed=3).collect(), 11
        )
    ] == expected


def test_report_treats_null_text_as_empty(spark, table, tmp_path):
    table(DOCUMENTS_SCHEMA, [(1, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    assert shuffled_shards(spark, str(tmp_path)).collect() == [
        (1, 1, 0, "rows", 0, 0, None)
    ]


def test_shard_files_preserve_edge_case_rows(with_clashes, either_join, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 300_000)]),
        (None, None),
        (None, None),
        (3, "x"),
    ]
    docs_df = with_clashes(DOCUMENTS_SCHEMA, rows).selectExpr(
        "'old' AS shard", "*", "map('k', array(doc_id)) AS nested"
    )
    result = collect_checking_passthrough(
        shuffle_into_shards(docs_df, 4, str(tmp_path / "shards"))
    )
    assert to_multiset(check_and_sort_shards(result, 4), "doc_id", "text") == Counter(
        rows
    )
    assert all(row.nested == {"k": [row.doc_id]} for row in result)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={n}" for n in range(4)
    ]


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_rows_than_shards(documents, size):
    assert (
        len(
            check_and_sort_shards(
                shuffle_into_shards(
                    documents([(n, "x") for n in range(size)]), 16
                ).collect(),
                16,
            )
        )
        == size
    )


def test_existing_output_directory_is_not_overwritten(documents, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        shuffle_into_shards(documents([(1, "x")]), 2, str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep"


def test_sample_documents(spark, data_dir):
    texts = [
        (doc_id, text.encode())
        for doc_id, text in sample(data_dir, "documents", "doc_id", "text")
    ]
    result = check_and_sort_shards(shuffled_shards(spark, data_dir).collect(), 16)
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    )
    assert (
        to_multiset(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
