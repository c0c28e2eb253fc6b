"""Test the pipeline on a synthetic corpus that exercises all five stages."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from hearthstat.llm.queries import PACKING_TOKENIZER
from hearthstat.llm.token_memo import resolve_tokenizer_path
from tests.llm import (
    test_jaccard_join,
    test_line_dedup,
    test_packing,
    test_quality_rules,
    test_suffix_dedup,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_checking_passthrough,
    random_text,
    sample,
    words_of,
)
from tests.support import get_physical_plan

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


def make_corpus_rows(rows):
    return [
        (doc_id, text, None, "site", text and len(text) or None, "own value")
        for doc_id, text in rows
    ]


def test_packed_tokens_reflect_every_stage(spark, table, tmp_path):
    clean_texts = {n: random_text(n, 200) for n in range(10)}
    boilerplate = "\n".join(f"m{n}" for n in range(20))
    passage = random_text(50, 60)
    texts = clean_texts | {
        20: "too short",
        21: f"{random_text(21, 30)}\n{boilerplate}",
        22: f"{random_text(22, 30)}\n{boilerplate}",
        23: clean_texts[3].upper(),
        24: f"{random_text(24, 99)} {passage}",
        25: f"{random_text(25, 99)}|{passage}",
        26: f"a remnant\n{boilerplate}",
        27: f"another remnant {passage}",
    }
    table(SCHEMA, make_corpus_rows(texts.items())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    token_ids = defaultdict(list)
    for row in sorted(run(spark, str(tmp_path)).collect()):
        token_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    deduped_text = decoded_texts.pop(22)
    assert (
        deduped_text.startswith(random_text(22, 30)) and deduped_text.count("\n") < 10
    )
    assert decoded_texts == clean_texts | {
        21: texts[21],
        24: texts[24],
        25: f"{random_text(25, 99)}|",
    }


def test_sample_documents_match_chained_brute_force_stages(spark, tiny_dir):
    def drop_short_edited_docs(before, after):
        return [
            (doc_id, text)
            for doc_id, text in after
            if text == dict(before)[doc_id] or len(words_of(text)) >= 20
        ]

    rows = [
        row
        for row in sample(tiny_dir, "documents", "doc_id", "text")
        if not test_quality_rules.expected_quality_metrics(row[1])[-1]
    ]
    rows = drop_short_edited_docs(
        rows, [result[:2] for result in test_line_dedup.brute_force(rows)]
    )
    rows = [
        (doc_id, dict(rows)[doc_id])
        for doc_id, *_, kept in test_jaccard_join.brute_force(rows, 5, 0.8)
        if kept
    ]
    deduped = test_suffix_dedup.brute_force(rows, 100)
    rows = drop_short_edited_docs(
        rows,
        [
            (doc_id, kept_bytes.decode(errors="ignore"))
            for doc_id, (*_, kept_bytes) in deduped.items()
        ],
    )
    actual = to_multiset(
        run(spark, tiny_dir).collect(), "doc_id", "piece", "start", "length", "ids"
    )
    assert actual == Counter(test_packing.expected_pieces(rows, 1024))


def test_each_stage_handles_edge_cases_and_preserves_columns(spark, with_clashes):
    clean_rows = [(100 + n, random_text(n, 50)) for n in range(10)] + [
        (200, random_text(200, 60_000))
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *clean_rows,
        clean_rows[0],
        (None, f"{random_text(70, 40)} {random_text(1, 30)}"),
    ]
    docs_df = with_clashes(SCHEMA, make_corpus_rows(rows))
    for name, stage in STAGES[:-1]:
        result_df = stage(spark, docs_df, "")
        output_rows = collect_checking_passthrough(result_df)
        assert result_df.dtypes == docs_df.dtypes and set(clean_rows) <= {
            (row.doc_id, row.text) for row in output_rows
        }, name
        assert all(
            row.kept == "own value" and (row.n_chars or 0) == len(row.text or "")
            for row in output_rows
        ), name
        assert sum(row.doc_id == 100 for row in output_rows) == (
            1 if name == "jaccard_join" else 2
        ), name
    assert STAGES[-1][1](spark, docs_df, "").filter("piece = 0").count() == len(rows)


@pytest.mark.parametrize("name", ["quality_rules", "suffix_dedup"])
def test_filter_on_udf_output_evaluates_udf_once(spark, table, tmp_path, name):
    table(
        SCHEMA, make_corpus_rows((n, random_text(n % 2, 50)) for n in range(3))
    ).write.parquet(f"{tmp_path}/docs")
    plan = get_physical_plan(
        dict(STAGES)[name](spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    )
    assert plan.count("ArrowEvalPython") == 1 and "pythonUDF1" not in plan


def test_empty_corpus(spark, table, tmp_path):
    table(SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).collect() == []
