"""Test the language model against a recursive reference implementation, and the filter against held-out labels."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthstat.llm import kneser_ney, perplexity
from hearthstat.llm.gram_shards import (
    merge_entries,
    decode_counts,
    distinct,
    encode_counts,
)
from hearthstat.llm.perplexity import filter_by_perplexity, train_on_trusted
from hearthstat.llm.queries import perplexity_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_checking_passthrough,
    random_text,
    sample,
    words_of,
)
from tests.support import get_physical_plan

TEXTS_SCHEMA = "doc_id bigint, lang string, text string"
cached_tokenize = cache(words_of)


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney over tuples of words."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in set(texts) for ngram in self.grams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        self.sums = {}
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            self.discounts[n] = [0, *(self.discount(count_freqs, k) for k in (1, 2, 3))]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_freqs, k):
        can_estimate = count_freqs[k] and count_freqs[1] + count_freqs[2]
        value = (
            k
            - (k + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[k + 1]
            / count_freqs[k]
            if can_estimate
            else 0
        )
        return value if 0 < value < k else k / 2

    def grams(self, text):
        tokens = [" start"] * (self.order - 1) + cached_tokenize(text) + [" end"]
        return list(zip(*(tokens[n:] for n in range(self.order))))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.following[()]) + 1)
        )
        if not (next_counts := self.following.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        if ngram[:-1] not in self.sums:
            self.sums[ngram[:-1]] = sum(
                discounts[min(n, 3)] for n in next_counts.values()
            ), sum(next_counts.values())
        discount_mass, total = self.sums[ngram[:-1]]
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, text):
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


def leave_one_out_perplexities(texts, order):
    """Yield each text's perplexity using counts from all other texts and discounts from the full model."""
    discounts = ReferenceKneserNey(texts, order).discounts
    for text in texts:
        model = ReferenceKneserNey(set(texts) - {text}, order)
        model.discounts = discounts
        yield model.perplexity(text)


def skewed_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(n_words))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey([skewed_text(n, 40) for n in range(20)], 3)
    for context in [("w1", "w1"), ("w2", "unseen"), (" start", " start")]:
        assert sum(
            model.probability((*context, word))
            for word in [*model.following[()], "unseen"]
        ) == pytest.approx(1)


def test_sharded_model_matches_reference(table, with_clashes, either_join, monkeypatch):
    for name, value in {"PASS_BYTES": 5000, "LANE_BYTES": 400}.items():
        monkeypatch.setattr(perplexity, name, value)
    for name, value in {"SHARD_BYTES": 500, "PASS_BYTES": 3000}.items():
        monkeypatch.setattr(kneser_ney, name, value)
    trusted = [(n, "en" if n % 3 else None, skewed_text(n, 40)) for n in range(40)] + [
        (40, "en", None)
    ]
    reference_models = {
        lang: ReferenceKneserNey(
            [t for _, doc_lang, t in trusted if doc_lang == lang and t], 3
        )
        for lang in ("en", None)
    }
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 30),
        skewed_text(99, 2000),
        *(skewed_text(n, n) for n in range(30, 50)),
    ]
    rows = [
        (n, lang, text) for n, text in enumerate(texts) for lang in ("en", None, "xx")
    ]
    rows += [(None, "en", "w1 w2")] * 3

    model = train_on_trusted(table(TEXTS_SCHEMA, trusted * 2), training_bytes=None)
    result = collect_checking_passthrough(
        filter_by_perplexity(
            with_clashes(TEXTS_SCHEMA, rows), model, keep_quantile=0.75, max_passes=2
        )
    )
    assert len(result) == len(rows) and all(
        row.n_words == len(words_of(row.text)) for row in result
    )
    unscored = [row for row in result if row.lang == "xx" or not row.n_words]
    assert all(
        row.perplexity is None and row.kept == (row.n_words > 0) for row in unscored
    )
    for lang, reference_model in reference_models.items():
        scored = [row for row in result if row.lang == lang and row.n_words]
        expected = [reference_model.perplexity(row.text) for row in scored]
        assert [row.perplexity for row in scored] == pytest.approx(expected, rel=1e-5)
        assert scored[0].max_perplexity == pytest.approx(
            np.quantile(expected, 0.75, method="inverted_cdf"), rel=1.1e-3
        )
        assert all(row.kept == (row.perplexity <= row.max_perplexity) for row in scored)


def test_training_bytes_are_capped_per_language(table):
    rows = [(n, "en", random_text(n, 20, vocabulary=10**8)) for n in range(1000)] + [
        (1000, "fr", "rare but whole")
    ]
    model = train_on_trusted(table(TEXTS_SCHEMA, rows), order=1, training_bytes=20_000)
    assert 1400 < model.counts.select(F.sum("entries")).first()[0] < 2600
    unseen_df = table(TEXTS_SCHEMA, [(1, "en", "new"), (2, "fr", "new")])
    assert filter_by_perplexity(unseen_df, model).filter("perplexity > 1").count() == 2


def test_perplexity_query_trains_on_all_trusted_texts(spark, table, tmp_path):
    # Synthetic 1,000-character words produce 5 MB of text with few n-grams.
    rows = [
        (
            n,
            "en",
            " ".join(word.ljust(1000, "x") for word in random_text(n, 25).split()),
        )
        for n in range(200)
    ]
    table(TEXTS_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = table(
        "doc_id bigint, quality int, toxic int", [(n, 1, 0) for n in range(200)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    scores = dict(
        perplexity_verdicts(spark, str(tmp_path))
        .select("doc_id", "perplexity")
        .collect()
    )
    assert scores == pytest.approx(
        dict(enumerate(leave_one_out_perplexities([row[2] for row in rows], 3))),
        rel=1e-5,
    )


@pytest.mark.parametrize("order", [1, 4])
def test_training_texts_use_leave_one_out_scoring(with_clashes, order):
    texts = [*(skewed_text(n, 2 * n + 1) for n in range(12)), skewed_text(12, 30_000)]
    docs_df = with_clashes(
        TEXTS_SCHEMA,
        [*((n, "en", text) for n, text in enumerate(texts)), (99, "fr", "all alone")],
    )
    *scored, only_french_doc = sorted(
        collect_checking_passthrough(
            filter_by_perplexity(docs_df, train_on_trusted(docs_df, order))
        )
    )
    assert [row.perplexity for row in scored] == pytest.approx(
        list(leave_one_out_perplexities(texts, order)), rel=1e-5
    )
    assert only_french_doc.perplexity is None and only_french_doc.kept


def test_model_avoids_shuffle_and_leaves_no_catalog_table(spark, table):
    model = train_on_trusted(table(TEXTS_SCHEMA, [(0, "en", "a b a b c")]), order=2)
    assert (
        "Exchange" not in get_physical_plan(model.counts.groupBy("shard").count())
        and spark.catalog.listTables() == []
    )


def test_keeps_ties_at_quantile_threshold(table):
    model = train_on_trusted(table(TEXTS_SCHEMA, [(0, "en", "a b a b c")]), order=2)
    docs_df = table(
        TEXTS_SCHEMA,
        [
            (n, "en", text)
            for n, text in enumerate(["a b c", "a x", "a y", "a z", "x y z"])
        ],
    )
    assert [
        row.kept for row in sorted(filter_by_perplexity(docs_df, model, 0.4).collect())
    ] == [True] * 4 + [False]


def test_distinct_preserves_keys_differing_only_in_low_bits():
    keys = 2**62 + np.random.default_rng(0).integers(0, 300, 1000)
    for actual, expected in zip(
        distinct(keys), np.unique(keys, return_index=True, return_inverse=True)[1:]
    ):
        assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_merged_encoded_counts_match_unencoded_sums(size):
    rng = np.random.default_rng(size)
    keys, (ngram_counts, n1, n2) = rng.integers(0, 3000, size), rng.integers(
        0, [[5], [23], [4]], (3, size)
    )
    n3_plus = rng.random(size) < 0.05
    counts = np.column_stack(
        [ngram_counts, n1 + 2 * n2 + 7 * n3_plus, n1, n2, n3_plus]
    ).astype(np.float32)
    unique_keys, *sums = merge_entries(keys, *encode_counts(counts))
    count_table, row_indices = decode_counts(*sums)
    assert unique_keys.tolist() == sorted(set(keys))
    assert count_table[row_indices].tolist() == [
        counts[keys == key].sum(axis=0).tolist() for key in unique_keys
    ]


def test_empty_tables(table):
    model = train_on_trusted(table(TEXTS_SCHEMA, []), order=2)
    assert filter_by_perplexity(table(TEXTS_SCHEMA, []), model).collect() == []
    assert filter_by_perplexity(table(TEXTS_SCHEMA, [(1, "en", "a b")]), model).first()[
        3:
    ] == (2, None, None, True)


def test_keep_rates_on_held_out_labels(spark, data_dir, tmp_path):
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_table(spark, data_dir, "labels").filter(F.col("doc_id") % 3 > 0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    kept_by_id = dict(
        perplexity_verdicts(spark, str(tmp_path)).select("doc_id", "kept").collect()
    )
    labels = sample(data_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, quality in labels
                if quality and doc_id % 3 == 0
            ]
        )
        > 0.9
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in labels if not quality]) < 0.6
    )
