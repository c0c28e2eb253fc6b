"""Tests for byte-level BPE, using tiktoken as a reference and encode/decode round trips."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthstat.llm.bpe import (
    SPLIT_PATTERN,
    BytePairEncoder,
    RankQueue,
    decode_ids,
    encode_texts,
    read_ranks,
)
from hearthstat.llm.queries import RANK_FILE, bpe_round_trip
from hearthstat.llm.token_memo import (
    TokenCache,
    find_chunk_boundaries,
    encode_by_chunks,
    pack_ids,
    resolve_tokenizer_path,
)
from hearthstat.llm.words import split_bytes, flatten_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_checking_passthrough,
    random_text,
    sample,
)
from tests.support import get_physical_plan, to_sorted_tuples

EDGE_CASE_CHARS = (
    " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000'stlrevmdA9.!@[{\x7fé語²«—\u0301"
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_rank_queue_orders_by_rank_then_position():
    rng = random.Random(1)
    entries = [
        (rng.choice([0, 63, 64, 4095, 4096, 299_999]), rng.randrange(99))
        for _ in range(200)
    ]
    queue = RankQueue(300_000)
    for entry in entries:
        queue.push(*entry)
    assert [(rank, bucket.pop()) for rank, bucket in queue.lowest_buckets()] == sorted(
        entries
    )
    assert not list(queue.lowest_buckets())


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_when_ranks_are_not_in_training_order(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*merged_tokens, *(bytes([byte]) for byte in range(256))]
        )
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    words = ["".join(rng.choices("ab", k=size)) for size in range(60)]
    actual = BytePairEncoder(ranks).encode([word.encode() for word in words])
    assert actual == pack_ids([encoding.encode_ordinary(word) for word in words])


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=20), max_size=5))
def test_chunking_preserves_pre_token_boundaries(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    chunks = split_bytes(data, find_chunk_boundaries(data, offsets)).to_pylist()
    expected = [token for text in texts for token in regex.findall(SPLIT_PATTERN, text)]
    assert [
        token
        for chunk in chunks
        for token in regex.findall(SPLIT_PATTERN, chunk.decode())
    ] == expected


@pytest.mark.parametrize("max_bytes", [100, 10**6])
def test_token_cache_does_not_change_results(max_bytes):
    cache = TokenCache(max_bytes)
    for seed in range(4):
        text = random_text(seed, 300, vocabulary=200).encode()
        encoded = encode_by_chunks(
            pa.array([text]), lambda chunks: pack_ids(list(map(list, chunks))), cache
        )
        assert np.frombuffer(encoded[0].as_py(), "<u4").tolist() == list(text)


def test_round_trips_edge_cases_and_long_pre_tokens(documents, ranks, expected_ids):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 50_000,
        " " * 5_000,
        "".join(rng.choices("etaoin", k=50_000)),
        "<|endoftext|>",
    ]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=300)) for _ in range(30)] + [
        random_text(0, 500_000)
    ]
    rows = [*enumerate(texts), (None, "it's"), (3, "x")]
    result = collect_checking_passthrough(
        decode_ids(encode_texts(documents(rows), ranks), ranks)
    )
    expected = Counter(
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    )
    assert to_multiset(result, "doc_id", "ids", "decoded") == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input(documents, ranks, rows):
    result = decode_ids(encode_texts(documents(rows), ranks), ranks)
    assert [(row.ids, row.decoded) for row in result.collect()] == [(b"", b"")] * len(
        rows
    )


def test_rejects_vocabulary_missing_single_bytes(documents):
    with pytest.raises(ValueError, match="single bytes"):
        encode_texts(documents([]), {b"a": 0})


def test_round_trip_report_treats_null_text_as_empty(spark, documents, tmp_path):
    documents([(1, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_tuples(bpe_round_trip(spark, str(tmp_path))) == [
        (1, 0, *[hashlib.sha256().hexdigest()] * 2)
    ]


def test_sample_documents(spark, tiny_dir, expected_ids):
    result = bpe_round_trip(spark, tiny_dir)
    encoded = [
        (doc_id, expected_ids(text), text)
        for doc_id, text in sample(tiny_dir, "documents", "doc_id", "text")
    ]
    assert to_sorted_tuples(result) == [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in sorted(encoded)
    ]
    assert "Exchange" not in get_physical_plan(result)
