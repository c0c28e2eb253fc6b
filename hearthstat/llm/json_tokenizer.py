"""Batch tokenization with a Hugging Face tokenizer file. Special token strings are treated as ordinary text.

Plain byte-level BPE is tokenized word by word, with memoization. Latin-script words are encoded by tiktoken, which
produces the same ids from the same merges at a fraction of the per-call cost. Other scripts use the Hugging Face
tokenizer, since the two libraries may support different Unicode versions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from hearthstat.llm.bpe import SPLIT_PATTERN
from hearthstat.llm.token_memo import BroadcastVocabulary, encode_by_chunks, pack_ids

# The byte values used by UTF-8 for code points up to U+023F.
LATIN_BYTES = bytes(range(0xC9))
BPE_VARIANTS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class JsonTokenizer:
    """A tokenizer that is loaded once on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str | Path):
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._shared = BroadcastVocabulary(
            spark, (tokenizer, to_tiktoken_encoding(tokenizer))
        )

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the packed token ids for each batch of UTF-8 texts. Runs inside a task."""
        (tokenizer, tiktoken_encoding), cache = self._shared.open()
        tokenizer.encode_special_tokens = True

        def encode_text(text: bytes) -> list[int]:
            if tiktoken_encoding and not text.translate(None, LATIN_BYTES):
                return tiktoken_encoding.encode_ordinary(
                    text.decode("utf-8", "replace")
                )
            return tokenizer.encode(
                text.decode("utf-8", "replace"), add_special_tokens=False
            ).ids

        def tokenize(texts: list[bytes]) -> pa.Array:
            return pack_ids(list(map(encode_text, texts)))

        for texts in batches:
            yield (
                encode_by_chunks(texts, tokenize, cache)
                if tiktoken_encoding
                else tokenize(texts.to_pylist())
            )


def to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert to a tiktoken encoding, or return None unless it is plain byte-level BPE with ids in merge order."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = json.loads(tokenizer.to_str())["model"]
    if (
        not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or not pre_tokenizer.use_regex
        or pre_tokenizer.add_prefix_space
    ):
        return None
    if (
        tokenizer.normalizer is not None
        or model["type"] != "BPE"
        or any(map(model.get, BPE_VARIANTS))
    ):
        return None
    vocabulary = model["vocab"]
    alphabet = sorted(pre_tokenizer.alphabet())
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    only_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not (
        only_special
        and merged_tokens == sorted(set(merged_tokens), key=vocabulary.get)
        and vocabulary.keys() >= set(alphabet)
    ):
        return None
    # Printable bytes map to themselves; the rest map, in order, to code points starting at U+0100.
    char_to_byte = dict(
        zip(alphabet, sorted(range(256), key=lambda byte: chr(byte) not in alphabet))
    )
    ranks = {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in alphabet + merged_tokens
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
