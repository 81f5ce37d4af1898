"""Byte-level encoding against one call of the library per text, and back."""

import os
import random
from collections import Counter

import pytest
import tiktoken
from brute import sha

from rivulet.llm import byte_tokens, queries


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("library", pat_str=byte_tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})


def long_texts():
    """Texts of several chunks, some of which offer no place to cut."""
    rng, n = random.Random(8), byte_tokens.CHUNK
    bits = ["'s", "'re", "'", " ", "  ", "\n", "\t\n ", "word", "Él", "漢字", "。", "😀", "7", "12", "!?", "\x1c", "\U00010ee7", "<|endoftext|>"]
    mixed = ["".join(rng.choice(bits) for _ in range(n)) for _ in range(6)]
    runs = ["a" * (3 * n), " " * (2 * n) + "x", "漢" * (2 * n + 5), "'" * (n + 100) + "re", "\U00010ee7a" * n, "x" * (n - 1) + "'s" * n]
    return mixed + runs + ["word " * n, "a" * n, "a" * n + " b", "ab " * (n // 3) + "y" * (2 * n) + " ab" * n, "😀" * (2 * n)]


def test_equals_the_library(spark, table, odd_texts, library):
    texts = odd_texts + long_texts()
    got = {r.doc_id: r[1:] for r in queries.token_digests(spark, table(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        tokens = library.encode_ordinary(text or "")
        assert got[i] == (len(tokens), sha(",".join(map(str, tokens))), sha(text or "")), i


def test_repeated_rows_and_rows_without_id(spark, ranks, library):
    text = "some words " * byte_tokens.CHUNK
    rows = [(None, text), (None, text), (1, "a b"), (1, "a b"), (2, text), (2, text), (None, None)]
    encoded = byte_tokens.encode(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as tokens", "2 as row"), ranks)
    got = Counter((r.doc_id, tuple(r.tokens)) for r in encoded.collect())
    assert got == Counter((i, tuple(library.encode_ordinary(t or ""))) for i, t in rows)


def test_long_texts_are_parted(spark):
    frame = spark.createDataFrame([(1, "some words " * byte_tokens.CHUNK)], "doc_id long, text string")
    assert byte_tokens._pieces(frame).count() == 11


def test_no_documents(spark, table):
    assert queries.token_digests(spark, table([])).collect() == []
