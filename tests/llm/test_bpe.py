"""Encoding is held against the tiktoken library, decoding against the text."""

import base64
import hashlib

import numpy as np
import tiktoken

from gridflow.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TEXTS = [
    None, "", " ", "  a  b ", "it's we'll  don't\n\n x\t\ty \r\n", "ÀÉ ß 你好 世界 🙂🙂 é",
    "a" * 3000, "the " * 5000, "ab%%%%%$$$ ½ ²³ ٣٤ _x_ \x1c\x1d y z  q", "<|endoftext|>",
    "Pneumonoultramicroscopicsilicovolcanoconiosis" * 3, "the the", "the the",
]


def test_round_trip_matches_library(spark, documents):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_ranks().splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    folder = documents(list(enumerate(TEXTS)))
    got = {r.doc_id: r for r in bpe.token_round_trip(spark, folder).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids), text
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), text
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest(), text


def test_decode_takes_any_ids_and_replaces_clashing_columns(spark):
    ranks = bpe.read_ranks()
    docs = spark.createDataFrame([("one two", 5), (None, 6)], "text string, N_TOKENS int")
    tokens = bpe.encode(docs, ranks)
    assert tokens.columns == ["text", "token_ids", "n_tokens"]
    assert [bytes(r.decoded) for r in bpe.decode(tokens, ranks).orderBy("text").collect()] == [b"", b"one two"]
    assert bpe.encode(docs.limit(0), ranks).count() == 0
