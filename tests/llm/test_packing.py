"""Pieces are held against the tokenizer library, subsets against all subsets."""

import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from gridflow.llm import packing

# Made up for the test.
TEXTS = [
    None, "", " \n\t ", "Hello, World!  it's we'll", "ÀÉ ß İstanbul ΣΑΣ 你好 世界 🙂🙂 é ́x", "a" * 3000, "word " * 30000,
    "x\x1cy \x1d z\x85q　r\x0bs", "<|endoftext|> and <|startoftext|>", "3.14 ½ ²³", "same text", "same text",
]


def test_pieces_hold_every_id_once_in_full_sequences(spark, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    library.encode_special_tokens = True
    docs = spark.read.parquet(documents(list(enumerate(TEXTS))) + "/documents.parquet").coalesce(2)
    rows = packing.pack(docs.selectExpr("*", "1 AS start"), packing.read_tokenizer()).collect()
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        own = sorted((r.start, bytes(r.token_ids)) for r in rows if r.doc_id == i)
        assert {r.doc_tokens for r in rows if r.doc_id == i} == {len(ids)}, text
        assert [s for s, _ in own] == [0, *itertools.accumulate(len(b) // 4 for _, b in own)][:-1]
        assert b"".join(b for _, b in own) == np.array(ids, "<u4").tobytes(), text
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, len(r.token_ids) // 4))
    for pieces in by.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1]
        assert ends[-1] <= 4096 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(docs.limit(0), packing.read_tokenizer()).count() == 0


def test_closest_set_is_as_good_as_any(spark):
    draw = random.Random(4)
    for _ in range(200):
        lengths = [draw.randint(1, 30) for _ in range(draw.randint(0, 9))]
        room = draw.randint(1, 90)
        taken = packing.closest({n: lengths.count(n) for n in lengths}, room)
        assert all(n <= lengths.count(length) for length, n in taken.items())
        sums = {sum(s) for k in range(len(lengths) + 1) for s in itertools.combinations(lengths, k)}
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= room)


def test_one_length_alone_still_fills_sequences():
    docs = [((i, 3000), np.arange(3000, dtype="<u4")) for i in range(500)]
    found = list(packing.sequences(docs))
    sizes = [sum(len(ids) for _, _, ids in s) for s in found]
    assert sum(sizes) == 1_500_000 and sum(n != 4096 for n in sizes) <= 12
