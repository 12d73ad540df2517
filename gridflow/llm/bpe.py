"""Byte-level BPE encoding and decoding of whole texts.

Each Spark task splits its texts into pieces and hands the distinct ones to an
in-process DuckDB.  There a recursive query joins neighbouring tokens, one row
for each position, with the merge table and contracts the leftmost pair of
lowest rank of every piece until no pair is left.  Decoding joins token ids
with the vocabulary and concatenates their bytes in an ordered aggregation.
Nothing is shuffled, and a lost executor costs only the tasks it was running.

Defined results: a null text encodes to no ids, like an empty one; repeated
rows are encoded alike; an empty table gives an empty result.  Other columns
pass through; a column that has the name of an output column is replaced.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflow.llm.columns import without
from gridflow.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"

# White space as Unicode defines it; \s of Python's re also takes \x1c to \x1f.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The published split pattern of the vocabulary, with \s written out.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# A word with the space before it, or white space.  No piece crosses the border
# of such a unit, so each distinct unit is split and encoded once.
UNITS = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

# The recursion takes a step for each merge of its longest piece.  Pieces of
# more bytes are merged with a heap, which gives the same ids.
LONGEST_IN_SQL = 64
# Characters of text whose units are looked up together.
BLOCK_CHARS = 2_000_000
# Distinct units whose ids, and runs of ids whose bytes, a task remembers.
KNOWN = 1_000_000

ENCODE_SQL = """
WITH RECURSIVE pieces(piece, ids, best) AS (
    SELECT piece, list(id ORDER BY pos), 0::BIGINT FROM first_tokens GROUP BY piece
  UNION ALL
    SELECT p.piece,
           if(b.best IS NULL, p.ids,
              p.ids[:b.best % 65536 - 1] || [(b.best >> 16)::INT] || p.ids[b.best % 65536 + 2:]),
           b.best
    FROM pieces p
    JOIN (
        SELECT piece, min((merged::BIGINT << 16) + pos) AS best
        FROM (
            SELECT piece, generate_subscripts(ids, 1) AS pos, unnest(ids) AS id, unnest(ids[2:]) AS next
            FROM pieces WHERE best IS NOT NULL
        )
        LEFT JOIN merges ON pair = id::BIGINT * 65536 + next
        GROUP BY piece
    ) b USING (piece)
)
SELECT piece, pos, id
FROM (SELECT piece, generate_subscripts(ids, 1) AS pos, unnest(ids) AS id FROM pieces WHERE best IS NULL)
ORDER BY piece, pos
"""

DECODE_SQL = """
SELECT run, list(bytes ORDER BY pos) AS parts
FROM run_tokens JOIN vocabulary USING (id)
GROUP BY run
"""


class Codec:
    """The vocabulary of one rank file, with its tables in a DuckDB."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.of_byte = np.array([self.ids[bytes([i])] for i in range(256)], np.int32)
        self.split = regex.compile(PIECES).findall
        self.units = re.compile(UNITS).findall
        pairs = [
            (left * 65536 + right, merged)
            for token, merged in self.ids.items()
            for cut in range(1, len(token))
            if (left := self.ids.get(token[:cut])) is not None
            and (right := self.ids.get(token[cut:])) is not None
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._store("merges", pair=pa.array([p for p, _ in pairs], pa.int64()),
                    merged=pa.array([m for _, m in pairs], pa.int32()))
        self._store("vocabulary", id=pa.array(self.ids.values(), pa.int32()),
                    bytes=pa.array(self.ids, pa.binary()))

    def _store(self, name: str, **columns: pa.Array) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _ask(self, sql: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def merge_long(self, piece: bytes) -> list[int]:
        """The same contraction of one long piece, with a heap of its pairs."""
        ends, ids = list(range(1, len(piece) + 1)), self.of_byte[list(piece)].tolist()
        before = list(range(-1, len(piece) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and ends[at] < len(piece):
                end = ends[ends[at]]
                if (merged := self.ids.get(piece[at:end])) is not None:
                    heapq.heappush(heap, (merged, at, end))

        for at in range(len(piece)):
            offer(at)
        while heap:
            merged, at, end = heapq.heappop(heap)
            if ids[at] is None or ends[at] >= end or ends[ends[at]] != end:
                continue  # one of its two tokens has been merged meanwhile
            ids[ends[at]], ids[at], ends[at] = None, merged, end
            if end < len(piece):
                before[end] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i is not None]

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Each piece's ids as little-endian unsigned 32-bit integers."""
        done = {p: np.array([self.ids[p]] if p in self.ids else self.merge_long(p), "<u4").tobytes()
                for p in pieces if p in self.ids or len(p) > LONGEST_IN_SQL}
        rest = [p for p in pieces if p not in done]
        if rest:
            sizes = np.array([len(p) for p in rest])
            starts = np.cumsum(sizes) - sizes
            found = self._ask(
                ENCODE_SQL, "first_tokens",
                piece=np.repeat(np.arange(len(rest), dtype=np.int32), sizes),
                pos=np.arange(sizes.sum()) - np.repeat(starts, sizes),
                id=self.of_byte[np.frombuffer(b"".join(rest), np.uint8)],
            )
            cuts = 4 * np.searchsorted(found["piece"].to_numpy(), np.arange(len(rest) + 1))
            ids = found["id"].to_numpy().astype("<u4").tobytes()
            done.update((p, ids[a:b]) for p, a, b in zip(rest, cuts[:-1].tolist(), cuts[1:].tolist()))
        return done

    def encode_units(self, units: list[str]) -> dict[str, bytes]:
        split = [[p.encode() for p in self.split(u)] for u in units]
        ids = self.encode_pieces(list({p for pieces in split for p in pieces}))
        return {u: b"".join(map(ids.__getitem__, pieces)) for u, pieces in zip(units, split)}

    def decode_runs(self, runs: list[bytes]) -> dict[bytes, bytes]:
        """The bytes that each run of ids stands for."""
        sizes = np.array([len(r) // 4 for r in runs], np.int64)
        starts = np.cumsum(sizes) - sizes
        found = self._ask(
            DECODE_SQL, "run_tokens",
            run=np.repeat(np.arange(len(runs), dtype=np.int32), sizes),
            pos=np.arange(sizes.sum()) - np.repeat(starts, sizes),
            id=np.frombuffer(b"".join(runs), "<u4").astype(np.int32),
        )
        # the bytes of all tokens lie in one buffer, run after run
        parts = found["parts"].combine_chunks().cast(pa.list_(pa.binary()))
        tokens = parts.flatten()
        _, ends, data = tokens.buffers()
        ends = np.frombuffer(ends, np.int32, len(tokens) + 1, 4 * tokens.offset)
        ends = ends[np.concatenate([[0], np.cumsum(parts.value_lengths().to_numpy())])].tolist()
        joined = data.to_pybytes() if data else b""
        out = dict.fromkeys(runs, b"")
        out.update((runs[run], joined[a:b]) for run, a, b in zip(found["run"].to_pylist(), ends, ends[1:]))
        return out


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> Codec:
    """One codec for each vocabulary and Python worker."""
    return Codec(ranks)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of the vocabulary, from ``folder`` or $TOKENIZER_DIR.  It
    is read where the job is built and travels with the tasks (under 1 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def _blocks(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes in one column each."""
    sizes = np.cumsum([len(v.as_buffer() or b"") if v.is_valid else 0 for v in batch[column]] or [0])
    cuts = [0, *(np.flatnonzero(np.diff(sizes // most)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _replaced(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with columns added at its end."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])


def encode(docs: DataFrame, ranks: bytes, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` (binary: ids as little-endian unsigned 32-bit integers)
    and ``n_tokens`` to every document; with ``decoded`` also the bytes that
    these ids decode to, as ``decoded``."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(sent.value)
        known: dict[str, bytes] = {}
        back: dict[bytes, bytes] = {b"": b""}
        for batch in batches:
            for block in _blocks(batch, text, BLOCK_CHARS):
                if len(known) > KNOWN:
                    known, back = {}, {b"": b""}
                units = [codec.units(t or "") for t in block[text].to_pylist()]
                if new := list({u for own in units for u in own if u not in known}):
                    known.update(found := codec.encode_units(new))
                    if decoded:
                        back.update(codec.decode_runs(list({r for r in found.values() if r not in back})))
                runs = [list(map(known.__getitem__, own)) for own in units]
                ids = [b"".join(r) for r in runs]
                more = {"decoded": pa.array([b"".join(map(back.__getitem__, r)) for r in runs], pa.binary())} if decoded else {}
                yield _replaced(block, token_ids=pa.array(ids, pa.binary()),
                                n_tokens=pa.array([len(i) // 4 for i in ids], pa.int64()), **more)

    docs = without(docs, "token_ids", "n_tokens", *["decoded"] * decoded)
    schema = T.StructType([*docs.schema, T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType()),
                           *[T.StructField("decoded", T.BinaryType())] * decoded])
    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for; null ids
    decode to no bytes."""
    sent = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(sent.value)
        for batch in batches:
            for block in _blocks(batch, ids, BLOCK_CHARS):
                rows = [r or b"" for r in block[ids].to_pylist()]
                back = codec.decode_runs(list(set(rows)))
                yield _replaced(block, decoded=pa.array([back[r] for r in rows], pa.binary()))

    tokens = without(tokens, "decoded")
    return tokens.mapInArrow(run, T.StructType([*tokens.schema, T.StructField("decoded", T.BinaryType())]))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text
    that they decode to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode(docs, read_ranks(), decoded=True).select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
