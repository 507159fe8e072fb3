"""Encode texts as byte-pair tokens by ranked merges, and decode them, with DuckDB queries over the rows of a partition."""

from __future__ import annotations

import base64
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.common import arrow_map, doc_field, slices

#: Texts are cut into these pieces, which are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces up to so many characters take the query that merges one pair of a word in each step.
SHORT = 48
#: Longer pieces are merged in parts of so many bytes, each of which begins in the middle of the one before.
PART = 96
#: Steps that a query for a stretch without recognisable parts takes before the next one goes on, to bound the steps held in memory.
STEPS = 32
#: Pieces whose tokens a worker remembers, and bytes of text that it cuts at a time.
REMEMBERED, CHUNK_BYTES = 300_000, 1_500_000
#: Pieces that one query merges.
GROUP = 8_000

# Each row is a token with the one behind it (-1 at the end of a word); `pos` counts without gaps.
MERGE_SHORT = """
WITH RECURSIVE state(step, word, pos, token, next) AS (
  SELECT 0, word, pos, token, next FROM start
  UNION ALL
  SELECT step + 1, word, pos - (pos > spot)::INT,
         CASE WHEN pos = spot + 1 THEN merged ELSE token END, CASE WHEN pos = spot - 1 THEN merged ELSE next END
  FROM state JOIN (
    SELECT word, (min(merged * 4294967296 + pos) // 4294967296)::INT AS merged, (min(merged * 4294967296 + pos) % 4294967296)::INT AS spot
    FROM state JOIN merges ON first = token AND second = next GROUP BY word
  ) USING (word)
  WHERE pos <> spot
)
SELECT word, list(token ORDER BY pos) AS tokens FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

# Merges every occurrence of a word's best pair in one step where no better pair can come of it, else the first only.
MERGE_LONG = f"""
WITH RECURSIVE state(step, word, pos, token) AS (
  SELECT 0, word, pos, token FROM start
  UNION ALL
  SELECT step + 1, word, row_number() OVER (PARTITION BY word ORDER BY pos) - 1, CASE WHEN taken THEN best ELSE token END
  FROM (
    SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY pos) AS gone
    FROM (
      SELECT *, merged IS NOT DISTINCT FROM best AND CASE WHEN alone THEN pos = first_spot ELSE (pos - run_start) % 2 = 1 END AS taken
      FROM (
        SELECT *, min(CASE WHEN merged = best THEN pos END) OVER (PARTITION BY word) AS first_spot,
               coalesce(max(CASE WHEN merged IS DISTINCT FROM best THEN pos END) OVER (PARTITION BY word ORDER BY pos), -1) AS run_start
        FROM (
          SELECT word, pos, token, step, merged, min(merged) OVER (PARTITION BY word) AS best, bool_or(only_first) OVER (PARTITION BY word) AS alone
          FROM (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY pos) AS next FROM state) LEFT JOIN merges ON first = token AND second = next
        )
      )
    )
    WHERE best IS NOT NULL
  )
  WHERE NOT gone AND step < {STEPS}
)
SELECT word, max(step) AS step, list(token ORDER BY pos) AS tokens
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step) GROUP BY word ORDER BY word
"""

DECODE = """
SELECT doc, unhex(string_agg(hex, '' ORDER BY pos)) AS decoded FROM tokens JOIN vocabulary ON id = token GROUP BY doc ORDER BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank, which is also the id, of each token of a rank file: a line has the token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


class Merger:
    """A DuckDB database in memory with the merge table of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known = ranks, {}
        self.byte = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        early = {part for a, b, merged in merges for part in (a, b) if merged < part}  # what these form may merge before they do
        pairs = pa.table({"first": [m[0] for m in merges], "second": [m[1] for m in merges], "merged": [m[2] for m in merges], "only_first": [m[2] in early for m in merges]})
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB"})
        self.db.execute("CREATE TABLE merges AS SELECT first::INT AS first, second::INT AS second, merged::BIGINT AS merged, only_first FROM pairs")
        words = pa.table({"id": list(ranks.values()), "hex": [t.hex() for t in ranks]})
        self.db.execute("CREATE TABLE vocabulary AS SELECT id::INT AS id, hex FROM words")
        self.forget()

    def forget(self) -> None:
        self.known, self.tokens, self.ends = {}, np.empty(0, np.int32), np.zeros(1, np.int64)

    def _merge(self, words: list[np.ndarray], query: str) -> pa.Table:
        sizes = np.array([len(w) for w in words])
        token, ends = np.concatenate(words), sizes.cumsum()
        next_token = np.append(token[1:], -1)
        next_token[ends - 1] = -1
        pos = np.arange(len(token)) - np.repeat(ends - sizes, sizes)
        start = pa.table({"word": np.repeat(np.arange(len(words)), sizes), "pos": pos.astype(np.int32), "token": token, "next": next_token.astype(np.int32)})
        return self.db.sql(query).to_arrow_table()

    def _keep(self, pieces: list[str], tokens: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.tokens = np.append(self.tokens, tokens.astype(np.int32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))

    def learn(self, pieces: list[str]) -> None:
        """Find the tokens of pieces that aren't known yet."""
        whole = {p: self.ranks.get(p.encode()) for p in pieces}
        direct = [p for p, token in whole.items() if token is not None]
        self._keep(direct, np.array([whole[p] for p in direct]), np.ones(len(direct), np.int64))
        in_bytes = lambda p: self.byte[np.frombuffer(p.encode(), np.uint8)]
        rest = [p for p, token in whole.items() if token is None]
        short = [p for p in rest if len(p) <= SHORT]
        for first in range(0, len(short), GROUP):
            group = short[first : first + GROUP]
            tokens = self._merge([in_bytes(p) for p in group], MERGE_SHORT)["tokens"].combine_chunks()
            self._keep(group, tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy())
        for piece in [p for p in rest if len(p) > SHORT]:
            tokens = self._merge_long(in_bytes(piece))
            self._keep([piece], tokens, np.array([len(tokens)]))

    def _merge_long(self, data: np.ndarray) -> np.ndarray:
        """The tokens of a long piece, put together from those of its parts; the time grows with the length.

        No merge crosses the border of two tokens if none does in their own bytes alone. So tokens are right if every two
        neighbours are neighbours in some part. That holds if parts are joined at a token that both have in the same
        place. Where two parts have none, as in a long run of one character, they are merged again as one.
        """
        half = PART // 2
        starts = range(0, max(1, len(data) - half), half)
        parts = []
        for first in range(0, len(starts), GROUP // 4):
            group = starts[first : first + GROUP // 4]
            tokens = self._merge([data[a : a + PART] for a in group], MERGE_SHORT)["tokens"]
            parts += [(a, min(a + PART, len(data)), self._placed(a, np.array(t, np.int64))) for a, t in zip(group, tokens.to_pylist(), strict=True)]
        while True:
            shared = [np.intersect1d(a[2][a[2] >> 32 >= b[0]], b[2][b[2] >> 32 < a[1]], assume_unique=True)[:1] for a, b in pairwise(parts)]
            if all(map(len, shared)):
                break
            groups = [[parts[0]]]
            for part, joint in zip(parts[1:], shared, strict=True):
                groups.append([part]) if len(joint) else groups[-1].append(part)
            parts = [g[0] if len(g) == 1 else self._merge_stretch(data, g[0][0], g[-1][1]) for g in groups]
        edges = [0, *(int(joint[0]) for joint in shared), 1 << 62]
        placed = np.concatenate([p[2][(p[2] >= a) & (p[2] < b)] for p, (a, b) in zip(parts, pairwise(edges), strict=True)])
        return placed & 0xFFFFFFFF

    def _placed(self, start: int, tokens: np.ndarray) -> np.ndarray:
        """Tokens with the place of their first byte in the upper half of each number."""
        sizes = self.sizes[tokens]
        return (start + sizes.cumsum() - sizes) << 32 | tokens

    def _merge_stretch(self, data: np.ndarray, start: int, end: int) -> tuple[int, int, np.ndarray]:
        step, state = STEPS, data[start:end]
        while step == STEPS:
            found = self._merge([state], MERGE_LONG)
            step, state = found["step"][0].as_py(), np.array(found["tokens"][0].as_py(), np.int32)
        return start, end, self._placed(start, state.astype(np.int64))

    def encode(self, texts: list[str], cut: regex.Pattern) -> pa.ListArray:
        """A list of token ids for each text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        pieces = [cut.findall(t) for t in texts]
        self.learn([p for p in set(chain.from_iterable(pieces)) if p not in self.known])
        per_text = np.array([len(p) for p in pieces])
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), np.int64, per_text.sum())
        starts = self.ends[which]
        sizes = self.ends[which + 1] - starts
        ends = np.append(0, sizes.cumsum())
        ids = self.tokens[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        return pa.ListArray.from_arrays(ends[np.append(0, per_text.cumsum())].astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes of each list of token ids; an empty or null list gives none."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        token = ids.flatten().to_numpy()
        tokens = pa.table({"doc": np.repeat(np.arange(len(ids)), sizes), "pos": np.arange(len(token)), "token": token})
        decoded = [b""] * len(ids)
        for doc, text in self.db.execute(DECODE).fetchall():
            decoded[doc] = text
        return decoded


_mergers: dict[int, Merger] = {}


def merger_for(ranks: dict[bytes, int]) -> Merger:
    """The merger of a vocabulary; a worker keeps the latest one, with the pieces it knows, for its next tasks."""
    key = hash(frozenset(ranks.items()))
    if key not in _mergers:
        _mergers.clear()
        _mergers[key] = Merger(ranks)
    return _mergers[key]


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """All columns of `docs` as the struct `doc`, and its text's token ids as the array `ids`.

    A piece that is a token becomes that token. In any other, the adjacent pair whose union has the lowest rank is merged,
    the leftmost of equals first, until no pair forms a token. A null or empty text has an empty array. Rows are treated
    one by one, so repeated rows and an empty table need nothing else. `ranks` must hold all single bytes.
    """
    import pyarrow.compute as pc

    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        merger, cut = merger_for(shared.value), regex.compile(pattern)
        for batch in batches:
            for part in slices(batch, pc.binary_length(doc_field(batch, text_col)), CHUNK_BYTES):
                texts = [t or "" for t in doc_field(part, text_col).to_pylist()]
                yield {"doc": part.column("doc"), "ids": merger.encode(texts, cut)}

    return arrow_map(docs.select(F.struct("*").alias("doc")), run, f"doc {docs.schema.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """All columns of `encoded` as the struct `doc`, and the bytes that its token ids stand for as `decoded`.

    Each partition joins tokens and vocabulary and puts the parts together in order. An id that isn't in the vocabulary
    stands for nothing, as does a null or empty array.
    """
    import pyarrow.compute as pc

    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        merger = merger_for(shared.value)
        for batch in batches:
            for part in slices(batch, pc.list_value_length(doc_field(batch, ids_col)), CHUNK_BYTES // 4):
                yield {"doc": part.column("doc"), "decoded": merger.decode(doc_field(part, ids_col))}

    return arrow_map(encoded.select(F.struct("*").alias("doc")), run, f"doc {encoded.schema.simpleString()}, decoded binary")
