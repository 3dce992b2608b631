"""Packing documents into token sequences with a grouping genetic algorithm.

Documents are tokenized and cut into pieces of at most one sequence. Pieces are
dealt to shards of bounded size. Several islands evolve packings of each shard:
a crossover injects whole well-filled sequences of one parent into the other,
drops the sequences that then hold a piece twice, and places the displaced
pieces again by best fit. The islands' elites migrate between epochs through a
stored table. The emptiest sequences of all shards are packed again together.
"""

from __future__ import annotations

import json
import random
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fewlabel.llm.common import small_batches, stored, worker_memo
from fewlabel.llm.token_counts import byte_letters

GAP = re.compile(r"[\x20\t\n\r]+")
#: Characters that str.split takes for white space and tokenizers do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Marks at the end of a word that tokenizers split from its letters.
MARKS = ".,;:!?#$%&*|"
#: Bytes of encoded words that a worker keeps, about.
MEMO_BYTES = 32 << 20
#: Pieces of a shard, about, however short they are.
SHARD_PIECES = 1_000_000
END_OF_TEXT = 1
PIECE = "piece int, start long, length long, ids_crc32 long"


def word_encoder(spec: dict):
    """Token ids of lower-case words of Latin letters, many at a time; None if the file does not fit.

    For byte-level BPE with word ends whose ids follow the order of its merges.
    A byte that no letter uses closes each word, so that the same merges run in
    a faster encoder. Takes words, gives their ids as little-endian bytes.
    """
    model = spec["model"]
    vocab, end = model["vocab"], model.get("end_of_word_suffix")
    added = {t["content"] for t in spec["added_tokens"]}
    ids = [vocab.get("".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    if model["type"] != "BPE" or not end or model.get("dropout") or ids != sorted(ids, key=lambda i: (i is None, i)):
        return None
    import tiktoken

    letters, ranks = byte_letters(), {}
    for t, i in vocab.items():
        if t not in added:
            core, closed = (t[: -len(end)], b"\0") if t.endswith(end) else (t, b"")
            ranks.setdefault(bytes(letters[c] for c in core) + closed, i)
    closing = np.zeros(max(vocab.values()) + 1, dtype=bool)
    closing[[i for b, i in ranks.items() if len(b) > 1 and b.endswith(b"\0")]] = True
    e = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(words: list[str]) -> list[bytes]:
        found = np.array(e.encode_ordinary("\0".join(words) + "\0"), dtype="<u4")
        ends = (np.flatnonzero(closing[found]) + 1) * 4
        data = found.tobytes()
        return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    return encode


def load_encoder(spec: str):
    """A function from a text to its token ids as little-endian bytes.

    For tokenizers that drop white space and split letters from punctuation: a
    text's ids are those of its words in order, so each frequent word is encoded
    once per worker. Special strings inside a text count as the library's
    default has it.
    """
    from tokenizers import Tokenizer

    t = Tokenizer.from_str(spec)
    t.no_truncation()
    t.no_padding()
    fast = word_encoder(json.loads(spec))
    whole = lambda word: np.array(t.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
    memo: dict[str, bytes] = {}
    used = 0

    def learn(words: set[str]) -> None:
        plain: dict[str, list[tuple[str, str]]] = {}
        for w in words:
            core = w.rstrip(MARKS)
            if fast and core.isalpha() and max(core) < "\u0100":
                plain.setdefault(core.lower(), []).append((w, w[len(core) :]))
            else:
                memo[w] = whole(w)
        if plain:
            for b, forms in zip(fast(list(plain)), plain.values()):
                for w, tail in forms:
                    if tail and tail not in memo:
                        memo[tail] = whole(tail)
                    memo[w] = b + memo[tail] if tail else b

    def encode(text: str) -> bytes:
        nonlocal used
        if used > MEMO_BYTES:
            memo.clear()
            used = 0
        words = GAP.split(text) if SEPARATORS.search(text) else text.split()
        unknown = {w for w in set(words) if w not in memo}
        if unknown:
            learn(unknown)
            used += sum(200 + 2 * len(w) + len(memo[w]) for w in unknown)
        return b"".join([memo[w] for w in words])

    return encode


def cut_pieces(docs: DataFrame, tokenizer: str, size: int = 4096, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of each piece of each document, with its place and a checksum of its ids.

    A document is its tokens and an end token; only longer ones are cut, into
    pieces of ``size`` tokens and a rest. A null text counts as empty and gives
    a piece of one token. ``tokenizer`` is a tokenizers file that drops white
    space, read where this is called.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = StructType(docs.select(*keep).schema.fields + StructType.fromDDL(PIECE).fields)
    names = schema.fieldNames()
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_memo(("encoder", shipped.value), lambda: load_encoder(shipped.value))
        for b in batches:
            rows: list[tuple] = []
            for i, t in enumerate(b.column(b.num_columns - 1)):  # one text at a time, as all together take much memory
                ids = encode(t.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((i, k, at // 4, len(part) // 4, zlib.crc32(part)))
            if not rows:
                continue
            i, *columns = (np.array(c) for c in zip(*rows))
            kept = [c.take(pa.array(i)) for c in b.columns[:-1]]
            made = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*kept, *made], names=names)

    return docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text")).mapInArrow(run, schema)


def stored_pieces(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """The pieces of :func:`cut_pieces`, written once, with few texts at a time in memory."""
    with small_batches(docs.sparkSession):
        return stored(cut_pieces(docs, tokenizer, **options), "pieces")


class Packer:
    """Packings of one shard: lists of sequences, each a list of piece numbers."""

    def __init__(self, lengths: list[int], size: int, seed: int):
        self.lengths, self.size, self.random = lengths, size, random.Random(seed)
        self.least = -(-sum(lengths) // size)

    def best_fit(self, groups: list[list[int]], pieces: list[int]) -> list[list[int]]:
        """Place each piece where the least room remains; open a sequence if none fits."""
        groups = [list(g) for g in groups]
        by_room: dict[int, list[int]] = {}
        rooms = 0  # bit r is set where a sequence with room r exists
        for g, members in enumerate(groups):
            room = self.size - sum(self.lengths[i] for i in members)
            by_room.setdefault(room, []).append(g)
            rooms |= 1 << room
        for i in pieces:
            need = self.lengths[i]
            fitting = rooms >> need
            if fitting:
                room = need + (fitting & -fitting).bit_length() - 1
                g = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                groups[g].append(i)
            else:
                room, g = self.size, len(groups)
                groups.append([i])
            by_room.setdefault(room - need, []).append(g)
            rooms |= 1 << (room - need)
        return groups

    def fill(self, group: list[int]) -> int:
        return sum(self.lengths[i] for i in group)

    def fitness(self, groups: list[list[int]]) -> tuple[int, int]:
        """Fewer sequences, then more unequal ones, which leave more room together."""
        return -len(groups), sum(self.fill(g) ** 2 for g in groups)

    def first(self, noise: float) -> list[list[int]]:
        order = sorted(range(len(self.lengths)), key=lambda i: -self.lengths[i] * (1 + noise * self.random.random()))
        return self.best_fit([], order)

    def cross(self, a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
        """``a`` with some well-filled sequences of ``b``; displaced pieces are placed anew."""
        full = sorted(b, key=self.fill, reverse=True)[: max(1, len(b) // 2)]
        injected = self.random.sample(full, max(1, len(full) // 4))
        taken = {i for g in injected for i in g}
        whole, loose = [], []
        # The emptiest sequences are opened as well, or their room would stay.
        emptiest = {id(g) for g in sorted(a, key=self.fill)[: max(1, len(a) // 20)]}
        for g in a:
            if id(g) in emptiest or not taken.isdisjoint(g):
                loose += [i for i in g if i not in taken]
            else:
                whole.append(g)
        return self.best_fit(whole + injected, sorted(loose, key=lambda i: -self.lengths[i]))

    def evolve(self, elites: list[list[list[int]]], population: int, generations: int) -> list[list[int]]:
        """The best packing found; stops early where no packing can be smaller."""
        pool = elites or [self.first(0)]
        if -self.fitness(pool[0])[0] > self.least:
            pool += [self.first(0.1 * (k + 1)) for k in range(population - len(pool))]
        for _ in range(generations):
            pool.sort(key=self.fitness, reverse=True)
            if len(pool[0]) <= self.least or len(pool) < 2:
                break
            child = self.cross(*self.random.sample(pool, 2))
            pool = [*pool[: population - 1], child]
        return max(pool, key=self.fitness)


def pack(pieces: DataFrame, size: int = 4096, islands: int = 2, epochs: int = 2, shard_tokens: int = 8_000_000, level: int = 0) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, each sequence gapless from 0.

    A row of ``length`` tokens (1 to ``size``) is one piece; equal rows are
    pieces of their own, and other columns may hold nulls. Shards hold about
    ``shard_tokens`` tokens and ``SHARD_PIECES`` pieces at most, whatever the size
    of the input. With several shards, the two emptiest sequences of each
    are taken apart and packed again as a smaller problem of the same kind.
    """
    columns = pieces.columns
    total, rows = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    shards = max(1, round(total / shard_tokens), round(rows / SHARD_PIECES))
    tied = pieces.withColumn("_tie", F.xxhash64(*columns, F.lit(level)))
    dealt = tied.withColumn("_shard", F.pmod("_tie", F.lit(shards)).cast("int"))
    elites = None
    for epoch in range(epochs):
        elites = stored(_evolve(dealt, elites, size, islands, epoch), "packing_elites")
    best = elites.groupBy("_shard").agg(F.max_by("_groups", F.struct("_count", "_square", "_island")).alias("_groups"))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long").add("_again", "boolean")

    def place(key: tuple[pa.Scalar], rows: pa.Table, chosen: pa.Table) -> pa.Table:
        # Packings number the pieces from the longest on; equally long ones are interchangeable.
        rows = rows.sort_by([("length", "descending"), ("_tie", "ascending")])
        group = np.asarray(chosen["_groups"][0].as_py())
        order = np.argsort(group, kind="stable")
        length = rows["length"].to_numpy()
        fill = np.bincount(group, weights=length)
        before = np.cumsum(length[order]) - length[order]
        starts = np.concatenate([[0], np.cumsum(fill)[:-1]])
        offset = np.empty(len(rows), dtype=np.int64)
        offset[order] = before - starts[group[order]]
        emptiest = np.argsort(fill, kind="stable")[:2]
        sequence = (level << 56) + (key[0].as_py() << 28) + group.astype(np.int64)
        placed = (sequence, offset, np.isin(group, emptiest) & (shards > 1))
        return pa.table([*(rows[c] for c in columns), *map(pa.array, placed)], names=schema.fieldNames())

    placed = stored(dealt.groupBy("_shard").cogroup(best.groupBy("_shard")).applyInArrow(place, schema), "packed")
    done = placed.where("not _again").drop("_again")
    if shards == 1:
        return done
    return done.unionByName(pack(placed.where("_again").select(*columns), size, islands, epochs, shard_tokens, level + 1))


def _evolve(dealt: DataFrame, elites: DataFrame | None, size: int, islands: int, epoch: int) -> DataFrame:
    """One epoch of every island: its best packing as a group number per piece."""
    spark = dealt.sparkSession
    homes = dealt.select("_shard", "length").withColumn("_island", F.explode(F.array(*map(F.lit, range(islands)))))
    # All islands of a shard get each other's elites.
    guests = "_shard int, _groups array<int>, _island int"
    visiting = (
        spark.createDataFrame([], guests) if elites is None
        else elites.select("_shard", "_groups", F.explode(F.array(*map(F.lit, range(islands)))).alias("_island"))
    )

    def run(key: tuple, rows: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        lengths = sorted(rows["length"].tolist(), reverse=True)
        packer = Packer(lengths, size, hash((int(key[0]), int(key[1]), epoch)))
        found = []
        for groups in guests["_groups"]:
            members: dict[int, list[int]] = {}
            for i, g in enumerate(groups):
                members.setdefault(int(g), []).append(i)
            found.append(list(members.values()))
        best = packer.evolve(found, population=6, generations=20)
        at = np.empty(len(lengths), dtype=np.int32)
        for g, members in enumerate(best):
            at[members] = g
        count, square = packer.fitness(best)
        return pd.DataFrame({"_shard": [key[0]], "_island": [key[1]], "_count": [count], "_square": [float(square)], "_groups": [at]})

    return (
        homes.groupBy("_shard", "_island").cogroup(visiting.groupBy("_shard", "_island"))
        .applyInPandas(run, "_shard int, _island int, _count int, _square double, _groups array<int>")
    )
