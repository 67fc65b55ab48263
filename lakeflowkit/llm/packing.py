"""Packing documents into training sequences of a fixed length.

Documents are encoded and cut into pieces: one that is longer than a sequence is cut into
whole sequences, its remainder being the first piece. The short rows that describe the pieces
are dealt into groups, and each group is packed on its own: best fit, longest piece first,
then a local search that takes the emptiest sequence and trades its pieces for smaller ones
elsewhere, one for one, one for two or two for one, or moves them, until it is empty. Every
trade makes a fuller sequence fuller, so the sum of squared fills grows. The search ends when no
sequence has a trade left, or when the sequences are as few as their total length allows.

A null text counts as empty: its document is the end id alone. Repeated rows are packed once
each. An empty table gives no sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflowkit.llm.token_files import crc32
from lakeflowkit.llm.token_ids import encode_ended, text_runs

GROUP_PIECES = 40_000
"""Pieces that one packing group aims at; a group leaves about one sequence part-filled."""

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Bins:
    """Part-filled sequences, indexed by free space and by what each could give away.

    ``totals[most][room]`` has bit t set if a sequence with that much room holds up to ``most``
    pieces of t ids together; ``holders`` says which sequences do. Such a sequence has place for room + t
    ids, and ``places[most]`` has a bit for each place that exists, which tells at once whether any trade is left.
    """

    def __init__(self, lengths: list[int], bins: list[list[int]], room: list[int], capacity: int):
        self.lengths, self.bins, self.room, self.capacity = lengths, bins, room, capacity
        self.totals: tuple[dict[int, int], ...] = ({}, defaultdict(int), defaultdict(int))
        self.holders: dict[tuple[int, int, int], dict[int, tuple[int, ...]]] = defaultdict(dict)
        self.places = [0, 0, 0]
        self.made = [[0] * (2 * capacity + 1) for _ in range(3)]

    def gifts(self, b: int) -> Iterator[tuple[int, int, tuple[int, ...]]]:
        """Sets of one or two pieces, one for each choice of lengths: their number, their total and the pieces."""
        alike: dict[int, list[int]] = defaultdict(list)
        for i in self.bins[b]:
            alike[self.lengths[i]].append(i)
        for size, items in alike.items():
            yield 1, size, (items[0],)
            if len(items) > 1:
                yield 2, 2 * size, (items[0], items[1])
        for (one, items), (two, others) in combinations(alike.items(), 2):
            yield 2, one + two, (items[0], others[0])

    def _entries(self, b: int) -> Iterator[tuple[int, int, tuple[int, ...]]]:
        yield 1, 0, ()
        yield 2, 0, ()
        for count, total, items in self.gifts(b):
            yield 2, total, items
            if count == 1:
                yield 1, total, items

    def add(self, b: int) -> None:
        room = self.room[b]
        for most, total, items in self._entries(b):
            holders = self.holders[most, room, total]
            if not holders:
                self.totals[most][room] |= 1 << total
                self.places[most] |= 1 << (room + total)
                self.made[most][room + total] += 1
            holders[b] = items

    def remove(self, b: int) -> None:
        room = self.room[b]
        for most, total, _ in self._entries(b):
            holders = self.holders[most, room, total]
            if holders.pop(b, None) is not None and not holders:
                self.totals[most][room] &= ~(1 << total)
                self.made[most][room + total] -= 1
                if not self.made[most][room + total]:
                    self.places[most] &= ~(1 << (room + total))
        for most in (1, 2):
            if not self.totals[most][room]:
                del self.totals[most][room]

    def trade(self, size: int, most: int, fill: int) -> tuple[int, tuple[int, ...]] | None:
        """The sequence that takes ``size`` ids from one of ``fill`` ids for the fewest back.

        It gives up to ``most`` pieces, and the trade raises the sum of squared fills.
        """
        if not self.places[most] >> size & ((1 << (self.capacity - fill)) - 1):
            return None
        best, at = size, None
        for room, totals in self.totals[most].items():
            least = max(0, size - room)
            if found := totals >> least:
                total = least + (found & -found).bit_length() - 1
                if total < min(best, size + self.capacity - room - fill):
                    best, at = total, room
                    if not best:
                        break
        return None if at is None else next(iter(self.holders[most, at, best].items()))


def _drain(search: _Bins, victim: int) -> bool:
    """Trade and move the pieces of one sequence away; tell whether any trade was found."""
    bins, lengths, moved = search.bins, search.lengths, False
    while items := bins[victim]:
        fill = sum(lengths[i] for i in items)
        for count, size, given in sorted(search.gifts(victim), key=lambda x: -x[1]):
            if found := search.trade(size, 3 - count, fill):
                break
        else:
            break
        other, back = found
        search.remove(other)
        bins[other] = [i for i in bins[other] if i not in back] + list(given)
        bins[victim] = [i for i in items if i not in given] + list(back)
        search.room[other] -= size - sum(lengths[i] for i in back)
        if search.room[other]:
            search.add(other)
        moved = True
    search.room[victim] = search.capacity - sum(lengths[i] for i in bins[victim])
    return moved


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place pieces, given by length, into as few sequences as the search finds."""
    bins: list[list[int]] = []
    room: list[int] = []
    free: dict[int, list[int]] = defaultdict(list)
    open_rooms = 0  # bit r is set if a sequence with r free places exists
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        if fits := open_rooms >> size:
            left = (fits & -fits).bit_length() - 1
            b = free[left + size].pop()
            if not free[left + size]:
                open_rooms ^= 1 << (left + size)
            bins[b].append(i)
        else:
            b, left = len(bins), capacity - size
            bins.append([i])
            room.append(0)
        room[b] = left
        if left:
            if not free[left]:
                open_rooms |= 1 << left
            free[left].append(b)

    spare = sum(room)
    if spare >= capacity:
        search = _Bins(lengths, bins, room, capacity)
        for b in range(len(bins)):
            if room[b]:
                search.add(b)
        traded = True
        while traded:
            traded = False
            for victim in sorted(range(len(bins)), key=room.__getitem__, reverse=True):
                if spare < capacity:
                    return [b for b in bins if b]
                if bins[victim] and room[victim]:
                    search.remove(victim)
                    traded |= _drain(search, victim)
                    if bins[victim]:
                        search.add(victim)
                    else:
                        spare -= capacity
    return [b for b in bins if b]


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: its document, number, first id, length and checksum of its ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_runs(batch):
                ids, offsets = encode_ended(tokenizer, part.column(1), end_id)
                rows = []
                for doc, a, b in zip(part.column(0).to_pylist(), offsets, offsets[1:]):
                    edges = [a, *range(a + ((b - a) % capacity or capacity), b + 1, capacity)]
                    rows += [(doc, k, x - a, y - x, crc32(ids[x:y]))
                             for k, (x, y) in enumerate(zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(cut, PIECE)


def pack_pieces(rows: DataFrame, capacity: int, work_dir: str) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    The rows are written to ``work_dir`` first, so that nothing is encoded twice.
    """
    rows.write.parquet(work_dir)
    rows = rows.sparkSession.read.parquet(work_dir)
    groups = max(1, rows.count() // GROUP_PIECES)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, held = TaskContext.get().partitionId() << 40, []

        def place(part: pd.DataFrame) -> pd.DataFrame:
            nonlocal first
            bins = pack_lengths(part["length"].tolist(), capacity)
            order = np.fromiter((i for b in bins for i in b), np.int64, len(part))
            part = part.iloc[order]
            count = np.fromiter(map(len, bins), np.int64, len(bins))
            ends = part["length"].to_numpy().cumsum()
            base = np.concatenate([[0], ends])[np.cumsum(count) - count]
            part = part.assign(sequence_id=first + np.repeat(np.arange(len(bins)), count),
                               offset=ends - part["length"].to_numpy() - np.repeat(base, count))
            first += len(bins)
            return part

        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= 2 * GROUP_PIECES:
                yield place(pd.concat(held))
                held = []
        if held:
            yield place(pd.concat(held))

    fields = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes)
    return (rows.repartition(groups, F.xxhash64("doc_id", "piece"))
            .mapInPandas(pack, f"{fields}, sequence_id long, offset long"))
