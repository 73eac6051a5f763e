"""Documents as token ids, packed into as few training sequences as possible."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivum.session import materialize

# How the vocabulary splits text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = "doc_id {}, piece int, start long, length long, ids binary, ids_crc32 long"
GROUP_PIECES = 1 << 17


@lru_cache(maxsize=1)
def _encoders(vocabulary: str) -> tuple[tiktoken.Encoding, tokenizers.Tokenizer]:
    """Two encoders that give the same ids: a fast one from the rank file, and the tokenizer itself."""
    path = os.path.expandvars(vocabulary)
    exact = tokenizers.Tokenizer.from_file(f"{path}.json")
    with open(f"{path}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    special = {token.content: number for number, token in exact.get_added_tokens_decoder().items()}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special), exact


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of a whole text. The fast encoder gives up on white space over a million characters long."""
    fast, exact = _encoders(vocabulary)
    try:
        ids = fast.encode(text, allowed_special="all")
    except ValueError:
        ids = exact.encode(text, add_special_tokens=False).ids
    return np.array(ids, "<u4")


def cut_into_pieces(docs: DataFrame, vocabulary: str, capacity: int, end: int) -> DataFrame:
    """Each document's ids with ``end`` after them; longer ones than ``capacity`` are cut so that only the first piece
    is shorter."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.append(token_ids(batch.column("text")[row].as_py() or "", vocabulary), np.uint32(end)).astype("<u4")
                ends = np.arange(len(ids), 0, -capacity)[::-1]
                starts = np.append(0, ends[:-1])
                parts = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([batch.column("doc_id").slice(row, 1)] * len(parts)), pa.array(range(len(parts)), pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(ends - starts, pa.int64()), pa.array(parts, pa.binary()),
                     pa.array(map(zlib.crc32, parts), pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE.format(dict(docs.dtypes)["doc_id"]))


def fewest_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing can go below; ``counts[x]`` pieces have length ``x``.

    Dual feasible functions replace lengths so that whatever fits into one sequence still does; the new lengths, added
    up and divided by the capacity, are then a lower bound. One family drops pieces below a limit and fills up those
    that leave less than it. The other rounds lengths to multiples of a fraction of the capacity.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1, dtype=np.int64)
    total, number = np.cumsum(counts * lengths), np.cumsum(counts)
    limit = np.arange(capacity // 2 + 1)
    dropped = np.where(limit > 0, total[np.maximum(limit - 1, 0)], 0)
    filled = (number[-1] - number[capacity - limit]) * capacity
    best = -(-int((total[capacity - limit] - dropped + filled).max()) // capacity)
    for parts in range(1, 33):
        scaled, rest = np.divmod((parts + 1) * lengths, capacity)
        # In units of capacity * parts: whole multiples keep their length, others are rounded down.
        weight = np.where(rest == 0, lengths * parts, scaled * capacity)
        best = max(best, -(-int((counts * weight).sum()) // (capacity * parts)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece: longest first, each into the fullest sequence that still takes it."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Sequences by the room left in them; bit r is set while some sequence has room r.
    rooms, made = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        wide = rooms >> length
        if wide:
            free = length + (wide & -wide).bit_length() - 1
            target = room[free].pop()
            if not room[free]:
                rooms ^= 1 << free
        else:
            free, target, made = capacity, made, made + 1
        sequence[i], offset[i] = target, capacity - free
        room[free - length].append(target)
        rooms |= 1 << free - length
    return sequence, offset


def _pack_in_groups(pieces: DataFrame, capacity: int, turn: int) -> DataFrame:
    """Pack pieces (``number``, ``length``) in groups of bounded size that are drawn anew each ``turn``.

    Adds the ``sequence``, named after its first piece, the ``offset``, and ``loose``: whether another grouping could
    save the sequence. In a group that needs no more sequences than its lower bound, that is only the emptiest one;
    in others, each one with room left.
    """
    groups = -(-pieces.count() // GROUP_PIECES)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths, numbers = group["length"].to_numpy(), group["number"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths)
        loose = filled < capacity
        if len(filled) == fewest_sequences(np.bincount(lengths, minlength=capacity + 1)):
            loose &= np.arange(len(filled)) == filled.argmin()
        names = np.zeros(len(filled), np.int64)
        names[sequence[offset == 0]] = numbers[offset == 0]
        return pd.DataFrame({"number": numbers, "length": lengths, "sequence": names[sequence], "offset": offset,
                             "loose": loose[sequence]})

    group = F.pmod(F.xxhash64("number", F.lit(turn)), F.lit(max(groups, 1)))
    return materialize(pieces.select("number", "length", group.alias("part")).groupBy("part").applyInPandas(
        pack, "number long, length long, sequence long, offset long, loose boolean"))


def place_pieces(pieces: DataFrame, capacity: int, turns: int = 8) -> DataFrame:
    """A sequence and an offset for each piece (``number``, ``length``), in as few sequences as possible.

    Groups of pieces are packed apart. While there are more sequences than the lower bound for all pieces, those that
    another grouping could save give up their pieces. These are exchanged between the groups and packed again, as long
    as that saves sequences and at most ``turns`` times.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n

    def made(placed: DataFrame) -> int:
        return placed.where("offset = 0").count()

    placed = _pack_in_groups(pieces, capacity, 0)
    settled, spare = [], made(placed) - fewest_sequences(counts)
    for turn in range(1, turns + 1):
        if spare <= 0:
            break
        loose = placed.where("loose")
        again = _pack_in_groups(loose, capacity, turn)
        saved = made(loose) - made(again)
        if saved <= 0:
            break
        settled.append(placed.where("not loose"))
        placed, spare = again, spare - saved
    for part in settled:
        placed = placed.unionByName(part)
    return placed.select("number", F.col("sequence").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, *, capacity: int = 2048, vocabulary: str = "$TOKENIZER_DIR/byte_bpe_50k",
                   end: int = 0) -> DataFrame:
    """Token ids of all documents, placed in as few sequences of at most ``capacity`` ids as possible.

    ``vocabulary`` names a tokenizer's ``.json`` and ``.tiktoken`` files without their endings; each worker reads them,
    with environment variables in the name replaced. ``end`` follows each document's ids. Returns per piece of a
    document: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids`` (little-endian, 32 bits
    each), ``ids_crc32``, ``sequence_id`` and ``offset``. ``join_sequences`` puts the sequences together.

    Documents are cut only if they are longer than a sequence. Null and empty texts are one ``end`` each. Rows with a
    null or repeated ``doc_id`` are packed like others. Other columns are left out. An empty table gives no rows.
    """
    pieces = materialize(cut_into_pieces(docs, vocabulary, capacity, end).withColumn("number", F.monotonically_increasing_id()))
    placed = place_pieces(pieces.select("number", "length"), capacity)
    return pieces.join(placed, "number").drop("number")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence (``sequence_id``, ``ids``) from its packed pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"])).alias("ids"))
