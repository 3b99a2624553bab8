"""Pack documents into training sequences of a few permitted lengths.

Best fit with variable capacities: pieces go, longest first, to the open bin they fill
best. If none has room, a new bin opens with the permitted length that costs least for
each token it can still be filled with. At the end every bin shrinks to the shortest
permitted length that holds its contents.

Pieces are dealt to shards of bounded size by a hash, and each shard is packed by one
task; only a shard's last few bins can stay part empty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096, 8192)
# A sequence costs its length, a share of fixed work worth SEQUENCE_COST tokens, and
# attention, which adds as much as the length itself at ATTENTION_LENGTH tokens.
SEQUENCE_COST = 64
ATTENTION_LENGTH = 32768
# Tokens that a shard has on average.
SHARD_TOKENS = 1 << 23


def sequence_cost(length: int) -> float:
    return SEQUENCE_COST + length + length * length / ATTENTION_LENGTH


def pack(
    sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces of 1 to ``max(lengths)`` tokens.

    Returns for each piece its bin and its offset there, and for each bin its length.
    """
    lengths = sorted(lengths)
    largest = lengths[-1]
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    filled: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(largest + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r tokens
    left = int(sum(sizes))
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            capacity = min(lengths[bisect_left(lengths, size) :], key=lambda c: (cost(c) / min(c, left), c))
            chosen, room = len(filled), capacity
            filled.append(0)
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += size
        left -= size
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array([lengths[bisect_left(lengths, n)] for n in filled], dtype=np.int64)


def pack_documents(
    documents: DataFrame,
    tokens_col: str,
    id_col: str = "doc_id",
    lengths: Sequence[int] = LENGTHS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """One row per piece of a document: ``doc_id`` (whatever ``id_col`` is called), ``start``
    and ``n_tokens`` of the piece in the document, ``shard`` and ``bin``, which together name
    a sequence, ``offset`` of the piece in it and ``capacity``, the sequence's length.

    Documents longer than the longest permitted length are cut into pieces of that
    length and a rest. Documents without tokens (or with a null count) have no piece.
    Repeated rows are packed as often as they occur.
    """
    largest = max(lengths)
    sized = documents.select(F.col(id_col).alias("doc_id"), F.col(tokens_col).cast("long").alias("total")).where("total > 0")
    n_shards = max(1, -(-(sized.agg(F.sum("total")).first()[0] or 0) // shard_tokens))
    pieces = (
        sized.withColumn("start", F.explode(F.expr(f"sequence(0L, total - 1, {largest}L)")))
        .select(
            "doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(largest)).alias("n_tokens"),
            F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_shards)).alias("shard"),
        )
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])  # the same bins if a task runs again
        bins, offsets, capacities = pack(table["n_tokens"].to_numpy(), lengths)
        return (
            table.append_column("bin", pa.array(bins))
            .append_column("offset", pa.array(offsets))
            .append_column("capacity", pa.array(capacities[bins]))
        )

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy("shard").applyInArrow(
        pack_shard, f"doc_id {kind}, start long, n_tokens long, shard long, bin long, offset long, capacity long"
    )
