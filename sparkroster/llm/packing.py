"""Pack document pieces into training sequences with minimal padding.

Pieces are sorted by length and assigned round-robin to groups of bounded size, so every group has
the same length distribution as the corpus. Each group is packed independently by `bin_completion`.
Compared with packing globally, this costs about half a sequence per group.
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkroster.llm.bin_completion import pack
from sparkroster.llm.tokens import SEQUENCE_TOKENS
from sparkroster.operators.sequences import number_rows
from sparkroster.sources.storage import materialize_with_metrics

GROUP_PIECES = 4096
# Search budget for a group: the maximum number of bin completions evaluated per piece.
FILLINGS_PER_PIECE = 2.0


def pack_pieces(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    pieces_per_group: int = GROUP_PIECES,
    budget_per_piece: float = FILLINGS_PER_PIECE,
) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset` within it.

    Each row is assigned exactly once, including duplicates and rows with null ids. Empty input
    gives an empty result. Offsets are contiguous from 0. Raises `ValueError` unless every length
    is between 1 and `sequence_tokens`.
    """
    materialized, metrics = materialize_with_metrics(
        pieces.select(
            F.struct("*").alias("row"),
            "length",
            F.xxhash64("doc_id", "piece").alias("lot"),
            F.monotonically_increasing_id().alias("serial"),
        ),
        "pieces",
        pieces=F.count("*"),
        fitting=F.count_if(F.col("length").between(1, sequence_tokens)),
    )
    if metrics["fitting"] < metrics["pieces"]:
        raise ValueError(f"every piece must have from 1 to {sequence_tokens} tokens")

    numbering = number_rows(materialized.drop("row"), ["length", "lot"], "turn")
    num_groups = max(math.ceil(numbering.size / pieces_per_group), 1)
    assignments = (
        numbering.rows.drop("lot")
        .withColumn("group", F.col("turn") % num_groups)
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, sequence_tokens, budget_per_piece),
            "serial bigint, sequence_id bigint, offset bigint",
        )
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    return (
        materialized.join(assignments, "serial")
        .select(row.withField("offset", F.col("offset")).alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated binary `ids`, plus the `doc_ids` and
    `offsets` of its pieces, which a trainer uses to build attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _pack_group(group: pa.Table, capacity: int, budget_per_piece: float) -> pa.Table:
    """Pack one group's pieces. A sequence's id is the row number (`turn`) of its first piece."""
    group = group.sort_by("turn")
    lengths = group["length"].to_pylist()
    row_numbers = group["turn"].to_pylist()
    unassigned_by_length = defaultdict(list)
    for index, length in enumerate(lengths):
        unassigned_by_length[length].append(index)
    sequence_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for sequence in pack(lengths, capacity, math.ceil(budget_per_piece * len(lengths))):
        piece_indices = [unassigned_by_length[length].pop() for length in sequence]
        offset = 0
        for index in piece_indices:
            sequence_ids[index], offsets[index] = row_numbers[piece_indices[0]], offset
            offset += lengths[index]
    return pa.table(
        {"serial": group["serial"], "sequence_id": sequence_ids, "offset": offsets}
    )
