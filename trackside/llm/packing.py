"""Pack tokenized documents into fixed-length training sequences with little padding.

Each document fills as many full sequences as possible, and its remainder is kept as one piece. Each
partition packs the remainders into a bounded number of open windows (bins) using online best-fit
bin packing. When a piece fits in none and the limit is reached, the fullest window is closed and a
new one is opened. Windows still open at the end are merged across partitions. Only those are
shuffled, and task memory is independent of the input size.
"""

import bisect
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trackside.llm.arrays import iter_slices_by_size
from trackside.llm.bpe import CHUNK_BYTES, Encoder
from trackside.llm.pretokenizer import PreTokenizer
from trackside.llm.text import to_valid_utf8
from trackside.llm.vocabulary import Vocabulary
from trackside.schemas import BINARY, BOOLEAN, LONG, build_schema
from trackside.workspace import materialize

_ID_BYTES = 4
_PIECES_PER_BATCH = 2_000

# A sequence id holds the id of the task that emitted it, followed by a counter of this many bits.
_COUNTER_BITS = 32
_TASK_MERGE_THRESHOLD = 1 << 30
_PARTITIONS_PER_MERGE = 64

_PIECE_SCHEMA = build_schema(
    doc_id=LONG, start=LONG, length=LONG, doc_tokens=LONG, ids=BINARY
)
_PACKED_PIECE_SCHEMA = build_schema(
    _PIECE_SCHEMA, sequence_id=LONG, offset=LONG, closed=BOOLEAN
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 1024,
    end_id: int = 0,
    open_windows: int = 256,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``; ``start``, its token offset within the document;
    ``length``; ``doc_tokens``; ``ids``, as little-endian unsigned 32-bit integers; ``sequence_id``;
    and ``offset`` within the sequence, contiguous from 0. Sequence ids are unique but not dense.

    Null or empty text produces only ``end_id``. Rows are not deduplicated, and a null ``doc_id``
    stays null. Other columns are ignored.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError("sequence_length and open_windows must be positive")
    pretokenizer = PreTokenizer.build()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenise_and_split(
            batches, Encoder(vocabulary, pretokenizer), sequence_length, end_id
        )
        windows = pack_best_fit(pieces, sequence_length, open_windows)
        return _to_record_batches(windows, TaskContext.get().partitionId())

    def merge_open_windows(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        longest_first = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending")]
        )
        pieces = map(
            Piece, *(longest_first[name].to_pylist() for name in Piece._fields)
        )
        windows = pack_best_fit(
            pieces, sequence_length, open_windows * _PARTITIONS_PER_MERGE
        )
        batches = _to_record_batches(windows, _TASK_MERGE_THRESHOLD + key[0].as_py())
        return pa.Table.from_batches(batches, to_arrow_schema(_PACKED_PIECE_SCHEMA))

    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    packed_df = materialize(
        texts.mapInArrow(pack_partition, _PACKED_PIECE_SCHEMA), "packed"
    )
    merge_key = F.floor(
        F.shiftright("sequence_id", _COUNTER_BITS) / _PARTITIONS_PER_MERGE
    )
    merged_df = (
        packed_df.where(~F.col("closed"))
        .groupBy(merge_key)
        .applyInArrow(merge_open_windows, _PACKED_PIECE_SCHEMA)
    )
    return packed_df.where("closed").unionByName(merged_df).drop("closed")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into padded ``ids`` for a data loader.

    ``lengths`` lists the piece lengths in order, giving the attention and loss mask boundaries.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded_ids = F.rpad(ids, sequence_length * _ID_BYTES, padding).alias("ids")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded_ids, F.col("parts.length").alias("lengths")
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Pack pieces into windows using online best-fit bin packing.

    Yields each window's pieces and whether the window was closed before the input ended.
    """
    free_space: list[int] = []
    windows: list[list[Piece]] = []
    for piece in pieces:
        best_index = bisect.bisect_left(free_space, piece.length)
        if best_index < len(free_space):
            remaining = free_space.pop(best_index) - piece.length
            window = windows.pop(best_index)
        else:
            remaining, window = capacity - piece.length, []
        window.append(piece)
        if not remaining:
            yield window, True
            continue
        if len(free_space) == open_windows:
            del free_space[0]
            yield windows.pop(0), True
        insert_index = bisect.bisect_right(free_space, remaining)
        free_space.insert(insert_index, remaining)
        windows.insert(insert_index, window)
    for window in windows:
        yield window, False


def _tokenise_and_split(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: int, end_id: int
) -> Iterator[Piece]:
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")
    for batch in batches:
        for row_slice in iter_slices_by_size(batch["text"], CHUNK_BYTES):
            ids = encoder.encode(batch["text"][row_slice])
            flat_ids = ids.values.to_numpy().astype("<u4")
            bounds = itertools.pairwise(ids.offsets.to_pylist())
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"][row_slice].to_pylist(), bounds
            ):
                doc_bytes = flat_ids[doc_start:doc_end].tobytes() + end_bytes
                doc_tokens = doc_end - doc_start + 1
                for start in range(0, doc_tokens, capacity):
                    piece_bytes = doc_bytes[
                        start * _ID_BYTES : (start + capacity) * _ID_BYTES
                    ]
                    yield Piece(
                        doc_id,
                        start,
                        len(piece_bytes) // _ID_BYTES,
                        doc_tokens,
                        piece_bytes,
                    )


def _to_record_batches(
    windows: Iterable[tuple[list[Piece], bool]], task_id: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, (pieces, closed) in enumerate(
            windows, task_id << _COUNTER_BITS
        ):
            offset = 0
            for piece in pieces:
                yield *piece, sequence_id, offset, closed
                offset += piece.length

    rows = iter_rows()
    schema = to_arrow_schema(_PACKED_PIECE_SCHEMA)
    while chunk := list(itertools.islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
