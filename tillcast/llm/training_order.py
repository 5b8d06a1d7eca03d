"""Write token ids pre-shuffled into training order, so that a trainer only needs sequential reads."""

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import to_list_array, concat_ranges, run_offsets, utf8_bytes
from tillcast.llm.frames import document_key, materialize_lookup, with_running_total
from tillcast.llm.permutation import FeistelPermutation
from tillcast.llm.tasks import Batches, map_text_batches, broadcast_with_code
from tillcast.llm.token_counts import SLICE_BYTES, BpeEncoder, token_count
from tillcast.sources import files
from tillcast.sources.workspace import materialize, release_materialized

_LAYOUT_FILE = "layout.json"
_PIECES_SCHEMA = "shard long, slot long, place long, doc_id long, tokens binary"
_INDEX_SCHEMA = "slot long, sequence long, shard long, byte_offset long, n_tokens long, doc_ids array<long>, tokens_crc32 long"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. Slot `s` is record `s % shard_sequences` of shard `s // shard_sequences`."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's position in the corpus to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def slots(self, shard: int) -> range:
        return range(
            shard * self.shard_sequences,
            min((shard + 1) * self.shard_sequences, self.sequences),
        )


def write_training_order(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    end_token: str = "<|endoftext|>",
) -> DataFrame:
    """Write the corpus to a new folder as shuffled sequences of token ids, and return the sequence index.

    Documents are concatenated in id order, each followed by `end_token`, and split into sequences. The last sequence
    is padded with that token. A permutation seeded by `key` assigns each sequence a slot, and each range of
    `shard_sequences` slots is written by one task to a headerless `shard-NNNNNNNN.bin`. The files do not depend on
    partitioning, so task retries are idempotent. `layout.json` is written last and serves as the commit marker.

    The index, also stored under `index`, holds each sequence's `slot`, position in the corpus (`sequence`), `shard`,
    `byte_offset`, `n_tokens` (excluding padding), `doc_ids` and `tokens_crc32`.

    A null or empty text produces only the end token, and a long text spans as many sequences as needed.
    Rows with a null id sort first, and duplicate rows are written once. Empty input produces no shards. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    if files.exists(spark, files.join_path(folder, _LAYOUT_FILE)):
        raise FileExistsError(f"{folder} holds a training order already")
    encoder = BpeEncoder(tokenizer_file)
    end_id = encoder.special[end_token]
    dtype = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    broadcast_encoder = broadcast_with_code(spark, encoder)

    # Counting tokens first and encoding later is cheaper than storing and shuffling all tokens an extra time.
    texts = documents.select(document_key().alias("document"), "text")
    sizes = materialize(
        texts.select(
            "document", (token_count(broadcast_encoder) + 1).alias("size")
        ).distinct()
    )
    offsets, total_tokens = with_running_total(
        sizes, ["document"], F.col("size"), "offset"
    )
    layout = ShardLayout(
        total_tokens, sequence_length, shard_sequences, dtype, end_id, key
    )
    texts_with_offsets = texts.join(
        materialize_lookup(offsets.drop("size")), "document"
    ).select("document.doc_id", "offset", "text")
    pieces = map_text_batches(
        texts_with_offsets,
        partial(_split_at_sequence_boundaries, broadcast_encoder, layout),
        _PIECES_SCHEMA,
        SLICE_BYTES,
    )

    files.make_folder(spark, folder)
    output_uri = files.qualify_path(spark, folder)

    def write_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _write_shard(output_uri, layout, group_key[0].as_py(), batches)

    pieces.groupBy("shard").applyInArrow(write_group, _INDEX_SCHEMA).write.parquet(
        files.join_path(folder, "index")
    )
    release_materialized(sizes)
    files.publish_text(spark, folder, _LAYOUT_FILE, json.dumps(asdict(layout)))
    return spark.read.schema(_INDEX_SCHEMA).parquet(files.join_path(folder, "index"))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in training order, without Spark. Resuming at `first_slot` takes a single seek."""
    file_system, path = _resolve_file_system(str(folder))
    with file_system.open_input_stream(f"{path}/{_LAYOUT_FILE}") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    slot = first_slot
    while slot < layout.sequences:
        shard, record_idx = divmod(slot, layout.shard_sequences)
        with file_system.open_input_file(f"{path}/{_shard_name(shard)}") as stream:
            stream.seek(record_idx * layout.stride)
            for _ in layout.slots(shard)[record_idx:]:
                yield np.frombuffer(stream.read(layout.stride), layout.dtype)
        slot = layout.slots(shard).stop


def _split_at_sequence_boundaries(
    encoder: Broadcast, layout: ShardLayout, batches: Batches
) -> Batches:
    """Split each document's tokens at sequence boundaries, tagging each piece with its shard, slot and slot offset."""
    length = layout.sequence_length
    for batch in batches:
        token_ids, bounds = encoder.value.encode(batch["text"])
        token_ids = np.insert(token_ids.astype(layout.dtype), bounds[1:], layout.end_id)
        bounds = bounds + np.arange(len(bounds))
        offsets = batch["offset"].to_numpy()
        piece_counts = (offsets + np.diff(bounds) - 1) // length - offsets // length + 1
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        sequence_idx = concat_ranges(offsets // length, piece_counts)
        starts = np.maximum(sequence_idx * length, offsets[doc_idx])
        byte_offsets = (
            np.append(bounds[doc_idx] + starts - offsets[doc_idx], len(token_ids))
            * token_ids.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets.astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        slots = layout.order.forward(sequence_idx)
        yield pa.record_batch(
            {
                "shard": slots // layout.shard_sequences,
                "slot": slots,
                "place": starts % length,
                "doc_id": batch["doc_id"].take(doc_idx),
                "tokens": pa.Array.from_buffers(pa.binary(), len(slots), buffers),
            }
        )


def _write_shard(
    folder: str, layout: ShardLayout, shard: int, batches: Batches
) -> pa.RecordBatch:
    """Assemble a shard from its pieces, write it via a temporary file, and return its index rows."""
    slots = np.array(layout.slots(shard))
    records = np.full((len(slots), layout.sequence_length), layout.end_id, layout.dtype)
    piece_tables = []
    for batch in batches:
        data, byte_offsets = utf8_bytes(batch["tokens"])
        positions = (
            batch["slot"].to_numpy() - slots[0]
        ) * layout.sequence_length + batch["place"].to_numpy()
        for position, piece in zip(
            positions,
            np.split(data.view(layout.dtype), byte_offsets[1:-1] // records.itemsize),
        ):
            records.ravel()[position : position + len(piece)] = piece
        positions, first_indices = np.unique(positions, return_index=True)
        piece_tables.append(
            pa.table(
                {"place": positions, "doc_id": batch["doc_id"].take(first_indices)}
            )
        )

    file_system, path = _resolve_file_system(folder)
    temp_path = f"{path}/_{_shard_name(shard)}-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(pa.py_buffer(records))
    file_system.move(temp_path, f"{path}/{_shard_name(shard)}")

    pieces = pa.concat_tables(piece_tables)
    positions, first_indices = np.unique(pieces["place"].to_numpy(), return_index=True)
    doc_ids = pieces["doc_id"].take(first_indices).combine_chunks()
    sequences = layout.order.backward(slots)
    return pa.record_batch(
        {
            "slot": slots,
            "sequence": sequences,
            "shard": np.full(len(slots), shard),
            "byte_offset": np.arange(len(slots)) * layout.stride,
            "n_tokens": np.minimum(
                layout.tokens - sequences * layout.sequence_length,
                layout.sequence_length,
            ),
            "doc_ids": to_list_array(
                doc_ids, run_offsets(positions // layout.sequence_length)
            ),
            "tokens_crc32": [zlib.crc32(record) for record in records],
        }
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _resolve_file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if ":/" in folder and not folder.startswith("file:"):
        return pyarrow.fs.FileSystem.from_uri(folder)
    return pyarrow.fs.LocalFileSystem(), os.path.abspath(folder.removeprefix("file:"))
