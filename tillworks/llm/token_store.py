"""Store a corpus as a single stream of token ids, in binary files of compressed planes with a chunk index.

``planes/*.bin``
    Consecutive chunks, each holding the `compress_planes` frames for one block of ids. All blocks in a file
    except the last have the same size. Documents never span files.
``index``
    A Parquet table with one row per file: its ``start`` offset in the stream, its ``chunks`` (byte offset,
    number of ids, size of each frame), and the ids and lengths of its documents.

Each task attempt writes uniquely named files. The index is written last and references only files from
attempts that Spark accepted, so a lost executor leaves at worst an orphaned file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.corpus import doc_id, row_key, stored, text_bytes
from tillworks.llm.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    compress_planes,
    decompress_planes,
)
from tillworks.llm.tasks import (
    SLICE_BYTES,
    Batches,
    ddl_to_arrow_schema,
    to_record_batch,
    map_batches,
    get_shuffle_partitions,
    slice_by_bytes,
)
from tillworks.llm.tokenizing import TextEncoder
from tillworks.llm.word_cache import TOKEN_ID_DTYPE, pack_id_lists
from tillworks.operators.ranking import with_totals_before
from tillworks.sources.storage import Folder
from tillworks.workspace import unique_name

_INDEX, _PLANES = "index", "planes"
_FILE_SCHEMA = (
    "file string, plane_bits int, n_ids bigint, "
    "chunks array<struct<offset: bigint, n_ids: int, frames: array<int>>>, "
    "doc_ids array<bigint>, doc_lengths array<bigint>"
)


@dataclass(frozen=True)
class StorageLayout:
    """Chunking and compression settings. A file rolls over after the document that reaches either per-file limit."""

    block_ids: int = 65_536
    plane_bits: int = BYTE_PLANES
    level: int = 3
    ids_per_file: int = 64 * 1024 * 1024
    documents_per_file: int = 100_000

    def __post_init__(self):
        if self.plane_bits not in (BIT_PLANES, BYTE_PLANES):
            raise ValueError("a plane holds 1 or 8 bits of each id")
        if min(self.block_ids, self.ids_per_file, self.documents_per_file) < 1:
            raise ValueError("blocks and files must hold something")


class TokenStore:
    """A tokenized corpus. Its location must be accessible to both Spark and ``pyarrow.fs`` on every executor."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> TokenStore:
        """Tokenize and write untruncated texts in ascending ``doc_id`` order, appending ``end_id`` to each.

        All rows are written, including duplicates. Null ids sort first, and ties are broken by a hash of
        the text. Null or empty text is stored as just the end id; long text spans chunks. Empty input
        produces an empty store. Fails without writing if a store already exists at the location.
        """
        if self._folder.exists(_INDEX):
            raise FileExistsError(f"there is a token store at {self._folder.location}")
        # The last key acts as a salt, so a large group of duplicate rows can span several range partitions.
        sort_keys = ["doc_id", "row_key", "scan_task"]
        texts = docs.select(
            doc_id(), row_key(), F.spark_partition_id().alias("scan_task"), text_bytes()
        )
        sorted_texts = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text")
        )
        schema = f"task int, sequence int, {_FILE_SCHEMA}"
        broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
        writer = partial(
            _write_files,
            self._folder.location,
            broadcast_encoder,
            end_id,
            layout,
            ddl_to_arrow_schema(schema),
        )
        files = stored(map_batches(sorted_texts, writer, schema), "token_files")
        index = with_totals_before(
            files, [], ["task", "sequence"], start=F.col("n_ids")
        )
        index.drop("task", "sequence").write.parquet(self._folder.path(_INDEX))
        return self

    def index(self) -> DataFrame:
        """Read the index table."""
        return self._folder.spark.read.schema(f"{_FILE_SCHEMA}, start bigint").parquet(
            self._folder.path(_INDEX)
        )

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` offset, ``n_tokens`` and packed ``ids``, including the end id."""
        files = self.index().repartition(get_shuffle_partitions(self._folder.spark))
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(
            files,
            partial(
                _read_documents, self._folder.location, ddl_to_arrow_schema(schema)
            ),
            schema,
        )

    def read_ids(self, start: int, stop: int) -> np.ndarray:
        """Read a range of the token stream, such as a training sequence. Only overlapping chunks are read."""
        overlapping = self.index().filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
        )
        entries = sorted(
            overlapping.drop("doc_ids", "doc_lengths").collect(),
            key=lambda entry: entry.start,
        )
        parts = [
            _read_token_range(
                self._folder.location, entry, start - entry.start, stop - entry.start
            )
            for entry in entries
        ]
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *parts])


def _resolve_planes_dir(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(f"{location}/{_PLANES}".replace("s3a://", "s3://", 1), safe="/:@")
    )


def _write_files(
    location: str,
    encoder: Broadcast,
    end_id: int,
    layout: StorageLayout,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    end_id_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    documents = (
        (document_id, ids + end_id_bytes)
        for batch in batches
        for document_id, ids in zip(
            batch["doc_id"].to_pylist(),
            pack_id_lists(encoder.value.encode(batch["text"].to_pylist())),
        )
    )
    partition_id = TaskContext.get().partitionId()
    fs, planes_dir = _resolve_planes_dir(location)
    for file_number, first_doc in enumerate(documents):
        file_name = unique_name(f"{partition_id:06d}_{file_number:04d}") + ".bin"
        fs.create_dir(planes_dir)
        with fs.open_output_stream(f"{planes_dir}/{file_name}") as output:
            entry = _write_file(output, chain([first_doc], documents), layout)
        yield to_record_batch(
            [(partition_id, file_number, file_name, layout.plane_bits, *entry)], schema
        )


def _write_file(
    output: pa.NativeFile,
    documents: Iterator[tuple[int | None, bytes]],
    layout: StorageLayout,
) -> tuple:
    """Write documents until the file is full; return its token count, chunks, document ids and lengths."""
    chunks = []
    doc_ids = []
    doc_lengths = []
    n_ids = 0
    buffer = bytearray()
    block_bytes = layout.block_ids * TOKEN_ID_DTYPE.itemsize

    def flush_block() -> None:
        block = np.frombuffer(buffer[:block_bytes], TOKEN_ID_DTYPE)
        frames = compress_planes(block, layout.plane_bits, layout.level)
        chunks.append((output.tell(), len(block), [len(frame) for frame in frames]))
        output.write(b"".join(frames))
        del buffer[:block_bytes]

    for document_id, ids in islice(documents, layout.documents_per_file):
        doc_ids.append(document_id)
        doc_lengths.append(len(ids) // TOKEN_ID_DTYPE.itemsize)
        n_ids += doc_lengths[-1]
        buffer.extend(ids)
        while len(buffer) >= block_bytes:
            flush_block()
        if n_ids >= layout.ids_per_file:
            break
    if buffer:
        flush_block()
    return n_ids, chunks, doc_ids, doc_lengths


def _read_token_range(location: str, entry: dict, start: int, stop: int) -> np.ndarray:
    """Read the ids at positions ``[start, stop)`` of one file, clamped to the file's bounds."""
    fs, planes_dir = _resolve_planes_dir(location)
    parts = [np.zeros(0, TOKEN_ID_DTYPE)]
    chunk_start = 0
    with fs.open_input_file(f"{planes_dir}/{entry['file']}") as source:
        for chunk in entry["chunks"]:
            if chunk_start < stop and chunk_start + chunk["n_ids"] > start:
                source.seek(chunk["offset"])
                ids = decompress_planes(
                    [source.read(size) for size in chunk["frames"]],
                    entry["plane_bits"],
                    chunk["n_ids"],
                )
                parts.append(ids[max(start - chunk_start, 0) : stop - chunk_start])
            chunk_start += chunk["n_ids"]
    return np.concatenate(parts)


def _read_documents(location: str, schema: pa.Schema, batches: Batches) -> Batches:
    for entry in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        lengths = np.array(entry["doc_lengths"], np.int64)
        offsets = np.append(0, np.cumsum(lengths))
        for doc_slice in slice_by_bytes(lengths * TOKEN_ID_DTYPE.itemsize, SLICE_BYTES):
            ids = _read_token_range(
                location, entry, offsets[doc_slice.start], offsets[doc_slice.stop]
            )
            packed_ids = (
                doc_tokens.tobytes()
                for doc_tokens in np.split(ids, np.cumsum(lengths[doc_slice])[:-1])
            )
            yield to_record_batch(
                zip(
                    entry["doc_ids"][doc_slice],
                    offsets[doc_slice] + entry["start"],
                    lengths[doc_slice],
                    packed_ids,
                ),
                schema,
            )
