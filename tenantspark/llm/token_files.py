"""Token ids in binary files of patched frame-of-reference blocks.

File layout, little-endian: magic ``PFR1``; documents, ids and blocks as three
uint64; then per document its id (int64) and number of ids (uint64); then the
byte offset of each block (uint64); then the blocks. A block holds 512 ids: its
minimum (uint32), bit width (uint8), number of exceptions (uint16), the packed
offsets from the minimum as bit planes, then the exceptions' places (uint16) and
full offsets (uint32). The width is the one that holds 90 % of a block's
offsets; the others are exceptions. The last block is filled up with its last id.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.llm.tables import stored, texts_of
from tenantspark.llm.tokens import encoder, read_definition
from tenantspark.session import fresh_dir

MAGIC = b"PFR1"
BLOCK = 512
PACKED_SHARE = 0.9
END_ID = 2
#: Input bytes of text per output file.
FILE_BYTES = 16 << 20


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value below 2**32."""
    return np.frexp(values.astype(np.float64))[1]


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Byte offset of every block from the first, and the blocks."""
    if not len(ids):
        return np.zeros(0, dtype="<u8"), b""
    filled = np.concatenate((ids, np.full(-len(ids) % BLOCK, ids[-1], dtype=ids.dtype))).reshape(-1, BLOCK)
    least = filled.min(axis=1)
    offsets = (filled - least[:, None]).astype("<u4")
    bits = _bits(offsets)
    widths = np.partition(bits, int(PACKED_SHARE * (BLOCK - 1)), axis=1)[:, int(PACKED_SHARE * (BLOCK - 1))]
    over = bits > widths[:, None]
    parts: list[bytes] = [b""] * len(filled)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        planes = [np.packbits((offsets[rows] >> np.uint32(bit)) & np.uint32(1) != 0, axis=1) for bit in range(width)]
        packed = np.concatenate(planes, axis=1) if planes else np.zeros((len(rows), 0), dtype=np.uint8)
        for row, body in zip(rows, packed, strict=True):
            places = np.flatnonzero(over[row])
            parts[row] = b"".join((
                least[row].astype("<u4").tobytes(), bytes([width]), len(places).to_bytes(2, "little"), body.tobytes(),
                places.astype("<u2").tobytes(), offsets[row][places].tobytes()))
    return np.cumsum([0, *map(len, parts[:-1])]).astype("<u8"), b"".join(parts)


def _bytes_at(data: np.ndarray, starts: np.ndarray, kind: str) -> np.ndarray:
    """Numbers of the given type that start at any bytes of ``data``."""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(data[starts[:, None] + np.arange(width)]).view(kind)[:, 0]


def read_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at the given bytes, 512 each; blocks of equal width are unpacked together."""
    raw, starts = np.frombuffer(data, np.uint8), starts.astype(np.int64)
    least, widths, counts = _bytes_at(raw, starts, "<u4"), raw[starts + 4], _bytes_at(raw, starts + 5, "<u2").astype(np.int64)
    ids = np.zeros((len(starts), BLOCK), dtype="<u4")
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        for bit in range(width):
            plane = raw[(starts[rows] + 7 + bit * BLOCK // 8)[:, None] + np.arange(BLOCK // 8)]
            ids[rows] |= np.unpackbits(plane, axis=1).astype("<u4") << np.uint32(bit)
    lists = starts + 7 + widths.astype(np.int64) * BLOCK // 8
    row, nth = np.repeat(np.arange(len(starts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    places = _bytes_at(raw, lists[row] + 2 * nth, "<u2")
    ids[row, places] = _bytes_at(raw, lists[row] + 2 * counts[row] + 4 * nth, "<u4")
    return (ids + least[:, None]).ravel()


def write_file(doc_ids: list[int], ids: list[np.ndarray]) -> bytes:
    """One file's bytes for documents and their ids, in the given order."""
    every = np.concatenate(ids).astype("<u4") if ids else np.zeros(0, dtype="<u4")
    starts, body = pack_blocks(every)
    header = np.array([len(doc_ids), len(every), len(starts)], dtype="<u8")
    first = len(MAGIC) + 24 + 16 * len(doc_ids) + 8 * len(starts)
    return b"".join((MAGIC, header.tobytes(), np.array(doc_ids, dtype="<i8").tobytes(),
                     np.array([len(x) for x in ids], dtype="<u8").tobytes(), (starts + np.uint64(first)).tobytes(), body))


def read_index(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, numbers of ids and block starts of a file."""
    if data[:4] != MAGIC:
        raise ValueError("not a token file")
    documents, _, blocks = np.frombuffer(data, "<u8", 3, 4).astype(int)
    return (np.frombuffer(data, "<i8", documents, 28), np.frombuffer(data, "<u8", documents, 28 + 8 * documents),
            np.frombuffer(data, "<u8", blocks, 28 + 16 * documents))


def read_ids(data: bytes, first: int, count: int) -> np.ndarray:
    """``count`` ids of a file from the ``first`` on; only their blocks are unpacked."""
    if not count:
        return np.zeros(0, dtype="<u4")
    blocks = read_index(data)[2][first // BLOCK:(first + count - 1) // BLOCK + 1]
    return read_blocks(data, blocks)[first % BLOCK:first % BLOCK + count]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str | None = None,
                      end_id: int = END_ID) -> DataFrame:
    """Writes all documents' ids to files under ``folder`` in ascending doc_id order.

    Each text's ids are followed by ``end_id``; a null text is ``end_id`` alone.
    doc_id must be a whole number; rows without one are left out, as nothing could
    find them in the files. Rows that repeat a doc_id follow each other. Returns path, start (ids in earlier files) and n_tokens per file;
    a retried task writes a file of its own, and only files listed here count.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_file))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(2 * spark.sparkContext.defaultParallelism, 1 + size // FILE_BYTES)
    target = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else None

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        doc_ids, ids = [], []
        for batch in batches:
            doc_ids += batch.column("doc_id").to_pylist()
            ids += [np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                    for text in batch.column("text")]
        if doc_ids:
            name = f"{uuid.uuid4().hex}.pfr"
            system, base = fs.FileSystem.from_uri(folder) if target else (fs.LocalFileSystem(), folder)
            with system.open_output_stream(f"{base}/{name}") as out:
                out.write(write_file(doc_ids, ids))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "first_id": [doc_ids[0]],
                                              "last_id": [doc_ids[-1]], "n_tokens": [sum(map(len, ids))]})

    ranged = (texts_of(documents, F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
              .where("doc_id IS NOT NULL").repartitionByRange(int(files), "doc_id").sortWithinPartitions("doc_id"))
    written = stored(ranged.mapInArrow(write, "path string, first_id long, last_id long, n_tokens long"), "token-files")
    manifest = written.orderBy("first_id", "last_id").toPandas()  # one row per file
    manifest["start"] = manifest["n_tokens"].cumsum() - manifest["n_tokens"]
    return spark.createDataFrame(list(manifest[["path", "start", "n_tokens"]].itertuples(index=False, name=None)),
                                 "path string, start long, n_tokens long")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, read from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                system, name = (fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:")
                                else (fs.LocalFileSystem(), path))
                with system.open_input_stream(name) as source:
                    data = source.read()
                doc_ids, lengths, _ = read_index(data)
                ends = np.cumsum(lengths).astype(np.int64)
                ids = read_ids(data, 0, int(ends[-1])).tobytes()
                starts = ends - lengths.astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids, "start": starts + start, "n_tokens": lengths.astype(np.int64),
                    "ids_crc32": pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends, strict=True)],
                                          pa.int64())})

    files = max(1, manifest.count())
    return manifest.repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files in a new shared folder and lists what they hold."""
    folder = fresh_dir(spark, "tokens")
    return read_token_files(write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder))
