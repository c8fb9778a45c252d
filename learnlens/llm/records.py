"""Length-delimited binary records of token ids, with an offset index for reads in any order.

A record is: payload length (8 bytes, little endian), masked CRC-32 of those 8
bytes (4 bytes), the payload, masked CRC-32 of the payload (4 bytes). The payload holds
unsigned little-endian integers of 2 bytes each, or 4 if the vocabulary needs them.
A checksum is masked, rotated right by 15 bits plus a constant, so that checksums of
data that holds checksums stay sound.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MASK = 0xA282EAD8
_HEAD, _FOOT = struct.Struct("<QI"), struct.Struct("<I")
_INDEX = "file string, offset long, n_tokens long, before long, {key} long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around a payload."""
    size = struct.pack("<Q", len(payload))
    return size + _FOOT.pack(masked_crc(size)) + payload + _FOOT.pack(masked_crc(payload))


def read_frame(file, offset: int) -> bytes:
    """The payload of the record at an offset; raises ValueError if the record is damaged."""
    file.seek(offset)
    head = file.read(_HEAD.size)
    if len(head) < _HEAD.size or masked_crc(head[:8]) != _HEAD.unpack(head)[1]:
        raise ValueError(f"damaged record length at {offset}")
    payload, foot = file.read(_HEAD.unpack(head)[0]), file.read(_FOOT.size)
    if len(foot) < _FOOT.size or masked_crc(payload) != _FOOT.unpack(foot)[0]:
        raise ValueError(f"damaged record payload at {offset}")
    return payload


def _opened(folder: str):
    system, path = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
    return system, path


def write_records(docs: DataFrame, folder: str, encode: Callable[[], Callable[[list], list[bytes]]], key: str = "doc_id",
                  text: str = "text", end: int = 2, width: int = 2) -> DataFrame:
    """Write every text's ids, closed by ``end``, as one record, in ascending order of the key.

    ``folder`` is a path or URI that all executors share, and ``encode`` makes, in a
    task, the function from texts to ids as 4-byte integers. One file per partition; a
    task that runs again writes a new file, and only files in the returned index count.
    The index, stored as Parquet in ``folder``/index, has for each record its file,
    offset, number of ids and the ids before it in the file. Null texts give a record of
    just the end id; repeated keys one record per row; null keys come first.
    """
    kind, final = f"<u{width}", np.array([end], dtype=f"<u{width}").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _opened(folder)
        ids, file, offset, before = encode(), None, 0, 0
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.records"
        try:
            for batch in batches:
                if file is None:
                    system.create_dir(path)
                    file = system.open_output_stream(f"{path}/{name}")
                rows = []
                for start in range(0, len(batch), 256):
                    part = batch.iloc[start:start + 256]
                    for k, found in zip(part[key], ids(list(part[text]))):
                        payload = np.frombuffer(found, dtype="<u4").astype(kind).tobytes() + final
                        file.write(data := frame(payload))
                        rows.append((name, offset, len(payload) // width, before, k))
                        offset, before = offset + len(data), before + len(payload) // width
                yield pd.DataFrame(rows, columns=["file", "offset", "n_tokens", "before", key]).astype({key: "Int64"})
        finally:
            if file is not None:
                file.close()

    rows = docs.select(F.col(key).cast("long").alias(key), F.col(text).alias(text)).repartitionByRange(key).sortWithinPartitions(key)
    index = rows.mapInPandas(write, _INDEX.format(key=key))
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(index.schema).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, read: Callable[[bytes], tuple], schema: str, key: str = "doc_id",
                 width: int = 2) -> DataFrame:
    """Read the records that an index, or any part of it in any order, points at.

    ``read`` turns a record's ids (4-byte integers) into the columns of ``schema``.
    Besides them the result has the key and ``start``, the number of ids in all records
    before this one. Files are few, so their totals are summed in one task.
    """
    files = index.groupBy("file").agg(F.max(F.col("before") + F.col("n_tokens")).alias("total"))
    first = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    placed = index.join(files.select("file", first.alias("first")), "file")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _opened(folder)
        for batch in batches:
            for name, part in batch.groupby("file"):
                with system.open_input_file(f"{path}/{name}") as file:
                    out = [read(np.frombuffer(read_frame(file, o), dtype=f"<u{width}").astype("<u4").tobytes())
                           for o in part["offset"]]
                yield pd.concat([part[[key]].astype({key: "Int64"}).reset_index(drop=True),
                                 (part["first"] + part["before"]).rename("start").reset_index(drop=True),
                                 pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])], axis=1)

    return placed.mapInPandas(run, f"{key} long, start long, {schema}")
