"""Unpacking landed feed archives into numbered text lines.

A zip cannot be split, so each archive is one unit of work; parallelism comes
from the number of archives. Unzipping is the one step done in Python on the
executors (``mapInArrow``); lines leave in bounded Arrow batches.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNPACKED_SCHEMA = "file_name string, line_no int, line string, error string"
_UNPACKED_ARROW = pa.schema([("file_name", pa.string()), ("line_no", pa.int32()),
                             ("line", pa.string()), ("error", pa.string())])
_BATCH_ROWS = 8192


def _first_member_lines(blob: bytes) -> pa.Array:
    with zipfile.ZipFile(io.BytesIO(blob)) as archive:
        members = archive.infolist()
        if not members:
            raise zipfile.BadZipFile("archive has no member")
        text = archive.read(members[0]).decode("utf-8", errors="replace")
    return pc.split_pattern(pa.array([text.removesuffix("\n")] if text else [], pa.string()), "\n").flatten()


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, blob in zip(batch.column("file_name").to_pylist(), batch.column("content")):
            try:
                lines = _first_member_lines(blob.as_py() or b"")
            except Exception as exc:  # any failure rejects the whole archive
                yield pa.RecordBatch.from_pylist([{"file_name": name, "error": f"{type(exc).__name__}: {exc}"}], _UNPACKED_ARROW)
                continue
            for begin in range(0, len(lines), _BATCH_ROWS):
                part = lines[begin:begin + _BATCH_ROWS]
                numbers = np.arange(begin + 1, begin + 1 + len(part), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(part), pa.string()), pa.array(numbers), part,
                                                  pa.nulls(len(part), pa.string())], schema=_UNPACKED_ARROW)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Every archive's first-member lines, plus one error row per bad archive.

    Input columns: ``file_name`` and ``content`` (zip bytes). Output:
    ``file_name, line_no, line, error``; ``error`` is set only on the single row
    of an archive that could not be read.
    """
    return archives.select("file_name", "content").mapInArrow(_unpack, UNPACKED_SCHEMA)


def scan_event_archives(unpacked: DataFrame) -> DataFrame:
    """Numbered lines of the readable archives: ``file_name, line_no, line``."""
    return unpacked.where(F.col("error").isNull()).select("file_name", "line_no", "line")


def quarantine_bad_archives(unpacked: DataFrame) -> DataFrame:
    """Archives that could not be opened or decompressed: ``file_name, reason``."""
    return (unpacked.where(F.col("error").isNotNull())
            .groupBy("file_name").agg(F.min("error").alias("reason")))
