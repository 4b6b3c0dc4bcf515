"""Byte-preserving sinks for line-delimited text, CSV and one-file-per-document output."""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions.formats import CSV_LINE_END
from quadframes.functions.iris import percent_encode
from quadframes.sources.storage import StoragePath

# Gzip is not splittable, so cap the file size to bound the work of each read task.
LINES_PER_COMPRESSED_FILE = 250_000


def write_lines(
    lines: DataFrame, output_dir: str, line_sep: str = "\n", compressed: bool = False
) -> None:
    """Write the ``line`` column to a new directory of UTF-8 text files, optionally gzipped."""
    writer = lines.select("line").write
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=LINES_PER_COMPRESSED_FILE
        )
    writer.text(output_dir, lineSep=line_sep)


def write_csv(lines: DataFrame, header: str, output_dir: str) -> None:
    """Write a new directory of files that form one CSV document when concatenated in name order."""
    write_lines(lines, output_dir, CSV_LINE_END)
    StoragePath(lines.sparkSession, f"{output_dir}/header.txt").create_text(
        header + CSV_LINE_END
    )


def write_documents(
    documents: DataFrame, name: Column, text: Column, output_dir: str
) -> int:
    """Write each document verbatim to its own UTF-8 file and return the document count.

    Spark's writers generate file names and append a line separator, so tasks write these files
    directly. Each file is renamed into place once complete and existing files are skipped, making
    task retries idempotent. Names are percent-encoded to prevent path traversal.

    Consecutive rows with the same name within a partition are concatenated into one document.
    """
    target = StoragePath(documents.sparkSession, output_dir)
    target.make_folder()
    uri = quote(str(target), safe="/:@").replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        rows = (
            row
            for b in batches
            for row in zip(b["name"].to_pylist(), b["text"], strict=True)
        )
        file_count = 0
        for file_name, parts in groupby(rows, itemgetter(0)):
            file_count += 1
            if not filesystem.get_file_info(f"{root}/{file_name}").is_file:
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    for _, content in parts:
                        stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"files": pa.array([file_count], pa.int64())})

    files_df = documents.select(percent_encode(name).alias("name"), text.alias("text"))
    return (
        files_df.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def write_parted_documents(parts: DataFrame, name: Column, output_dir: str) -> int:
    """Concatenate ``(part, text)`` rows into one file per name and return the document count.

    Only multipart documents are shuffled, and they are streamed to their files one part at a time.
    """
    named_parts = parts.select(name.alias("name"), "part", "text")
    is_single_part = F.col("part") == 0
    sorted_parts = (
        named_parts.filter(~is_single_part)
        .repartition("name")
        .sortWithinPartitions("name", "part")
    )
    all_parts = named_parts.filter(is_single_part).union(sorted_parts)
    return write_documents(all_parts, F.col("name"), F.col("text"), output_dir)
