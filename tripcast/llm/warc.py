"""Write pages to WARC files and list the records in WARC files, on the executors.

Files are streamed through Arrow's file systems, so a directory can be any path or URI that Arrow
supports.
"""

import io
import uuid
from collections.abc import Iterator
from itertools import chain, count, islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripcast.llm.warc_format import ArchiveReader, build_resource_record
from tripcast.sources.storage import Location, materialize

INDEX_SCHEMA = "page_id long, record_id string, file string, offset long, length long"
EXTENT_SCHEMA = "file string, offset long, length long, record_id string, digest binary"
BUFFER_BYTES = 1 << 20
BATCH_ROWS = 4096


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)


def _write_files(
    pages: Iterator[dict], output_dir: str, date: str, target_file_bytes: int
) -> Iterator[tuple]:
    """Write each file to a temporary path and rename it when complete. Task retries reuse the final names."""
    fs, root = FileSystem.from_uri(output_dir)
    for file_index, first_page in zip(count(), pages):
        file_name = f"part-{TaskContext.get().partitionId():05}-{file_index:04}.warc.gz"
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        offset = 0
        with fs.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
            for page in chain([first_page], pages):
                page_id, url = page["page_id"], page["url"] or "about:blank"
                record_id, record = build_resource_record(
                    str(page_id), url, page["html"] or "", date
                )
                stream.write(record)
                yield page_id, record_id, file_name, offset, len(record)
                offset += len(record)
                if offset >= target_file_bytes:
                    break
        fs.move(temp_path, f"{root}/{file_name}")


def write_archive(
    pages: DataFrame, output_dir: str, date: str, target_file_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a new directory and return the record index.

    Each row becomes a record with the ISO ``date``. Null HTML is written as empty, and a null URL as
    ``about:blank``. Files roll over once they reach ``target_file_bytes``.
    """
    output_path = Location(pages.sparkSession, output_dir)
    if output_path.exists():
        raise FileExistsError(output_dir)
    uri = output_path.make_folder().uri()
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return _to_record_batches(
            _write_files(rows, uri, date, target_file_bytes), schema
        )

    projected_df = pages.select(col("page_id").cast("long"), "url", "html")
    return materialize(projected_df.mapInArrow(write_partition, INDEX_SCHEMA))


def read_extents(spark: SparkSession, input_dir: str) -> DataFrame:
    """List records and unreadable byte ranges in all ``.warc`` and ``.warc.gz`` files under a directory.

    ``file`` is relative to ``input_dir``, and ``record_id`` is null for an unreadable range.
    """
    root = Location(spark, input_dir).uri()
    schema = to_arrow_schema(StructType.fromDDL(EXTENT_SCHEMA))

    def read_file_extents(uri: str) -> Iterator[tuple]:
        fs, path = FileSystem.from_uri(uri)
        relative_path = path.removeprefix(FileSystem.from_uri(root)[1]).lstrip("/")
        with io.BufferedReader(fs.open_input_file(path), BUFFER_BYTES) as file:
            for extent in ArchiveReader(file, path.endswith(".gz")).extents():
                yield relative_path, *extent

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["file_path"].to_pylist())
        return _to_record_batches(
            chain.from_iterable(map(read_file_extents, uris)), schema
        )

    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files_df.select("_metadata.file_path").mapInArrow(
        read_partition, EXTENT_SCHEMA
    )
