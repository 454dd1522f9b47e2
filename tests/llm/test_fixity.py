"""Test WARC file I/O and the fixity audit. All pages and file corruption are synthetic."""

import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import generate_text
from tripcast.llm import fixity, warc
from tripcast.llm.warc_format import ArchiveReader, build_resource_record
from tripcast.session import create_local_dataframe

DATE = "2025-03-08T00:00:00Z"
SHAPE = fixity.MerkleTreeShape(range_bytes=(8000, 1000), shelves=2)
RECORDS = [
    build_resource_record(
        str(i), "https://example.com/", generate_text(random.Random(i), 40), DATE
    )[1]
    for i in range(60)
]


def record_offset(index):
    return sum(map(len, RECORDS[:index]))


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def replica(replica_dir: Path, **files: bytes) -> str:
    (replica_dir / "a crawl").mkdir(parents=True)
    for name, data in files.items():
        (replica_dir / "a crawl" / name.replace("_", ".")).write_bytes(data)
    return str(replica_dir)


def collect_audit_findings(spark, **replicas):
    rows = fixity.audit(spark, replicas, SHAPE).collect()
    return sorted(
        (r.replica, Path(r.file).name, r.offset, r.finding, r.repair_from) for r in rows
    )


def test_written_pages_are_readable_at_indexed_offsets(spark, tmp_path):
    pages = [
        (1, "https://example.com/é x\r\nWARC-Type: forged", "<p>é</p>"),
        (None, None, None),
    ]
    pages += [
        (2, "https://example.com/", generate_text(random.Random(0), 50_000))
    ] * 2 + [(3, "", "")]
    pages_df = create_local_dataframe(
        spark, pages, "page_id int, url string, html string"
    ).coalesce(2)
    archive_dir = str(tmp_path / "an archive")
    index = warc.write_archive(
        pages_df.withColumn("file", lit(0)), archive_dir, DATE, 1000
    ).collect()
    assert len(index) == len(pages)
    html_by_id = {page_id: text or "" for page_id, _, text in pages}
    for page_id, _, name, offset, length in index:
        record = gzip.decompress(
            Path(archive_dir, name).read_bytes()[offset : offset + length]
        ).decode()
        header, _, body = record.partition("\r\n\r\n")
        assert (header.count("\r\nWARC-Type"), body) == (
            1,
            html_by_id[page_id] + "\r\n\r\n",
        )
    extents_df = warc.read_extents(spark, archive_dir).select(
        "record_id", "file", "offset", "length"
    )
    assert sorted(map(tuple, extents_df.collect())) == sorted(row[1:] for row in index)
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, archive_dir, DATE)
    assert warc.write_archive(
        pages_df.limit(0), str(tmp_path / "empty"), DATE
    ).isEmpty()


def test_bit_flip_changes_only_the_corrupted_record_extent():
    archive = b"".join(RECORDS[:3])
    before, target, after = ArchiveReader(io.BytesIO(archive), True).extents()
    for offset in range(target.offset, after.offset):
        first, corrupted, last = ArchiveReader(
            io.BytesIO(flip_bit(archive, offset)), True
        ).extents()
        assert (first, corrupted[:2], last) == (before, target[:2], after)
        assert corrupted.digest != target.digest


def test_audit_locates_all_corruption_types(spark, tmp_path):
    archive = b"".join(RECORDS)
    two_records = b"".join(RECORDS[:2])
    uncompressed = gzip.decompress(RECORDS[0] * 2)
    intact = {
        "a_warc_gz": archive,
        "b_warc_gz": two_records,
        "c_warc_gz": RECORDS[0],
        "d_warc": uncompressed,
    }
    first = intact | {
        "d_warc": flip_bit(uncompressed, len(uncompressed) - 9),
        "b_warc_gz": RECORDS[1],
    }
    second = intact | {"a_warc_gz": flip_bit(archive, record_offset(30) + 99)[:-5]}
    third = intact | {"c_warc_gz": b"", "b_warc_gz": two_records + b"trailing bytes"}
    files_by_replica = {"first": first, "second": second, "third": third}
    replicas = {
        name: replica(tmp_path / name, **files)
        for name, files in files_by_replica.items()
    }
    assert collect_audit_findings(spark, **replicas) == [
        ("first", "b.warc.gz", 0, "missing", "second"),
        ("first", "b.warc.gz", 0, "moved", "second"),
        ("first", "d.warc", len(uncompressed) // 2, "altered", "second"),
        ("second", "a.warc.gz", record_offset(30), "missing", "first"),
        ("second", "a.warc.gz", record_offset(30), "unreadable", None),
        ("second", "a.warc.gz", record_offset(59), "missing", "first"),
        ("second", "a.warc.gz", record_offset(59), "unreadable", None),
        ("third", "b.warc.gz", len(two_records), "unreadable", None),
        ("third", "c.warc.gz", 0, "missing", "first"),
    ]


def test_audit_passes_identical_replicas_and_flags_empty_replica(spark, tmp_path):
    full = replica(tmp_path / "full", a_warc_gz=RECORDS[0])
    empty = replica(tmp_path / "empty")
    assert (
        collect_audit_findings(spark, one=full, other=full)
        == collect_audit_findings(spark, one=empty, other=empty)
        == []
    )
    assert collect_audit_findings(spark, one=empty, other=full) == [
        ("one", "a.warc.gz", 0, "missing", "other")
    ]


def test_merkle_traversal_skips_matching_subtrees(spark, tmp_path, folder):
    archive = b"".join(RECORDS)
    intact_df, corrupted_df = (
        warc.read_extents(spark, replica(tmp_path / name, a_warc_gz=data))
        for name, data in [
            ("good", archive),
            ("bad", flip_bit(archive, record_offset(30) + 99)),
        ]
    )
    extents_df = intact_df.withColumn("replica", lit("good")).union(
        corrupted_df.withColumn("replica", lit("bad"))
    )
    *upper_levels, leaves = fixity.build_merkle_trees(extents_df, SHAPE, folder)
    divergent_leaves = leaves.withColumn("digest", col("replica").cast("binary"))
    mismatches_df = fixity.find_mismatched_leaves(
        [*upper_levels, divergent_leaves], 2, SHAPE, folder
    )
    assert {row.offset // 1000 for row in mismatches_df.collect()} == {
        record_offset(30) // 1000
    }
