"""Test fixity checks on WARC file replicas. All records and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm.fixity import (
    MerkleTreeConfig,
    audit_replicas,
    find_mismatched_ranges,
    build_merkle_trees,
)
from clicktrail.llm.warc import (
    BufferedFileView,
    hash_records,
    list_replicas,
    read_replicas,
    split_records,
)
from clicktrail.sources.files import materialize
from tests.helpers import create_df, rows
from tests.llm.corpus import with_conflicting_columns

TREE_SHAPE = MerkleTreeConfig(range_bytes=512, fanout=3, height=3)
ARCHIVE_SCHEMA = "replica string, file string, content binary"


def record(number: int, block: bytes | None = None) -> bytes:
    block = (
        f"Page {number}, which quotes\r\n\r\nWARC/1.0 in its text.".encode()
        if block is None
        else block
    )
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    headers = [
        f"WARC-Record-ID: <{number}>",
        f"WARC-Block-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    return (
        "\r\n".join(["WARC/1.0", *headers]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def zipped(data: bytes) -> bytes:
    return gzip.compress(data, mtime=0)


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 4]) + data[offset:][1:]


@pytest.mark.parametrize("pack", [bytes, zipped])
@settings(deadline=None, database=None)
@given(st.integers(0, 2), st.integers(0, 10**6))
def test_corruption_is_isolated_to_one_record(pack, corrupt_index, offset):
    members = [pack(record(number)) for number in range(3)]
    members[corrupt_index] = flip_bit(
        members[corrupt_index], offset % len(members[corrupt_index])
    )
    actual = list(split_records(memoryview(b"".join(members))))
    assert [row[-1] for row in actual] == [
        hashlib.sha256(member).hexdigest() for member in members
    ]
    assert all(
        is_valid and record_id == f"<{n}>"
        for n, (_, _, record_id, is_valid, _) in enumerate(actual)
        if n != corrupt_index
    )


@pytest.mark.parametrize("pack", [bytes, zipped])
def test_large_empty_and_nested_records_are_valid(pack):
    blocks = [bytes(5 * 2**20), b"", random.Random(0).randbytes(300_000), record(9)]
    actual = split_records(
        memoryview(b"".join(pack(record(n, block)) for n, block in enumerate(blocks)))
    )
    assert [row[2:4] for row in actual] == [(f"<{n}>", True) for n in range(4)]


@pytest.mark.parametrize("pack", [bytes, zipped])
@pytest.mark.parametrize("gap", range(2**16 - 6, 2**16 + 3))
def test_streaming_split_matches_in_memory_split_across_chunk_boundaries(pack, gap):
    members = [
        pack(record(0)),
        bytes(gap),
        pack(record(1, random.Random(0).randbytes(200_000))),
        pack(record(2))[:-9],
    ]
    content = b"".join(members)
    streamed = list(
        split_records(BufferedFileView(pa.BufferReader(content), window_bytes=70_000))
    )
    assert streamed == list(split_records(memoryview(content)))
    assert [row[-1] for row in streamed] == [
        hashlib.sha256(member).hexdigest() for member in members
    ]
    assert [row[3] for row in streamed] == [True, False, True, False]


def test_streaming_large_record_uses_bounded_memory():
    file = pa.BufferReader(record(0, bytes(2**26)))
    tracemalloc.start()
    try:
        assert [
            row[3] for row in split_records(BufferedFileView(file, window_bytes=2**20))
        ] == [True]
        assert tracemalloc.get_traced_memory()[1] < 2**22
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("reader", [list_replicas, read_replicas])
def test_audit_locates_all_fault_types_in_stored_replicas(spark, tmp_path, reader):
    raw = [record(number) for number in range(10, 50)]
    compressed = list(map(zipped, raw))
    files = {
        "fine.warc.gz": compressed,
        "2024/rot.warc.gz": compressed,
        "edit.warc": raw,
        "gap.warc": raw,
    }
    files |= {"lost.warc": raw[:1], "100% naïve #1+.warc": raw[:2]}
    zeroed_record = record(13, bytes(len(raw[3].split(b"\r\n\r\n", 1)[1]) - 4))
    faulty_files = {
        ("a", "2024/rot.warc.gz"): [
            *compressed[:7],
            flip_bit(compressed[7], 1),
            *compressed[8:],
        ],
        ("b", "edit.warc"): [*raw[:3], zeroed_record, *raw[4:], record(99)],
        ("c", "edit.warc"): [*raw[:30], flip_bit(raw[30], -9), *raw[31:]],
        ("a", "gap.warc"): [*raw[:38], raw[39]],
        ("c", "lost.warc"): None,
    }
    for replica in "abc":
        (tmp_path / replica / "2024").mkdir(parents=True)
        for name, members in files.items():
            if members := faulty_files.get((replica, name), members):
                (tmp_path / replica / name).write_bytes(b"".join(members))

    archives = reader(spark, {replica: str(tmp_path / replica) for replica in "abc"})
    report = audit_replicas(archives, "abc", TREE_SHAPE)
    actual = rows(
        report,
        "status",
        "replica",
        "file",
        "record_id",
        "offset",
        "restore_from",
        "root",
    )
    record_size = len(raw[0])
    assert [row[:-1] for row in actual if row[0] != "intact"] == [
        ("altered", "b", "edit.warc", "<13>", 3 * record_size, "a"),
        (
            "corrupt",
            "a",
            "2024/rot.warc.gz",
            "<17>",
            sum(map(len, compressed[:7])),
            "b",
        ),
        ("corrupt", "c", "edit.warc", "<40>", 30 * record_size, "a"),
        ("extra", "b", "edit.warc", "<99>", 40 * record_size, None),
        ("missing", "a", "gap.warc", "<48>", 38 * record_size, "b"),
        ("missing", "c", "lost.warc", "<10>", 0, "a"),
        ("moved", "a", "gap.warc", "<49>", 38 * record_size, "b"),
    ]
    assert {row[1:3] for row in actual if row[0] == "intact"} == set(
        product("abc", files)
    ) - set(faulty_files)
    assert len({row[-1] for row in actual if row[2] == "fine.warc.gz"}) == 1


def test_merkle_tree_diff_finds_single_mismatched_range(spark):
    content = b"".join(map(record, range(100, 200)))
    offset = 60 * len(record(100))
    archives = create_df(
        spark,
        ARCHIVE_SCHEMA,
        [("a", "f", content), ("b", "f", flip_bit(content, offset + 27))],
    )
    trees = build_merkle_trees(hash_records(archives), TREE_SHAPE)
    assert rows(find_mismatched_ranges(materialize(trees), 2, TREE_SHAPE)) == [
        ("f", offset // TREE_SHAPE.range_bytes)
    ]


def test_audit_handles_nulls_duplicates_ties_and_empty_input(spark):
    data = [("a", "tie", record(1, b"x")), ("b", "tie", record(1, b"y"))]
    data += [("a", None, None), ("b", None, b""), (None, "f", b"?")]
    assert rows(
        audit_replicas(
            with_conflicting_columns(create_df(spark, ARCHIVE_SCHEMA, data * 2)), "ab"
        ),
        "file",
        "replica",
        "status",
    ) == [
        ("", "a", "corrupt"),
        ("", "b", "corrupt"),
        ("tie", "a", "intact"),
        ("tie", "b", "altered"),
    ]
    assert audit_replicas(create_df(spark, ARCHIVE_SCHEMA, []), "ab").isEmpty()
