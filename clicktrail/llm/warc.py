"""Split WARC files (ISO 28500), uncompressed or gzipped per record, into hashed records. Tolerates corrupt data."""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.files import Folder

WARC_FILES = "*.{warc,warc.gz}"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/\d")
_MAX_START_MARKER_BYTES = len("WARC/1")
_HEADER = re.compile(rb"WARC/\d+\.\d+\r\n(?:[^\r\n]++\r\n)++\r\n")
_FIELD = re.compile(
    rb"\n(content-length|warc-record-id|warc-block-digest):[ \t]*([^\r]*)",
    re.IGNORECASE,
)

# Chunk sizes for fetching, reading and decompressing. They bound memory use regardless of file or record size.
_FETCH_BYTES = 2**23
_READ_BYTES = 2**16
_INFLATE_BYTES = 2**20

_RECORD_FIELDS = {
    "offset": pa.int64(),
    "length": pa.int64(),
    "record_id": pa.string(),
    "sound": pa.bool_(),
    "hash": pa.string(),
}


class BufferedFileView:
    """A sliceable view of an open file, backed by a sliding read buffer."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = _FETCH_BYTES):
        self._file = file
        self._size = file.size()
        self._window_bytes = window_bytes
        self._start, self._window = 0, memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> memoryview:
        start, stop, _ = span.indices(self._size)
        if start < self._start or stop > self._start + len(self._window):
            buffer = self._file.read_at(max(stop - start, self._window_bytes), start)
            self._start, self._window = start, memoryview(buffer)
        return self._window[start - self._start : stop - self._start]


def list_replicas(
    spark: SparkSession, folders: Mapping[str, str], pattern: str = WARC_FILES
) -> DataFrame:
    """List the ``replica``, relative path (``file``) and ``uri`` of every WARC file, without reading its content.

    Tasks can then stream the files through Arrow file systems (mounted disks, HDFS, S3, etc.), using a few
    megabytes of memory regardless of file size. As with all Spark readers, empty files are skipped.
    """
    return _read_replica_files(spark, folders, pattern).drop("content")


def read_replicas(
    spark: SparkSession, folders: Mapping[str, str], pattern: str = WARC_FILES
) -> DataFrame:
    """Like :func:`list_replicas`, but return ``content`` instead of ``uri``, for storage only Spark can access.

    Each task loads one file at a time. Spark cannot read files over 2 GB, twice the size the standard recommends.
    """
    return _read_replica_files(spark, folders, pattern).drop("uri")


def hash_records(archives: DataFrame) -> DataFrame:
    """Return ``replica``, ``file``, ``offset``, ``length``, ``record_id``, ``sound`` and SHA-256 ``hash`` per record.

    File bytes are read from the ``content`` column if it exists, otherwise from ``uri``.

    Every stored byte belongs to exactly one record. ``sound`` is true if the record's header, length and terminator
    are valid, along with its gzip checksum and block digest when present. A corrupt record extends to the next
    parseable header. Null or empty content, or a null URI, produces one empty record with ``sound`` set to false.
    A null file name becomes an empty string.
    """
    source = "content" if "content" in archives.columns else "uri"

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            with _open_source(file[source][0]) as data:
                for records in batched(split_records(data), 10_000):
                    columns = [
                        pa.array(column, dtype)
                        for column, dtype in zip(zip(*records), _RECORD_FIELDS.values())
                    ]
                    file_keys = file.select(["replica", "file"]).take(
                        [0] * len(records)
                    )
                    yield pa.record_batch(
                        [*file_keys.columns, *columns],
                        [*file_keys.column_names, *_RECORD_FIELDS],
                    )

    files = archives.select(
        "replica", F.coalesce("file", F.lit("")).alias("file"), source
    )
    schema = "replica string, file string, offset long, length long, record_id string, sound boolean, hash string"
    return files.mapInArrow(split_files, schema)


def split_records(
    data: memoryview | BufferedFileView,
) -> Iterator[tuple[int, int, str | None, bool, str]]:
    """Yield the offset, length, id, validity flag and hash of each record in a file."""
    offset = 0
    while True:
        validator, end = _read_record(data, offset)
        if not validator.is_sound:
            end = next(
                (
                    start
                    for start in _find_record_starts(data, offset + 1)
                    if _read_record(data, start)[0].has_header
                ),
                len(data),
            )
        hasher = hashlib.sha256()
        for chunk in _pieces(data, offset, end):
            hasher.update(chunk)
        yield offset, end - offset, validator.record_id, validator.is_sound, hasher.hexdigest()
        if (offset := end) == len(data):
            return


def _read_replica_files(
    spark: SparkSession, folders: Mapping[str, str], pattern: str
) -> DataFrame:
    def read_replica(replica: str, folder: str) -> DataFrame:
        files = spark.read.load(
            folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
        )
        relative_path = F.substr("path", F.lit(len(Folder(spark, folder).uri) + 2))
        uri = F.regexp_replace("_metadata.file_path", "^s3a:", "s3:")
        return files.select(
            F.lit(replica).alias("replica"),
            relative_path.alias("file"),
            uri.alias("uri"),
            "content",
        )

    return reduce(DataFrame.union, map(read_replica, folders, folders.values()))


@contextmanager
def _open_source(source: pa.Scalar) -> Iterator[memoryview | BufferedFileView]:
    """Open a sliceable byte view of a file, given either its content or its URI."""
    if not source.is_valid:
        yield memoryview(b"")
    elif isinstance(source, pa.StringScalar):
        # Spark leaves non-ASCII characters in URIs unescaped, but Arrow requires them to be percent-encoded.
        file_system, path = FileSystem.from_uri(
            quote(source.as_py(), safe=string.punctuation)
        )
        with file_system.open_input_file(path) as file:
            yield BufferedFileView(file)
    else:
        yield memoryview(source.as_buffer()).cast("B")


def _pieces(
    data: memoryview | BufferedFileView, start: int, end: int
) -> Iterator[memoryview]:
    return (
        data[offset : min(offset + _READ_BYTES, end)]
        for offset in range(start, min(end, len(data)), _READ_BYTES)
    )


def _find_record_starts(
    data: memoryview | BufferedFileView, start: int
) -> Iterator[int]:
    """Yield candidate record offsets from ``start`` onward. Chunks overlap to catch markers that span a boundary."""
    for offset in range(start, len(data), _READ_BYTES):
        matches = _RECORD_START.finditer(
            data[offset : offset + _READ_BYTES + _MAX_START_MARKER_BYTES]
        )
        yield from (
            offset + match.start() for match in matches if match.start() < _READ_BYTES
        )


class _RecordValidator:
    """Incrementally validates a record's bytes against its header."""

    def __init__(self, first_chunk: bytes | memoryview):
        header = _HEADER.match(first_chunk)
        fields = (
            {name.lower(): value.strip() for name, value in _FIELD.findall(header[0])}
            if header
            else {}
        )
        length = fields.get(b"content-length", b"")
        self.has_header = length.isdigit() and len(length) < 20
        self.record_id = (
            fields[b"warc-record-id"].decode(errors="replace")
            if b"warc-record-id" in fields
            else None
        )
        self._block = (
            range(header.end(), header.end() + int(length))
            if self.has_header
            else range(0)
        )
        self.size = self._block.stop + len(_RECORD_END)
        algorithm, _, self._digest = (
            fields.get(b"warc-block-digest", b"").lower().partition(b":")
        )
        self._hasher = (
            hashlib.new(algorithm.decode())
            if algorithm in (b"sha1", b"sha256")
            else None
        )
        self._fed, self._end, self.is_whole = 0, b"", True

    def feed(self, chunk: bytes | memoryview) -> None:
        start, stop = (
            max(offset - self._fed, 0)
            for offset in (self._block.start, self._block.stop)
        )
        if self._hasher:
            self._hasher.update(chunk[start:stop])
        self._end += chunk[stop : max(self.size - self._fed, 0)]
        self._fed += len(chunk)

    @property
    def is_sound(self) -> bool:
        return (
            self.has_header
            and self.is_whole
            and self._end == _RECORD_END
            and self._has_right_digest()
        )

    def _has_right_digest(self) -> bool:
        if self._hasher is None or self._digest == self._hasher.hexdigest().encode():
            return True
        return self._digest.rstrip(b"=") == base64.b32encode(
            self._hasher.digest()
        ).lower().rstrip(b"=")


def _read_record(
    data: memoryview | BufferedFileView, offset: int
) -> tuple[_RecordValidator, int]:
    """Read the record at ``offset``. Return its validator and end offset, which is reliable only for valid records."""
    if data[offset : offset + len(_GZIP_MAGIC)] != _GZIP_MAGIC:
        validator = _RecordValidator(data[offset : offset + _READ_BYTES])
        for chunk in _pieces(data, offset, offset + validator.size):
            validator.feed(chunk)
        return validator, offset + validator.size
    decompressor = zlib.decompressobj(wbits=31)
    validator = None
    try:
        while not decompressor.eof and offset < len(data):
            compressed = data[offset : offset + _READ_BYTES]
            chunk = decompressor.decompress(compressed, _INFLATE_BYTES)
            offset += len(compressed) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            validator = validator or _RecordValidator(chunk)
            validator.feed(chunk)
    except zlib.error:
        pass  # The stream has not reached EOF, so the record is marked incomplete below.
    validator = validator or _RecordValidator(b"")
    validator.is_whole = decompressor.eof
    return validator, offset
