"""The ``warc`` format for Spark's readers and writers, as a Python data source.

Paths are opened with Arrow's file systems, so they may be local or point to a store such as S3, GCS or HDFS.
"""

import io
import operator
import os
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from beckon.llm.warc_format import RecordReader, WarcError, encode_record, split_http

# Columns that map to WARC header fields. Predicates on them are evaluated before the content block is read.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

RECORD_SCHEMA = pa.schema(
    [
        *((column, pa.string()) for column in HEADER_COLUMNS),
        ("content_length", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
        ("file", pa.string()),
    ]
)

_FILTER_OPERATORS: dict[type, Callable] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, options: value in options
    or (None if None in options else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 1 << 20


class WarcDataSource(ds.DataSource):
    """Reads and writes ``*.warc`` and ``*.warc.gz`` files under a path.

    Read options: ``payloads`` (false skips all content blocks), ``partition_bytes`` and ``pushdown``.
    Write options: ``compression`` (gzip or none), ``level`` and ``file_bytes``.

    Spark 4.1 reuses one planned reader for all scans of a loaded DataFrame, so predicates pushed down for one scan
    would drop rows from another. Pushdown is therefore disabled by default; ``read_warc`` enables it safely.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append to them or name a new folder"
            )
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: Mapping[str, str], columns: list[str]):
        self.uri = _absolute_path(options["path"])
        self.columns = columns
        payloads_enabled = options.get("payloads", "true").lower() == "true"
        self.payloads = payloads_enabled and not {"payload", "http_head"}.isdisjoint(
            columns
        )
        self.partition_bytes = int(options.get("partition_bytes", 32 << 20))
        self.pushdown = options.get("pushdown", "false").lower() == "true"
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        """Push down predicates on header fields and return the rest for Spark to evaluate."""
        self.filters = [
            condition
            for condition in filters
            if self.pushdown and _is_header_filter(condition)
        ]
        return [condition for condition in filters if condition not in self.filters]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack whole files into partitions, largest first, combining small ones up to ``partition_bytes``."""
        groups: list[list[str]] = [[]]
        remaining_bytes = self.partition_bytes
        for file in sorted(
            _list_archives(self.uri), key=lambda info: (-info.size, info.path)
        ):
            if groups[-1] and file.size > remaining_bytes:
                groups.append([])
                remaining_bytes = self.partition_bytes
            groups[-1].append(file.path)
            remaining_bytes -= file.size + _OPEN_COST_BYTES
        return [ds.InputPartition(paths) for paths in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, _ = fs.FileSystem.from_uri(self.uri)
        schema = pa.schema(map(RECORD_SCHEMA.field, self.columns))
        rows, buffered_bytes = [], 0
        for path in partition.value:
            with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as file:
                try:
                    for row in self._records(RecordReader(file), path):
                        rows.append(row)
                        buffered_bytes += _ROW_BYTES + len(row.get("payload", b""))
                        if buffered_bytes >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, buffered_bytes = [], 0
                except WarcError as error:
                    raise WarcError(f"{path}: {error}") from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, reader: RecordReader, path: str) -> Iterator[dict]:
        while (fields := reader.headers()) is not None:
            length = int(fields.pop("content-length"))
            row = {
                column: fields.pop(field.lower(), None)
                for column, field in HEADER_COLUMNS.items()
            }
            row.update(content_length=length, headers=list(fields.items()), file=path)
            matches_filters = all(
                _evaluate_filter(condition, row) for condition in self.filters
            )
            if not (matches_filters and self.payloads):
                reader.skip_block(length)
            elif (row["content_type"] or "").startswith("application/http"):
                row["http_head"], row["payload"] = split_http(reader.read_block(length))
            else:
                row["payload"] = reader.read_block(length)
            if matches_filters:
                yield row


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes each task attempt to unique hidden files, which are renamed only if Spark commits that attempt."""

    def __init__(self, options: Mapping[str, str]):
        self.uri = _absolute_path(options["path"])
        compression = options.get("compression", "gzip")
        if compression not in ("gzip", "none"):
            raise ValueError("compression must be gzip or none")
        self.level = int(options.get("level", 3)) if compression == "gzip" else None
        self.file_bytes = int(options.get("file_bytes", 128 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, folder = self._folder()
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        names = []
        for first_record in records:
            names.append(
                f"part-{uuid.uuid4().hex}.warc{'' if self.level is None else '.gz'}"
            )
            with file_system.open_output_stream(
                f"{folder}/_{names[-1]}", None, 1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        file_system, folder = self._folder()
        for name in _written_file_names(messages):
            file_system.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        file_system, folder = self._folder()
        for name in _written_file_names(messages):
            file_system.delete_file(f"{folder}/_{name}")

    def _folder(self) -> tuple[fs.FileSystem, str]:
        file_system, folder = fs.FileSystem.from_uri(self.uri)
        file_system.create_dir(folder)
        return file_system, folder

    def _encode(self, row: dict) -> bytes:
        if any(
            row.get(column) is None for column in ("record_type", "record_id", "date")
        ):
            raise ValueError("Every record needs a record_type, a record_id and a date")
        fields = [
            *((field, row.get(column)) for column, field in HEADER_COLUMNS.items()),
            *(row.get("headers") or []),
        ]
        http_head = (
            b""
            if row.get("http_head") is None
            else row["http_head"].encode() + b"\r\n\r\n"
        )
        non_null_fields = [(name, value) for name, value in fields if value is not None]
        return encode_record(
            non_null_fields, http_head + (row.get("payload") or b""), self.level
        )


def _absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _written_file_names(messages: list[_WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _list_archives(uri: str) -> list[fs.FileInfo]:
    file_system, path = fs.FileSystem.from_uri(uri)
    if (path_info := file_system.get_file_info(path)).is_file:
        return [path_info]

    def is_visible(file: fs.FileInfo) -> bool:
        return not any(
            part.startswith(("_", "."))
            for part in posixpath.relpath(file.path, path).split("/")
        )

    files = file_system.get_file_info(fs.FileSelector(path, recursive=True))
    return [
        file
        for file in files
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and is_visible(file)
    ]


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (
        *_FILTER_OPERATORS,
        ds.IsNull,
        ds.IsNotNull,
        ds.EqualNullSafe,
    )
    return is_supported and condition.attribute in [
        (name,) for name in (*HEADER_COLUMNS, "content_length")
    ]


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else _FILTER_OPERATORS[type(condition)](value, condition.value)
    )
