"""File operations that Spark's readers and writers lack: writing to exact file names and listing empty files."""

import posixpath
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs

FileWriter = Callable[[fs.FileSystem, str, pa.Buffer], None]

_READ_AHEAD_BYTES = 8 << 20


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a file system and a path within it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def put_file(file_system: fs.FileSystem, path: str, content: bytes | pa.Buffer) -> None:
    """Write to a hidden temporary file and rename it, so readers and retried tasks never see a partial file."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def land_files(
    batches: Iterator[pa.RecordBatch], root_uri: str, write_file: FileWriter
) -> Iterator[pa.RecordBatch]:
    """Write each row's `content` to its `hdfs_path` under the root, and report the duration in ms or the error."""
    file_system, root = resolve_file_system(root_uri)

    def try_write(path: str, content: pa.Buffer) -> tuple[int | None, str | None]:
        if ".." in path.split("/"):
            return None, "the path leads out of its folder"
        start_time = time.monotonic()
        try:
            write_file(file_system, root + path, content)
        except (OSError, pa.ArrowInvalid) as error:
            return None, f"{type(error).__name__}: {error}"
        return int((time.monotonic() - start_time) * 1_000), None

    for batch in batches:
        paths = batch["hdfs_path"].to_pylist()
        results = {
            path: try_write(path, content)
            for path, content in dict(
                zip(paths, _iter_zero_copy_buffers(batch["content"]))
            ).items()
        }
        durations_ms = pa.array([results[path][0] for path in paths], pa.int64())
        errors = pa.array([results[path][1] for path in paths], pa.string())
        yield batch.drop_columns("content").append_column(
            "hdfs_ms", durations_ms
        ).append_column("error", errors)


def read_files(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Read each `path` under the root into a `content` column, yielding a few megabytes or one large file at a time."""
    file_system, root = resolve_file_system(root_uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(batch["path"].to_pylist(), start=1):
            with file_system.open_input_stream(root + path, compression=None) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _READ_AHEAD_BYTES or files_read == batch.num_rows:
                yield batch[files_read - len(contents) : files_read].append_column(
                    "content", pa.array(contents, pa.string())
                )
                contents, buffered_bytes = [], 0


def list_folders(
    batches: Iterator[pa.RecordBatch], root_uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each directory row into its entries. Paths are relative to the root."""
    file_system, root = resolve_file_system(root_uri)
    for batch in batches:
        for row in batch.to_pylist():
            entries = [row]
            if row["is_folder"]:
                entries = [
                    _to_listing_row(info, root)
                    for info in _list_path(file_system, root + row["path"], recursive)
                ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _iter_zero_copy_buffers(values: pa.Array) -> Iterator[pa.Buffer | None]:
    """Yield a zero-copy buffer slice for each value. Iterating over the array directly would copy the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = pa.Array.from_buffers(
        pa.int64(), len(values) + 1, [None, offsets_buffer], offset=values.offset
    ).to_pylist()
    for start, end, is_valid in zip(
        offsets, offsets[1:], values.is_valid().to_pylist()
    ):
        yield data[start:end] if is_valid else None


def _list_path(
    file_system: fs.FileSystem, path: str, recursive: bool
) -> list[fs.FileInfo]:
    info = file_system.get_file_info(path)
    return (
        [info]
        if info.is_file
        else file_system.get_file_info(fs.FileSelector(info.path, recursive=recursive))
    )


def _to_listing_row(info: fs.FileInfo, root: str) -> dict:
    return {
        "path": info.path.removeprefix(root),
        "modification_time": info.mtime,
        "length": info.size,
        "is_folder": not info.is_file,
    }
