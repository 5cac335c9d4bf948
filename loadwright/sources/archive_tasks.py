"""Executor-side functions for processing archives and staged files.

This is the only module that processes file contents in Python. It is pickled by value, so it does
not need to be installed on executors.
"""

from __future__ import annotations

import errno
import hashlib
import io
import lzma
import posixpath
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyarrow import fs

from loadwright.storage.task_files import resolve_file_system

CHUNK_BYTES = 1 << 20

# Error codes that indicate an invalid or conflicting path rather than a file system failure.
PATH_ERRNOS = {
    errno.EEXIST,
    errno.EILSEQ,
    errno.EINVAL,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
}

# Exceptions raised when reading a corrupt, encrypted or unsupported archive from memory.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def make_row_mapper(
    row_func: Callable[..., Iterable[dict]], schema: pa.Schema, batch_rows: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that flat-maps rows, passing columns to `row_func` by name."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        results = (result for row in rows for result in row_func(**row))
        while chunk := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return map_batches


def directory_entries(archive_id: int, content: bytes) -> Iterator[dict]:
    """Yield one row per central directory entry, or nothing if the archive is unreadable."""
    archive = _try_open_archive(content)
    for position, entry in enumerate(archive.infolist() if archive else [], start=1):
        yield {
            "archive_id": archive_id,
            "position": position,
            "member": entry.filename,
            "size": entry.file_size,
            "compressed_size": entry.compress_size,
        }


def member_chunks(archive_id: int, content: bytes) -> Iterator[dict]:
    """Yield each member's bytes in numbered chunks. A corrupt member yields one null chunk."""
    archive = _try_open_archive(content)
    for position, entry in _list_file_entries(archive) if archive else []:
        row = {"archive_id": archive_id, "position": position, "member": entry.filename}
        size = _unpack(archive, entry)["size"]
        chunks = (
            _read_chunks(archive, entry) if size else [None if size is None else b""]
        )
        for chunk_number, chunk in enumerate(chunks, start=1):
            yield row | {"chunk": chunk_number, "content": chunk}


def tested_members(
    archive_id: int, content: bytes, drafts: str | None = None
) -> list[dict]:
    """Verify each member by decompressing it, and return one row per member.

    An empty or unreadable archive produces a single row with no member. If `drafts` is given, each
    member is also written to a temp file in that directory, with its path returned in `draft`.
    """
    archive = _try_open_archive(content)
    if archive is None:
        return [{"archive_id": archive_id, "status": "unreadable"}]
    members = [
        {
            "position": position,
            "member": entry.filename,
            "unsafe": entry.filename.startswith("/")
            or ".." in entry.filename.split("/"),
            **(
                _unpack(archive, entry)
                if drafts is None
                else _draft(archive, entry, drafts)
            ),
        }
        for position, entry in _list_file_entries(archive)
    ]
    is_archive_intact = all(member["sha256"] for member in members)
    _assign_rejection_reasons(members, is_archive_intact)
    archive_fields = {
        "archive_id": archive_id,
        "status": "sound" if is_archive_intact else "corrupt",
    }
    return [archive_fields | member for member in members] or [archive_fields]


def stage_members(
    root: str, drafts: str, archive_id: int, content: bytes
) -> Iterator[dict]:
    """Stage accepted members at `<root>/<archive_id>/<member>` and yield `tested_members` rows.

    Files are moved to their final paths only after the whole archive is verified, so a failed or
    retried task never leaves a partial file.
    """
    filesystem, root_path = resolve_file_system(root)
    for member in tested_members(archive_id, content, drafts):
        if "member" in member and member["refusal"] is None:
            if not _try_move(
                filesystem,
                member["draft"],
                f"{root_path}/{archive_id}/{member['member']}",
            ):
                member["refusal"] = "unusable name"
        yield member


def place_draft(
    root: str, draft: str, path: str, side_path: str, **facts: object
) -> list[dict]:
    """Move a temp file to `path`, falling back to `side_path`. Return its row with the final path.

    A directory at `path` is moved aside too. `set_aside` has already moved its files out.
    """
    filesystem, root_path = resolve_file_system(root)
    target = f"{root_path}/{path}"
    fallback = f"{root_path}/{side_path}"
    if _has_file_type(fs.FileType.Directory, filesystem, target):
        _try_move(filesystem, target, f"{fallback}-folder")
    if _has_file_type(fs.FileType.File, filesystem, draft) and not _try_move(
        filesystem, draft, target
    ):
        _try_move(filesystem, draft, fallback)
    return [
        facts
        | {
            "path": (
                side_path
                if _has_file_type(fs.FileType.File, filesystem, fallback)
                else path
            )
        }
    ]


def set_aside(root: str, path: str, side_path: str, **facts: object) -> list[dict]:
    """Move a staged file to `side_path` unless already moved, and return its updated row."""
    filesystem, root_path = resolve_file_system(root)
    if not _has_file_type(fs.FileType.File, filesystem, f"{root_path}/{side_path}"):
        _try_move(filesystem, f"{root_path}/{path}", f"{root_path}/{side_path}")
    return [facts | {"path": side_path}]


def text_blocks(root: str, path: str, **identity: object) -> Iterator[dict]:
    """Yield a staged text file in blocks of complete lines, each with its line offset."""
    filesystem, root_path = resolve_file_system(root)
    with filesystem.open_input_stream(
        f"{root_path}/{path}", compression=None
    ) as stream:
        reader = io.TextIOWrapper(
            stream, encoding="utf-8", errors="replace", newline=None
        )
        lines_before = 0
        while block := reader.read(CHUNK_BYTES) + reader.readline():
            yield identity | {"lines_before": lines_before, "text": block}
            lines_before += block.count("\n")


def _try_open_archive(content: bytes) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except CORRUPT_ARCHIVE_ERRORS:
        return None


def _list_file_entries(archive: zipfile.ZipFile) -> list[tuple[int, zipfile.ZipInfo]]:
    """Return the non-directory entries with their positions in the central directory."""
    entries = enumerate(archive.infolist(), start=1)
    return [
        (position, entry)
        for position, entry in entries
        if not entry.filename.endswith("/")
    ]


def _read_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[bytes | None]:
    """Yield a member's bytes in chunks, then None if decompression or the checksum check fails."""
    try:
        with archive.open(entry) as member:
            while chunk := member.read(CHUNK_BYTES):
                yield chunk
    except CORRUPT_ARCHIVE_ERRORS:
        yield None


def _unpack(
    archive: zipfile.ZipFile,
    entry: zipfile.ZipInfo,
    output: pa.NativeFile | None = None,
) -> dict:
    """Return a member's size and SHA-256 (null if corrupt), writing it to `output` if given."""
    size, digest = 0, hashlib.sha256()
    for chunk in _read_chunks(archive, entry):
        if chunk is None:
            return {"size": None, "sha256": None}
        size += len(chunk)
        digest.update(chunk)
        if output is not None:
            output.write(chunk)
    return {"size": size, "sha256": digest.hexdigest()}


def _draft(archive: zipfile.ZipFile, entry: zipfile.ZipInfo, drafts: str) -> dict:
    filesystem, temp_dir = resolve_file_system(drafts)
    temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as output:
        return _unpack(archive, entry, output) | {"draft": temp_path}


def _assign_rejection_reasons(members: list[dict], is_archive_intact: bool) -> None:
    """Set each member's `refusal` to its rejection reason, if any. Later members take precedence.

    Distinct names conflict if they normalize to the same path, or if one is a parent of the other.
    """
    seen_names = set()
    file_paths = set()
    dir_paths = {"."}
    for member in reversed(members):
        path = posixpath.normpath(member["member"])
        parents = {path[:end] for end, character in enumerate(path) if character == "/"}
        if not is_archive_intact:
            member["refusal"] = "damaged archive"
        elif member["unsafe"]:
            member["refusal"] = "unsafe name"
        elif member["member"] in seen_names:
            member["refusal"] = "superseded"
        elif path in file_paths or path in dir_paths or parents & file_paths:
            member["refusal"] = "name clash"
        else:
            member["refusal"] = None
            file_paths.add(path)
            dir_paths |= parents
        seen_names.add(member["member"])


def _has_file_type(kind: fs.FileType, files: fs.FileSystem, path: str) -> bool:
    with _suppress_path_errors():
        return files.get_file_info(path).type == kind
    return False


def _try_move(files: fs.FileSystem, source: str, target: str) -> bool:
    """Move `source` to `target` and return whether the file system accepted the path."""
    target = posixpath.normpath(target)
    with _suppress_path_errors():
        files.create_dir(posixpath.dirname(target))
        files.move(source, target)
        return True
    return False


@contextmanager
def _suppress_path_errors() -> Iterator[None]:
    """Suppress errors caused by an invalid or conflicting path. All other errors propagate."""
    try:
        yield
    except OSError as error:
        if error.errno not in PATH_ERRNOS:
            raise
