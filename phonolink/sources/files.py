"""Hadoop FileSystem API wrappers for file operations that DataFrame readers and writers do not provide."""

import os
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from phonolink.functions.names import folder_name

# Completion marker. A folder without it is not read, since the write may have been interrupted.
COMPLETE_MARKER = "complete"

_COPY_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder. ``uri_path`` is the percent-encoded URI path, as reported by Spark scans."""

    name: str
    path: str
    uri_path: str
    is_folder: bool
    size: int


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _natural_sort_key(entry: FileEntry) -> list[str | int]:
    return [
        int(token) if index % 2 else token
        for index, token in enumerate(re.split(r"([0-9]+)", entry.name))
    ]


class HadoopFiles:
    """File system operations that use a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._path_class = self._hadoop("fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._context._jvm, f"org.apache.hadoop.{class_name}")

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _java_array(
        self, item_class: JavaClass, items: Sequence[JavaObject]
    ) -> JavaObject:
        array = self._context._gateway.new_array(item_class, len(items))
        array[:] = items
        return array

    def exists(self, path: str) -> bool:
        """Return True if a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return True if ``path`` is an existing folder."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def require(self, path: str, description: str) -> None:
        """Raise ``FileNotFoundError`` unless ``path`` exists."""
        if not self.exists(path):
            raise FileNotFoundError(f"there is no {description} at {path}")

    def lies_in(self, path: str, folder: str) -> bool:
        """Return True if ``path`` is ``folder`` or one of its descendants."""
        child, parent = (
            fs.makeQualified(hadoop_path)
            for fs, hadoop_path in map(self._locate, (path, folder))
        )
        return f"{child}/".startswith(f"{parent}/")

    def make_folder(self, path: str) -> None:
        """Create a folder and any missing parents."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def listing(self, folder: str) -> Iterator[FileEntry]:
        """Yield a folder's entries in arbitrary order, skipping names that Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
            path = status.getPath()
            name = path.getName()
            if not name.startswith(("_", ".")):
                yield FileEntry(
                    name,
                    path.toString(),
                    path.toUri().getRawPath(),
                    status.isDirectory(),
                    status.getLen(),
                )

    def entries(self, folder: str) -> list[FileEntry]:
        """Return the full ``listing`` in natural sort order, so that part files are ordered numerically."""
        return sorted(self.listing(folder), key=_natural_sort_key)

    def write_text(self, path: str, text: str = "") -> None:
        """Write a small UTF-8 file, creating its parent folder if needed."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(text.encode())

    def leave_receipt(self, folder: str, tag: str) -> None:
        """Write a marker file for ``tag`` in ``folder``. Overwriting the folder removes the marker."""
        self.write_text(f"{folder}/_receipt.{folder_name(tag)}")

    def has_receipt(self, folder: str, tag: str) -> bool:
        """Return True if the marker file written by ``leave_receipt`` for ``tag`` exists in ``folder``."""
        return self.exists(f"{folder}/_receipt.{folder_name(tag)}")

    def first_line_size(self, file: FileEntry) -> int:
        """Return the size in bytes of a file's first line, including the line terminator."""
        fs, hadoop_path = self._locate(file.path)
        with closing(self._hadoop("util.LineReader")(fs.open(hadoop_path))) as reader:
            return reader.readLine(self._hadoop("io.Text")())

    def can_relink(self, path: str) -> bool:
        """Return True if the file system can concatenate files without copying data, as HDFS does."""
        fs, hadoop_path = self._locate(path)
        return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def relink(self, parts: Sequence[FileEntry], target: str) -> None:
        """Concatenate non-empty files into a new file in the same folder. Requires ``can_relink``."""
        fs, hadoop_path = self._locate(target)
        self.write_text(target)
        fs.concat(
            hadoop_path,
            self._java_array(
                self._path_class, [self._path_class(part.path) for part in parts]
            ),
        )

    def is_mounted(self, path: str) -> bool:
        """Return True for a ``file:`` path. Spark can write there only if it is mounted on every node."""
        return self._locate(path)[0].getUri().getScheme() == "file"

    def copy_together(
        self, parts: Sequence[FileEntry], target: str, repeated_bytes: int
    ) -> None:
        """Concatenate files in parallel, with tasks copying each to its offset in ``target``. Requires ``is_mounted``.

        The leading ``repeated_bytes`` are skipped in every file except the first. Task retries are idempotent.
        """
        target_path = self._locate(target)[1].toUri().getPath()
        read_offsets = [0] + [repeated_bytes] * (len(parts) - 1)
        write_offsets = accumulate(
            (part.size - offset for part, offset in zip(parts, read_offsets)), initial=0
        )

        def copy_parts(copy_specs: Iterable[tuple[str, int, int]]) -> None:
            for path, read_offset, write_offset in copy_specs:
                with open(path, "rb") as source, open(
                    os.open(target_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
                ) as output:
                    source.seek(read_offset)
                    output.seek(write_offset)
                    shutil.copyfileobj(source, output, _COPY_BUFFER_BYTES)

        sources = [unquote(part.uri_path) for part in parts]
        self._context.parallelize(
            list(zip(sources, read_offsets, write_offsets)), len(parts)
        ).foreachPartition(copy_parts)

    def move_into(self, files: Iterable[FileEntry], folder: str) -> None:
        """Move files created by this run into ``folder``."""
        fs, hadoop_path = self._locate(folder)
        for file in files:
            if not fs.rename(
                self._path_class(file.path), self._path_class(hadoop_path, file.name)
            ):
                raise OSError(f"cannot move {file.path} into {folder}")

    def remove_at_exit(self, temp_folder: str) -> None:
        """Register a temporary folder created by this run for deletion when the application exits."""
        fs, hadoop_path = self._locate(temp_folder)
        fs.deleteOnExit(hadoop_path)

    def remove_now(self, temp_path: str) -> None:
        """Recursively delete a temporary file or folder created by this run."""
        fs, hadoop_path = self._locate(temp_path)
        fs.delete(hadoop_path, True)

    def publish(self, source: str, target: str) -> None:
        """Atomically rename a completed file to ``target``, so readers see either the old or the new content."""
        fs, hadoop_path = self._locate(target)
        file_context = self._hadoop("fs.FileContext").getFileContext(
            fs.getUri(), self._settings
        )
        rename_enum = self._hadoop("fs.Options$Rename")
        file_context.rename(
            self._path_class(source),
            hadoop_path,
            self._java_array(rename_enum, [rename_enum.OVERWRITE]),
        )

    def new_folder_beside(self, path: str) -> str:
        """Create a hidden staging folder next to ``path`` and return its path."""
        fs, hadoop_path = self._locate(path)
        folder = self._path_class(
            fs.makeQualified(hadoop_path).getParent(), f"_staging-{uuid.uuid4().hex}"
        )
        fs.mkdirs(folder)
        return folder.toString()

    @contextmanager
    def staging_beside(self, path: str) -> Iterator[str]:
        """Yield a new staging folder next to ``path`` and delete it on exit."""
        staging = self.new_folder_beside(path)
        try:
            yield staging
        finally:
            self.remove_now(staging)
