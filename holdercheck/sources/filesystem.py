"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The source file URL of a row read by ``scan_paths``. A ViewFS alias is named after the hex-encoded URL.
FILE_PATH = """if(startswith(_metadata.file_path, 'viewfs://aliases-'),
    string(unhex(_metadata.file_name)), _metadata.file_path)"""

# By default a stream ignores files a week older than the newest one, which can skip copies with preserved timestamps.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# For streams over externally written directories, where a deleted file must not block the stream.
FILE_STREAM_OPTIONS = {
    **NO_MAX_FILE_AGE_OPTIONS,
    "recursiveFileLookup": True,
    "ignoreMissingFiles": True,
}


def decode_path(url: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers interpret as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip a file because of its name, even when it is requested explicitly."""
    return path.rpartition("/")[2].startswith(("_", "."))


def scan_paths(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: str | None = None,
    **options: object,
) -> list[DataFrame]:
    """Return DataFrames that together cover the given files and directories.

    Hidden files are mounted under aliases in a Hadoop ViewFS mount table private to their scan, so tasks
    read them in place and nothing is copied or renamed.
    """

    def load(source_paths: Sequence[str], **mount_options: str) -> DataFrame:
        reader = spark.read.options(
            recursiveFileLookup=True, **options, **mount_options
        )
        return reader.load(
            [escape_glob(path) for path in source_paths], file_format, schema
        )

    hidden_paths = {
        path for path in paths if is_hidden(path) and Folder(spark, path).is_file()
    }
    mount_table = f"aliases-{uuid.uuid4().hex}"
    aliases = []
    mount_options = {"fs.viewfs.impl.disable.cache": "true"}
    for url in (Folder(spark, path).url() for path in sorted(hidden_paths)):
        aliases.append(f"viewfs://{mount_table}/{url.encode().hex()}")
        mount_options[
            f"fs.viewfs.mounttable.{mount_table}.link./{url.encode().hex()}"
        ] = url
    visible_paths = [path for path in paths if path not in hidden_paths]
    return [
        *([load(visible_paths)] if visible_paths else []),
        *([load(aliases, **mount_options)] if aliases else []),
    ]


def list_input_files(df: DataFrame) -> list[str]:
    """Return ``inputFiles``, including empty files, in one bulk JVM transfer instead of one call per file."""
    return _to_python_strings(df.sparkSession, df._jdf.inputFiles())


def _to_python_strings(spark: SparkSession, java_array: Sequence) -> list[str]:
    return (
        spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\n").splitlines()
    )


class Folder:
    """A directory that may not exist yet. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._as_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def url(self) -> str:
        """Return the path as a percent-encoded URL."""
        return self._location.toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._location)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._fs.mkdirs(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._location)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._fs.exists(self._as_path(self / name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern such as ``*.csv``."""
        return self.last_match(pattern) is not None

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last entry, in sort order, that matches a glob pattern."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths of the entries that match a wildcard pattern, in one bulk JVM transfer."""
        paths = self._spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._glob(pattern)
        )
        return [
            path.removeprefix(self / "")
            for path in _to_python_strings(self._spark, paths)
        ]

    def files_matching(self, pattern: str) -> list[str]:
        """Return the paths of the files that match a glob pattern, including hidden files."""
        return [
            status.getPath().toString()
            for status in self._glob(pattern) or ()
            if status.isFile()
        ]

    def _glob(self, pattern: str) -> Sequence | None:
        return self._fs.globStatus(self._as_path(f"{escape_glob(self.path)}/{pattern}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._as_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = self.draft_name()
        stream = self._fs.create(self._as_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    @staticmethod
    def draft_name() -> str:
        """Return a unique hidden name for staging a file or directory before it is published."""
        return f"_draft-{uuid.uuid4().hex}"

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a staged file or directory to its final name, raising ``FileExistsError`` if that name exists."""
        if self.has(name) or not self._fs.rename(
            self._as_path(self / temp_name), self._as_path(self / name)
        ):
            raise FileExistsError(self / name)
