"""Single-file I/O on any file system accessible to Spark."""

import uuid
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from py4j.java_gateway import is_instance_of
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from tarebook.session import scratch_folder, setting

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 << 20

# Directories allocated and written by this run. `retire` never deletes anything outside them.
_own_folders: set[str] = set()


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsc.hadoopConfiguration()
        hadoop_path = self._hadoop("fs.Path")(path)
        self._files = hadoop_path.getFileSystem(self._settings)
        self._path = self._files.makeQualified(hadoop_path)
        if is_instance_of(
            self._gateway, self._files, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            # Without checksum sidecar files, a local file can be replaced in one atomic rename.
            self._files = self._files.getRawFileSystem()

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def address(self) -> str:
        """This path formatted for `pyarrow.fs.FileSystem.from_uri`, for use on executors."""
        return to_arrow_uri(str(self))

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def new_folder(self, prefix: str) -> "Location":
        """Return a unique subdirectory path and register it as owned by this run."""
        directory = self / f"{prefix}-{uuid.uuid4().hex[:12]}"
        _own_folders.add(str(directory))
        return directory

    def retire(self, archive_path: "Location") -> None:
        """Delete or archive superseded output so that readers no longer see it.

        Output that this run created with `new_folder` is deleted. Output from another run must
        not be deleted here, so it is moved to `archive_path` for its owner to clean up.
        """
        if {str(self), self._path.getParent().toString()} & _own_folders:
            self._discard()
            _own_folders.discard(str(self))
        elif self.exists():
            self._files.mkdirs(archive_path._path.getParent())
            self.move_to(archive_path)

    def move_to(self, target: "Location") -> None:
        """Rename to a path that must not exist yet."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Cannot move {self} to {target}")

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(
        self, parts: Sequence["str | bytes | Location"], replace: bool = False
    ) -> None:
        """Atomically write this file by concatenating strings, bytes and file contents."""
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/.draft-{uuid.uuid4().hex}"
        )
        try:
            temp_file._write(parts)
            if replace:
                temp_file._replace(self)
            else:
                temp_file.move_to(self)
        finally:
            temp_file._discard()

    def _write(self, parts: Sequence["str | bytes | Location"]) -> None:
        output = self._files.create(self._path, False)
        try:
            for part in parts:
                if isinstance(part, Location):
                    part._copy_into(output)
                else:
                    output.write(part.encode() if isinstance(part, str) else part)
        finally:
            output.close()

    def _copy_into(self, output) -> None:
        stream = self._files.open(self._path)
        try:
            stream.transferTo(output)
        finally:
            stream.close()

    def _replace(self, target: "Location") -> None:
        if self._files.isDirectory(target._path):
            raise IsADirectoryError(f"{target} is a folder")
        if self._files.rename(self._path, target._path):
            return
        rename_enum = self._hadoop("fs.Options$Rename")
        rename_options = self._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context = self._hadoop("fs.FileContext").getFileContext(
            self._path.toUri(), self._settings
        )
        context.rename(self._path, target._path, rename_options)

    def _discard(self) -> None:
        """Recursively delete this path. Use only on paths that this module created in this run."""
        self._files.delete(self._path, True)

    def _hadoop(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{name}")


def to_arrow_uri(path: str) -> str:
    """Convert a qualified Hadoop path to the format `pyarrow.fs.FileSystem.from_uri` expects."""
    return path.removeprefix("file:").replace("s3a://", "s3://", 1)


def publish_lines(lines: DataFrame, path: str, head: str = "", tail: str = "") -> None:
    """Atomically overwrite a text file with sorted lines, leaving the old file intact on failure.

    Executors sort and write the lines as part files, which are then concatenated in name order.
    """
    spark = lines.sparkSession
    staging_dir = Location(spark, scratch_folder(spark, "lines"))
    try:
        lines.write.text(str(staging_dir), compression="none")
        part_files = [
            staging_dir / name
            for name in staging_dir.names()
            if name.startswith("part-")
        ]
        Location(spark, path).publish([head, *part_files, tail], replace=True)
    finally:
        staging_dir._discard()


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each `(name, content)` row as a UTF-8 file under `output_dir`, on the executors.

    Spark's built-in writers do not support custom file names. Names must be unique and may contain
    slashes. Each file is written atomically, so task retries are safe. A task buffers only
    a few megabytes of content at a time, or one file if that is larger.
    """
    location = Location(files_df.sparkSession, output_dir)
    location.make_folder()
    output_uri = location.address

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(output_uri)
        ensure_dir = cache(fs.create_dir)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                target_path = f"{root}/{name.as_py()}"
                parent_dir = target_path.rpartition("/")[0]
                temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
                ensure_dir(parent_dir)
                with fs.open_output_stream(temp_path) as output:
                    output.write(content.as_buffer())
                fs.move(temp_path, target_path)
            yield batch.select(["name"])

    written_df = files_df.select("name", "content").mapInArrow(
        write_batches, "name STRING"
    )
    with setting(files_df.sparkSession, _ARROW_BATCH_BYTES_CONF, _MAX_BATCH_BYTES):
        written_df.write.format("noop").mode("append").save()
