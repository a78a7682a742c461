"""Utilities for small files and scratch folders on any Hadoop-compatible file system."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from gaugeway.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_FOLDER = f"gaugeway-{uuid.uuid4().hex}"
_setup_lock = threading.Lock()
_active_scratch_scope: ContextVar[set["ScratchFolder"]] = ContextVar("scratch scope")


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, with its scheme and absolute path."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly inside ``folder``, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_location, text)
    fs, path = _get_fs_and_path(spark, location)
    if not fs.rename(_get_fs_and_path(spark, temp_location)[1], path):
        raise OSError(f"could not publish {location}")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for checkpoints and intermediate tables.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local sessions fall back to
    a temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not root:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            root = _get_temp_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="gaugeway-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


class ManagedFolder:
    """A folder under ``parent`` with a unique, randomly generated name.

    It cannot contain pre-existing data, so it is the only kind of folder the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._location = join_path(parent, f"{label}-{uuid.uuid4().hex}")

    @property
    def location(self) -> str:
        return self._location

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    def publish(self, name: str, location: str) -> None:
        """Atomically move a completed file from this folder to ``location``."""
        fs, path = _get_fs_and_path(self._spark, join_path(self._location, name))
        target = _get_fs_and_path(self._spark, location)[1]
        if not fs.exists(target.getParent()):
            fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(path, target):
            raise OSError(f"could not publish {location}")

    def discard(self) -> None:
        fs, path = _get_fs_and_path(self._spark, self._location)
        fs.delete(path, True)


class ScratchFolder(ManagedFolder):
    """A temporary folder under the checkpoint root, deleted when its `scratch_scope` exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(
            spark, join_path(get_checkpoint_root(spark), _RUN_FOLDER), label
        )
        self._scope = _active_scratch_scope.get(set())
        self._scope.add(self)

    def discard(self) -> None:
        super().discard()
        self._scope.discard(self)


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a new scratch path on shared storage, for results with no explicit output path."""
    return ScratchFolder(spark, label).location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block when it exits.

    Results that still read from them must be written elsewhere first. Scopes in different
    threads are independent.
    """
    folders: set[ScratchFolder] = set()
    token = _active_scratch_scope.set(folders)
    try:
        yield
    finally:
        _active_scratch_scope.reset(token)
        for folder in list(folders):
            folder.discard()
