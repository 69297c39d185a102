"""Where jobs write: run folders under the cluster's shared checkpoint folder.

Jobs never use a machine-local temporary folder. The root is the folder the
session names in ``spark.checkpoint.dir``, which on a cluster is shared
storage that survives the loss of any executor.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

ROOT_NAME = "scorewright"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: a job that writes needs a place every
    executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        # setCheckpointDir(d) checkpoints into d/<application uuid>
        return current.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def area(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the root, e.g. the registry or current models."""
    return "/".join([checkpoint_root(spark), ROOT_NAME, *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return area(spark, "runs", job, f"{stamp}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on whatever file system it names."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder, False if it is a file."""
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def log_length(spark: SparkSession, log: str) -> int:
    """Number of entries of the log in folder ``log`` (0 if there is none).

    Entries have no gaps, so a search by halves finds the end without listing the folder.
    """
    def there(number: int) -> bool:
        return path_exists(spark, _entry_path(log, number))

    high = 1
    while there(high - 1):
        high *= 2
    low = high // 2  # entries up to ``low`` exist, entry ``high - 1`` doesn't
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if there(middle - 1) else (low, middle)
    return low


def _entry_path(log: str, number: int) -> str:
    return f"{log}/{number:012d}"


def append_at(spark: SparkSession, log: str, number: int, text: str) -> bool:
    """Make ``text`` entry ``number`` of a log; False if another writer was first.

    An entry is a file that is created only if it does not exist, so each number goes
    to one writer and no entry is ever replaced.
    """
    fs, p = _fs(spark, _entry_path(log, number))
    try:
        out = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    out.write(bytearray(text, "utf-8"))
    out.close()
    return True


def append(spark: SparkSession, log: str, text: str) -> int:
    """Add an entry after all entries that the log has by then; returns its number."""
    number = log_length(spark, log)
    while not append_at(spark, log, number, text):
        number += 1
    return number


def log_entry(spark: SparkSession, log: str, number: int) -> str:
    """The text of one entry: empty while its writer is at it, or if that writer was lost."""
    fs, p = _fs(spark, _entry_path(log, number))
    source = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def last_entry(spark: SparkSession, log: str) -> str | None:
    """The text of the newest entry that has one, or None."""
    for number in reversed(range(log_length(spark, log))):
        if text := log_entry(spark, log, number):
            return text
    return None


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh run folder and read it back.

    Cuts the lineage like a checkpoint, but the stored rows are columnar and
    compressed, and later reads prune columns and push filters down.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
