"""Session settings and the shared work folder.

Jobs that write tables, stream state or walk state put them under the folder
the cluster names in ``spark.checkpoint.dir``. Only a local-mode session with
no such setting gets a fresh private folder, so tests and laptops work.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Private work folders of local-mode sessions started without the setting.
_local_roots: dict[str, str] = {}


def build_session(app_name: str = "learnlens", master: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE is on so that joins against small aggregates turn into broadcast
    joins only after their real size is measured, skewed join partitions are
    split, and shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and state.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a new private folder is made and kept for the
    rest of the application;
    on a cluster an unset value is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at a folder all executors share")
        # A core setting cannot be changed on a running session, so the
        # private folder is remembered per application instead.
        if sc.applicationId not in _local_roots:
            _local_roots[sc.applicationId] = tempfile.mkdtemp(prefix="learnlens-")
        root = _local_roots[sc.applicationId]
    sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder; ``unique`` appends a fresh run id."""
    pieces = [checkpoint_root(spark), "learnlens", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return os.path.join(*pieces)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back.

    Steps that share the table then start from its files instead of each
    repeating its scan and aggregation.
    """
    path = work_path(df.sparkSession, name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly distributed) file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_marks(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and change time of every file below a path; they differ once the data do."""
    fs, p = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def fit_tasks(spark: SparkSession, path: str, shuffled: int = 4 << 20, piece: int = 16 << 20, rows: int | None = None) -> None:
    """Let the work of one task stay the same, however large the table at ``path`` is.

    Activity tables take many times their file size in memory. So the session reads and shuffles them in pieces of at
    most ``piece`` bytes, and starts shuffles with one partition for every ``shuffled`` bytes of files; adaptive
    execution then joins partitions that turn out small and splits those of a join that stay large. Files that pack their
    ``rows`` in fewer than 16 bytes each get smaller pieces in proportion, because memory follows rows, not files.
    A session that already has smaller tasks keeps them.
    """
    size = sum(length for _, length, _ in file_marks(spark, path))
    if rows and size < 16 * rows:
        shuffled, piece = (max(1, most * size // (16 * rows)) for most in (shuffled, piece))
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if size // shuffled > int(spark.conf.get(first, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(first, str(size // shuffled))
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for setting, most in (("spark.sql.files.maxPartitionBytes", piece), ("spark.sql.adaptive.advisoryPartitionSizeInBytes", piece),
                          ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 4 * piece)):
        if size > piece and in_bytes(spark.conf.get(setting)) > most:
            spark.conf.set(setting, str(most))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on the file system; empty if it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder on the (possibly distributed) file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())
