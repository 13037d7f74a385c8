"""Locating the Parquet tables of a landing folder, and replacing tables that a merge reads."""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StructType

# A replaceable table keeps its rows in one of two folders and the name of that folder in a
# small file. The leading underscore hides all three from a reader of the whole table folder.
VERSIONS = ("_a", "_b")
POINTER = "_current"


def landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table ``<folder>/<name>.parquet``, in its stored row order."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a folder or file at ``path``, on whatever file system it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def stored_bytes(df: DataFrame) -> int:
    """The size of all files that ``df`` is read from; 0 when it comes from none."""
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in df.inputFiles()]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def _current(spark: SparkSession, path: str) -> str | None:
    """The folder name of the version that readers see, or None when there is no table."""
    jvm = spark.sparkContext._jvm
    pointer = jvm.org.apache.hadoop.fs.Path(path, POINTER)
    fs = pointer.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version`` the one that readers see, in one rename."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pointer, new = (jvm.org.apache.hadoop.fs.Path(path, name) for name in (POINTER, POINTER + version))
    fs = pointer.getFileSystem(conf)
    stream = fs.create(new, True)
    stream.writeUTF(version)
    stream.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(new), fs.makeQualified(pointer), overwrite)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``replace`` has completed a table at ``path``."""
    return _current(spark, path) is not None


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The current version of a table written by ``replace``."""
    version = _current(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path.rstrip('/')}/{version}")


def observed_rows(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """``df``, and a function that gives the number of its rows once they are written.

    Spark drops the observation when it finds an input empty while running; the rows are then counted.
    """
    seen = Observation()

    def rows() -> int:
        try:
            return seen.get["rows"]
        except Py4JJavaError:
            return df.count()

    return df.observe(seen, F.count(F.lit(1)).alias("rows")), rows


def replace(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` once as the new version of the table at ``path``, then switch readers to it.

    ``df`` may be computed from the table itself. A write that fails leaves the old version
    in place. The next replacement writes over the version before the current one, so a
    table takes twice its size and a reader has one whole replacement to finish.
    One writer at a time. Files are compressed with zstd, since tables are written whole each time.
    """
    current = _current(spark, path)
    version = VERSIONS[1] if current == VERSIONS[0] else VERSIONS[0]
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path.rstrip('/')}/{version}")
    _switch(spark, path, version)
