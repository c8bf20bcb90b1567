"""Access to small metadata files and Parquet footers on any file system Spark is configured for."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def location(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the directory is missing."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern, without fetching their names."""
        return len(self._matches(pattern))

    def read_text(self, name: str) -> str:
        """Read an entire file as text."""
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_type(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path_type(self._path, name)):
            raise OSError(f"Could not publish {name} in {self.path}")

    def change_suffix(self, pattern: str, suffix: str) -> None:
        """Replace the last extension of each matching file with ``suffix``."""
        for name in self.names(pattern):
            new_path = self._path_type(self._path, name.rpartition(".")[0] + suffix)
            if not self._files.rename(self._path_type(self._path, name), new_path):
                raise OSError(f"Could not rename {name} in {self.path}")

    def discard_at_exit(self) -> None:
        """Delete the directory when the application exits. Use only for scratch directories the application created."""
        self._files.deleteOnExit(self._path)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path_type(self._path, pattern))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df`` from Spark's cached file listing. The paths stay in the JVM."""
    spark = df.sparkSession
    jvm = df.sparkSession._jvm
    file_names = _get_input_file_names(df)
    dataset = spark._jsparkSession.createDataset(
        file_names, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    path = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    return DataFrame(dataset.toDF(), spark).select(path.alias("path"))


def read_first_and_last_file_columns(df: DataFrame) -> dict[str, list[str]]:
    """Map the first and last Parquet input files of ``df``, in path order, to their column names. Runs no Spark job."""
    jvm, columns_by_file = df.sparkSession._jvm, {}
    files = getattr(jvm, "scala.jdk.javaapi.CollectionConverters").asJavaCollection(
        _get_input_file_names(df)
    )
    collections = getattr(jvm, "java.util.Collections")
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    for uri in (
        () if files.isEmpty() else {collections.min(files), collections.max(files)}
    ):
        path = getattr(jvm, "org.apache.hadoop.fs.Path")(
            getattr(jvm, "java.net.URI")(uri)
        )
        footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter(
            hadoop_conf, path
        )
        schema = footer.getFileMetaData().getSchema()
        columns_by_file[uri] = [
            schema.getFieldName(index) for index in range(schema.getFieldCount())
        ]
    return columns_by_file


def _get_input_file_names(df: DataFrame):
    """Return the input file names of ``df`` as a JVM sequence, in no particular order."""
    array_seq = getattr(df.sparkSession._jvm, "scala.collection.immutable.ArraySeq")
    return array_seq.unsafeWrapArray(df._jdf.inputFiles())
