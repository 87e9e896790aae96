"""Access to raw input files, from either file tables or a directory tree."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from signalframe.session import configure_session
from signalframe.sources.filesystem import HadoopFolder
from signalframe.sources.tree import list_files, check_files_readable, read_text_files

# File name regex for each table. Nonstandard extensions such as `.HEAD` or `.data.partial` also match.
FILE_NAME_PATTERNS = {
    "header_files": r"(?i)[.]head([.](?!data$)[^./]*)?$",
    "signal_files": r"(?i)[.]data([.](?!head$)[^./]*)?$",
    "seizure_lists": r"/seizure_list[^/]*$",
    "fetched_lists": r"/seizure_list[^/]*$",
}


class RawTree:
    """Exposes a directory tree under the file table names, so every job can read from either source.

    Text files have `path`, `modified_ts` and `content` columns. Signal files are too large to fit in a row, so
    they have `location` and `n_bytes` instead of `content`, and tasks read only the byte ranges they need.
    """

    def __init__(self, spark: SparkSession, roots: Sequence[str]):
        self.files = list_files(configure_session(spark), roots)

    @classmethod
    def under(cls, spark: SparkSession, location: str) -> "RawTree":
        """Create a tree that uses each immediate subdirectory of `location` as a dataset root."""
        folder = HadoopFolder(spark, location)
        return cls(
            spark,
            [
                f"{folder.uri}/{name}"
                for name in folder.children()
                if folder.is_folder(name)
            ],
        )

    def read(self, name: str) -> DataFrame:
        files = self.files.filter(self.files.path.rlike(FILE_NAME_PATTERNS[name]))
        return (
            check_files_readable(files)
            if name == "signal_files"
            else read_text_files(files)
        )


def with_file_size(signal_files: DataFrame) -> DataFrame:
    """Ensure signal files from either source have an `n_bytes` column, which is null for unreadable files."""
    if "n_bytes" in signal_files.columns:
        return signal_files
    return signal_files.select("*", length("content").cast("long").alias("n_bytes"))
