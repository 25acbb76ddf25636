"""Reader for a folder of raw inputs, each a `<name>.parquet` table or a CSV file with a header."""

import threading

from pyspark.sql import DataFrame, SparkSession

from fundspark.functions.parsing import finite_or_null
from fundspark.operators.rows import named, with_missing_columns
from fundspark.sources.csv_files import with_source_sequence, read_csv_files
from fundspark.sources.folders import exists
from fundspark.sources.schemas import INPUTS


class RawData:
    """Reads the inputs under `folder`. NaN and infinite doubles are always read as null.

    Reading an input with a malformed CSV file raises UnreadableFileError.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._parsed_csv: dict[str, DataFrame] = {}
        self._parsing = {name: threading.Lock() for name in INPUTS}

    def __getitem__(self, name: str) -> DataFrame:
        """Read an input conformed to its declared schema, filling missing columns with null."""
        dataset, path = INPUTS[name], self.path(name)
        if path.endswith(".csv"):
            return with_missing_columns(self.as_stored(name), dataset.types).select(
                *dataset.types
            )
        return nullify_non_finite(self.spark.read.schema(dataset.schema).parquet(path))

    def as_stored(self, name: str) -> DataFrame:
        """Read an input with its source schema, for jobs that depend on which columns exist."""
        path = self.path(name)
        if not path.endswith(".csv"):
            return nullify_non_finite(self.spark.read.parquet(path))
        with self._parsing[name]:
            if name not in self._parsed_csv:
                df = read_csv_files(self.spark, [path], INPUTS[name])
                self._parsed_csv[name] = with_source_sequence(df, INPUTS[name])
        return self._parsed_csv[name]

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def path(self, name: str) -> str:
        """Return the input's path. Raises FileNotFoundError if the input does not exist."""
        path = self._find(name)
        if path is None:
            raise FileNotFoundError(f"{self.folder} holds no {name}")
        return path

    def _find(self, name: str) -> str | None:
        file_names = filter(None, (f"{name}.parquet", INPUTS[name].file_name))
        paths = (f"{self.folder}/{file_name}" for file_name in file_names)
        return next((path for path in paths if exists(self.spark, path)), None)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {
            name: finite_or_null(named(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )
