"""Output file formats: Parquet for tables, CSV for exports to downstream systems."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import StructField, StructType

# RFC 4180 options that round-trip surrounding whitespace, quotes, line breaks and microseconds.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# A multiline CSV file is not splittable and is read by a single task, so cap its size.
_CSV_RECORDS_PER_FILE = 1_000_000

# Percent-encoding that keeps each record on a single line.
_LINE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


@dataclass(frozen=True)
class Parquet:
    """Parquet file format."""

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a Parquet writer for the DataFrame."""
        return df.write.format("parquet")

    def read(
        self, reader: DataFrameReader, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read the Parquet files at `paths` with the given schema."""
        return reader.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class Csv:
    """CSV format with a header. Nulls are written as empty fields, and empty strings are quoted.

    `headings` maps column names to CSV header names; unmapped columns keep their own names.
    With `one_line`, line breaks and percent signs in string columns are percent-encoded. Each
    record then occupies one line, which makes the files splittable across tasks.
    """

    headings: Mapping[str, str] = field(default_factory=dict)
    delimiter: str = ","
    one_line: bool = False

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a configured CSV writer for the DataFrame."""
        if self.one_line:
            df = _apply_replacements(df, _LINE_ESCAPES)
        renamed_df = df.toDF(*[self._heading(name) for name in df.columns])
        return renamed_df.write.format("csv").options(
            **_CSV_DIALECT, sep=self.delimiter, maxRecordsPerFile=_CSV_RECORDS_PER_FILE
        )

    def read(
        self,
        reader: DataFrameReader,
        schema: StructType,
        paths: Sequence[str],
        mode: str = "FAILFAST",
    ) -> DataFrame:
        """Read the CSV files at `paths`. A header mismatch fails the read."""
        csv_schema = StructType(
            [StructField(self._heading(f.name), f.dataType) for f in schema]
        )
        csv_reader = reader.schema(csv_schema).options(
            **_CSV_DIALECT,
            sep=self.delimiter,
            multiLine=not self.one_line,
            enforceSchema=False,
            mode=mode,
            # Spark reads both empty fields and strings equal to nullValue as null. A random
            # sentinel never matches the data, so quoted empty strings are preserved.
            nullValue=uuid4().hex,
        )
        header_to_column = {header: name for name, header in self.headings.items()}
        df = csv_reader.csv(list(paths))
        renamed_df = df.toDF(
            *[header_to_column.get(header, header) for header in df.columns]
        )
        unescapes = [
            (escape, character) for character, escape in reversed(_LINE_ESCAPES)
        ]
        return (
            _apply_replacements(renamed_df, unescapes) if self.one_line else renamed_df
        )

    def _heading(self, name: str) -> str:
        return self.headings.get(name, name)


def _apply_replacements(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    exprs = {name: col(name) for name, dtype in df.dtypes if dtype == "string"}
    for old, new in replacements:
        exprs = {
            name: replace(expr, lit(old), lit(new)) for name, expr in exprs.items()
        }
    return df.withColumns(exprs)
