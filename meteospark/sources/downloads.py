"""Read and write CSV exports: UTF-8, an uppercase header, standard quoting, and empty fields for nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meteospark.functions.parsing import evaluate_once, split_csv_fields, cast_csv_field
from meteospark.operators.selection import normalize_input
from meteospark.scaling.partitions import spread
from meteospark.schemas import (
    EXPORT_LINES_SCHEMA,
    OBS_DATE,
    STRING,
    WIDE_SCHEMA,
    schema_of,
)

# Storage-only columns that are excluded from exports.
INTERNAL_COLUMNS = ("ingest_seq", OBS_DATE)

WIDE_RECORD_SCHEMA = StructType(
    [field for field in WIDE_SCHEMA if field.name not in INTERNAL_COLUMNS]
)
IMPORTED_ROWS_SCHEMA = StructType([EXPORT_LINES_SCHEMA["line_id"], *WIDE_RECORD_SCHEMA])
REJECTED_LINES_SCHEMA = StructType(
    [*EXPORT_LINES_SCHEMA, *schema_of(reject_reason=STRING)]
)

# Fields may contain newlines, so files are not splittable and each is read by one task. This is about 15 MB of wide rows.
RECORDS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files in parallel, each with a header. Fail if the output directory already exists.

    Files are limited to ``RECORDS_PER_FILE`` records, or ``spark.sql.files.maxRecordsPerFile`` if set.
    Nulls in single-column output are quoted; otherwise they would become blank lines and be dropped on read.
    """
    null_value = '""' if len(df.columns) == 1 else ""
    max_records = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    writer = (
        normalize_input(df)
        .toDF(*map(str.upper, df.columns))
        .write.options(**_CSV_OPTIONS)
    )
    writer.option(
        "maxRecordsPerFile", max_records if max_records > 0 else RECORDS_PER_FILE
    ).csv(path, nullValue=null_value)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV export, failing on mismatched headers or malformed records. Without a schema, all columns are strings."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    if schema is None:
        return reader.csv(path)
    return reader.csv(
        path, schema_of(**{field.name.upper(): field.dataType for field in schema})
    ).toDF(*schema.names)


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the data lines of historical wide-table exports into typed columns and a ``reject_reason`` (null if valid).

    Uses custom rules because Spark's CSV parser accepts unclosed quotes and 'NaN' but rejects '68.0' as an integer.
    """
    struct_args = ", ".join(
        f"'{f.name}', {cast_csv_field(f'fields[{i}]', f.dataType)}"
        for i, f in enumerate(WIDE_RECORD_SCHEMA)
    )
    cast_failure_cases = " ".join(
        f"WHEN record.{name} IS NULL AND fields[{i}] <> '' THEN 'bad_{name}'"
        for i, name in enumerate(WIDE_RECORD_SCHEMA.names)
    )
    reject_reason_sql = f"""
        CASE
            WHEN line_text IS NULL THEN 'no_text'
            WHEN fields IS NULL THEN 'unclosed_quote'
            WHEN record IS NULL THEN 'wrong_field_count'
            {cast_failure_cases}
        END AS reject_reason"""
    record_sql = f"IF(size(fields) = {len(WIDE_RECORD_SCHEMA)}, named_struct({struct_args}), NULL)"
    return (
        spread(lines_df.filter("line_no > 1"))
        .selectExpr("*", f"{split_csv_fields('line_text')} AS fields")
        .selectExpr("*", evaluate_once(record=record_sql))
        .selectExpr(*EXPORT_LINES_SCHEMA.names, "record.*", reject_reason_sql)
    )
