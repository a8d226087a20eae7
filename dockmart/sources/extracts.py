"""Lossless reading and writing of delimited text extracts.

An extract is a directory of UTF-8 CSV files, each with a header. An empty field is null and a quoted empty
field is ''. Whitespace is never trimmed, and quotes inside a value are doubled. Lines end in LF or CRLF.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from dockmart.sources.schemas import SERVICE_SLOTS
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import Table
from dockmart.storage.workspace import staged

ORDER_LINE_EXTRACT = Layout(
    (
        *columns("string", "depot", "activity"),
        Field("prep_year", "int"),
        Field("prep_no", "bigint"),
        Field("order_ref"),
        Field("order_pos", "int"),
        Field("sku"),
        Field("qty", "bigint"),
        *columns("string", "launch_status", *SERVICE_SLOTS),
        Field("change_ts", "timestamp_ntz"),
    )
)

QUARANTINE_LAYOUT = Layout(columns("string", "file", "raw_text"))

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class IncompleteExtractError(Exception):
    """Raised when the valid and malformed record counts do not add up to the expected total."""


def write_extract(df: DataFrame, folder: str, **dialect: str) -> None:
    """Write ``df`` to a new extract. ``dialect`` overrides CSV options such as ``sep``."""
    lossless_options = {
        "nullValue": "",
        "emptyValue": '""',
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    df.write.options(**_CSV_OPTIONS | lossless_options | dialect).csv(folder)


def ingest_extract(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    target: str,
    *,
    records: int | None = None,
    line_breaks: bool = True,
    **dialect: str,
) -> DataFrame:
    """Ingest the extract in ``folder``, overwrite the table at ``target`` and return its contents.

    Records with a type mismatch or the wrong number of fields are written to ``<target>/quarantine`` as raw
    text. Nothing is published if a header does not match ``layout`` or the record count differs from
    ``records``, the sender's control total. If ``records`` is omitted, it is counted in a separate pass.

    Set ``line_breaks`` if values may span lines. Record boundaries then cannot be found mid-file, so each
    file is read by a single task and all files must use the same line ending. Otherwise, large files are split.
    """
    # Spark reads any field equal to nullValue as null, even if quoted, so use a sentinel that never matches.
    options = (
        _CSV_OPTIONS | {"multiLine": line_breaks, "nullValue": uuid4().hex} | dialect
    )
    if line_breaks and "lineSep" not in options:
        options["lineSep"] = _detect_line_ending(spark, folder)
    parse_options = options | {
        "enforceSchema": False,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_raw_text",
    }
    extract = (
        spark.read.options(**parse_options)
        .schema(f"{layout.ddl}, _raw_text string")
        .csv(folder)
    )
    if records is None:
        records = (
            spark.read.options(**options)
            .schema("first_field string")
            .csv(folder)
            .count()
        )

    # Spark validates only the columns a query reads, so materialize all of them before splitting off malformed records.
    with staged(extract.withColumn("_file", col("_metadata.file_path"))) as parsed:
        is_malformed = col("_raw_text").isNotNull()
        valid_count, malformed_count = parsed.agg(
            count_if(~is_malformed), count_if(is_malformed)
        ).first()
        if valid_count + malformed_count != records:
            raise IncompleteExtractError(
                f"{folder}: {valid_count} good and {malformed_count} bad records, not {records}"
            )
        rejected = parsed.filter(is_malformed).select(
            col("_file").alias("file"), col("_raw_text").alias("raw_text")
        )
        Table(spark, f"{target}/quarantine", QUARANTINE_LAYOUT).replace(rejected)
        target_table = Table(spark, target, layout)
        target_table.replace(parsed.filter(~is_malformed))
    return target_table.read()


def land_order_lines(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    records: int | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Ingest the order lines CSV extract from the ``source`` directory, quarantining malformed records."""
    return ingest_extract(
        spark,
        source,
        ORDER_LINE_EXTRACT,
        target,
        records=records,
        line_breaks=line_breaks,
    )


def _detect_line_ending(spark: SparkSession, folder: str) -> str:
    """Return the first header's line ending. Spark's auto-detection would convert CRLF inside values to LF."""
    header = spark.read.text(folder, lineSep="\n").first()
    return "\r\n" if header and header["value"].endswith("\r") else "\n"
