"""Discover members' CSV exports and parse them into records.

An export has a banner line, a header line and then the records. Spark's CSV reader can't read these files
directly: it has no way to skip the first line or to reject a single file by its header, and treating the
banner as a comment would also drop wines whose name starts with ``#``. Instead, files are read whole, one
per row, and split with regular expressions inside the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from cellarbook.functions.dates import to_utc_timestamp_ntz, parse_export_date
from cellarbook.functions.evaluation import evaluate_once
from cellarbook.functions.text import first_capture, is_full_match
from cellarbook.operators.sizing import broadcast_if_small, repartition_if_small
from cellarbook.sources import filesystem
from cellarbook.sources.listing import list_files
from cellarbook.sources.tables import EXPORT_FIELDS, EXPORT_FILES, EXPORT_MANIFEST

HEADER = "Product name,Product code,Purchase date,Purchase price,Drink date"

# Field values that are treated as null.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# File validation statuses, followed by rejection reasons for records in accepted files.
FILE_OK = "ok"
EMPTY_FILE = "empty"
BAD_HEADER = "bad_header"
NO_MEMBER = "no_member"
TOO_MANY_FIELDS = "too_many_fields"
UNCLOSED_QUOTE = "unclosed_quote"

# Sort key that orders a member's exports from oldest to newest.
RECENCY_COLUMNS = ("download_date", "landed_at", "export_id")

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)

_LINE_END = r"(?:\r?\n|\z)"
_BANNER = rf"\A\uFEFF?#Download date: ([0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}){_LINE_END}"
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+'

# A field can span multiple lines only if it starts with a quote.
_RECORD = rf'((?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT}"?+|"|\r(?!\n))*+){_LINE_END}'


@dataclass(frozen=True)
class ExportFolder:
    """Reader for the ``*.csv`` files in a folder and its subfolders.

    Exports don't contain a member ID. It is resolved, in order of precedence, from the folder's ``export_manifest``
    table (keyed by relative path), ``member_id=<n>`` in the path, or ``member_id`` for a single-member folder.
    Files without a member ID are rejected. ``export_id`` is resolved from the manifest, then the path, then a hash.
    """

    spark: SparkSession
    path: str
    member_id: int | None = None

    def read(self) -> DataFrame:
        """Return one row per file, using the ``export_files`` schema."""
        return self.identify(self.contents(self.spark.read))

    def contents(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Load the non-empty files as a batch or streaming DataFrame."""
        binary_files = reader.load(
            self.path,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            pathGlobFilter="*.csv",
            recursiveFileLookup=True,
        )
        text_files = binary_files.select(
            "path",
            to_utc_timestamp_ntz(col("modificationTime")),
            col("content").cast("string"),
        )
        return text_files.toDF("file_path", "modified_at", "content")

    def identify(self, contents: DataFrame) -> DataFrame:
        """Add the folder's empty files to a table or micro-batch, and resolve each file's member and export IDs."""
        path = col("file_path")
        root = filesystem.qualify_path(self.spark, self.path)
        empty_files = list_files(self.spark, self.path).filter(
            path.endswith(".csv") & (col("size_bytes") == 0)
        )
        files = contents.union(empty_files.select(path, "modified_at", lit("")))
        manifest = EXPORT_MANIFEST.read_if_present(self.spark, self.path).distinct()
        qualified_manifest = broadcast_if_small(
            manifest.withColumn("file_path", concat(lit(f"{root}/"), path))
        )

        def resolve_id(name: str, default: Column) -> Column:
            return coalesce(
                name,
                first_capture(path, f"/{name}=([0-9]++)").try_cast("long"),
                default,
            )

        with_manifest = files.join(qualified_manifest, "file_path", "left")
        return with_manifest.withColumn(
            "member_id", resolve_id("member_id", lit(self.member_id))
        ).select(
            resolve_id(
                "export_id", xxhash64(path, "member_id", col("content") == "")
            ).alias("export_id"),
            "member_id",
            path,
            coalesce("landed_at", "modified_at").alias("landed_at"),
            "content",
        )


def find_export_folder(
    spark: SparkSession, data_dir: str, csv_dir: str | None, member_id: int | None
) -> ExportFolder | None:
    """Return the folder at ``csv_dir`` if given, None if ``export_files`` exists, or the folder at ``data_dir``."""
    if csv_dir is None and EXPORT_FILES.exists(spark, data_dir):
        return None
    return ExportFolder(spark, str(csv_dir or data_dir), member_id)


def read_exports(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    member_id: int | None = None,
) -> DataFrame:
    """Read one row per export from a folder or the ``export_files`` table."""
    folder = find_export_folder(spark, data_dir, csv_dir, member_id)
    return folder.read() if folder else EXPORT_FILES.read(spark, data_dir)


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Add each file's validation ``status`` and the ``download_date`` parsed from its banner."""
    content = col("content")
    has_header = content.rlike(rf"\A[^\n]*+\n{HEADER}{_LINE_END}")
    status = (
        when(isnull("member_id"), NO_MEMBER)
        .when(has_header, FILE_OK)
        .when(content == "", EMPTY_FILE)
    )
    metadata_cols = {
        "status": status.otherwise(BAD_HEADER),
        "download_date": first_capture(content, _BANNER),
    }
    return files.withColumns(metadata_cols).withColumn(
        "download_date", parse_export_date(col("download_date"))
    )


def get_accepted_files(files: DataFrame) -> DataFrame:
    """Return the member ID and recency columns of files with a known member and a valid header."""
    return (
        with_file_metadata(files)
        .filter(col("status") == FILE_OK)
        .select("member_id", *RECENCY_COLUMNS)
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the rejection reason."""
    rejected = with_file_metadata(files).filter(col("status") != FILE_OK)
    return rejected.select(
        "export_id", "member_id", "file_path", col("status").alias("reason")
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per record, with its five fields.

    Well-formed records have ``is_record`` set; malformed records have a ``problem`` and keep their raw ``text``.
    A file with no records still produces one row, so every file appears in the output. For a rejected file,
    that row's ``problem`` is the file status.
    """
    body = when(col("status") == FILE_OK, get(split("content", "\n", 3), 2))
    text = col("text")
    fields = col("fields")
    problem = col("problem")
    reject_reason = (
        when(col("status") != FILE_OK, col("status"))
        .when(
            is_full_match(try_element_at(fields, lit(-1)), f'"{_QUOTED_TEXT}'),
            UNCLOSED_QUOTE,
        )
        .when(size(fields) > len(EXPORT_FIELDS), TOO_MANY_FIELDS)
    )
    return (
        with_file_metadata(repartition_if_small(files, "export_id"))
        .withColumn(
            "text",
            explode_outer(array_remove(regexp_extract_all(body, lit(_RECORD), 1), "")),
        )
        .withColumn(
            "fields",
            evaluate_once(
                regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD})"), 1)
            ),
        )
        .withColumns(
            {
                name: _unquote(get(fields, index))
                for index, name in enumerate(EXPORT_FIELDS)
            }
        )
        .withColumns(
            {
                "problem": reject_reason,
                **{name: null_if_missing(col(name)) for name in EXPORT_FIELDS},
            }
        )
        .withColumns(
            {
                "is_record": text.isNotNull() & problem.isNull(),
                "text": when(problem.isNotNull(), text),
            }
        )
        .drop("content", "fields")
    )


def null_if_missing(field: Column) -> Column:
    """Replace missing-value tokens with null. Whitespace is not trimmed before matching."""
    return when(~field.isin(*MISSING_VALUES), field)


def get_valid_records(lines: DataFrame) -> DataFrame:
    """Return the well-formed records with their five string fields."""
    return lines.filter("is_record").select("export_id", "member_id", *EXPORT_FIELDS)


def get_rejects(lines: DataFrame) -> DataFrame:
    """Return rejected files and malformed records, with the rejection reason."""
    return lines.filter(col("problem").isNotNull()).select(
        "export_id", "member_id", "file_path", col("problem").alias("reason"), "text"
    )


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is preserved."""
    quoted_text = regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1)
    suffix = regexp_replace(field, rf'\A"{_QUOTED_TEXT}"?', "")
    return when(
        field.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(field)
