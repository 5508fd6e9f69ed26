"""Input table definitions. Each is stored in the data directory as ``<name>.parquet``, a file or a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cellarbook.sources import filesystem


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Create a file stream reader. Without ``files_per_batch``, each micro-batch reads all available files."""
    # By default, Spark skips late-arriving files whose timestamp is more than a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


@dataclass(frozen=True)
class InputTable:
    """A named table with an explicit schema, so reads never trigger a schema inference job."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return filesystem.join(data_dir, f"{self.name}.parquet")

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        return filesystem.exists(spark, self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_if_present(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read(spark, data_dir)
            if self.exists(spark, data_dir)
            else self.empty(spark)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet()

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that processes each file once, including files added later."""
        reader = stream_reader(spark, files_per_batch).schema(self.schema)
        if filesystem.is_file(spark, self.path(data_dir)):
            # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
            return reader.parquet(filesystem.join(data_dir, f"{{{self.name}}}.parquet"))
        return reader.parquet(self.path(data_dir))


EXPORT_FIELDS = (
    "product_name",
    "product_code",
    "purchase_date",
    "purchase_price",
    "drink_date",
)
EXPORT_RECORD = ", ".join(f"{field} STRING" for field in EXPORT_FIELDS)
_FILTER_SCHEMA = "product_type STRING, price_band STRING, year_from INT, year_to INT"

PURCHASES = InputTable(
    "purchases", f"member_id BIGINT, {EXPORT_RECORD}, loaded_at TIMESTAMP_NTZ"
)
EXPORT_FILES = InputTable(
    "export_files",
    "export_id BIGINT, member_id BIGINT, file_path STRING, landed_at TIMESTAMP_NTZ, content STRING",
)
EXPORT_MANIFEST = InputTable(
    "export_manifest",
    "file_path STRING, member_id BIGINT, export_id BIGINT, landed_at TIMESTAMP_NTZ",
)
TYPE_LABELS = InputTable("type_labels", "region_code STRING, label STRING")
SAVED_VIEWS = InputTable("saved_views", f"view_id BIGINT, {_FILTER_SCHEMA}")
MEMBER_REQUESTS = InputTable(
    "member_requests",
    f"request_id BIGINT, member_id BIGINT, requested_at TIMESTAMP_NTZ, {_FILTER_SCHEMA}, page_no INT",
)
CRAWLED_PAGES = InputTable(
    "crawled_pages",
    "fetch_id BIGINT, run_id BIGINT, member_id BIGINT, fetched_at TIMESTAMP_NTZ, http_method STRING, "
    "url STRING, http_status INT, html STRING",
)
ORDER_RECORDS = InputTable(
    "order_records",
    "record_id BIGINT, member_id BIGINT, scraped_at TIMESTAMP_NTZ, order_number STRING, order_date STRING, "
    "order_total STRING, url STRING, pdf_path STRING, receipts ARRAY<STRING>, wine_notes ARRAY<STRING>, "
    "wine_links ARRAY<STRING>, download_dir STRING",
)
RECEIPT_REQUESTS = InputTable(
    "receipt_requests",
    "request_id BIGINT, member_id BIGINT, requested_at TIMESTAMP_NTZ, order_number STRING",
)
DOWNLOADS = InputTable(
    "downloads",
    "file_path STRING, kind STRING, modified_at TIMESTAMP_NTZ, size_bytes BIGINT",
)

INPUT_TABLES = (
    PURCHASES,
    EXPORT_FILES,
    TYPE_LABELS,
    SAVED_VIEWS,
    MEMBER_REQUESTS,
    CRAWLED_PAGES,
    ORDER_RECORDS,
    RECEIPT_REQUESTS,
    DOWNLOADS,
)
