"""Factory for named streams that read from the inbox, a landing directory where producers move completed files.

The inbox has one directory of Parquet files per streamed input table, named after the table,
and a ``payment_files`` directory for CSV files.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import to_ddl_schema
from tillhouse.models.staging import Staging
from tillhouse.schemas import INPUT_SCHEMAS, RAW_SCHEMAS
from tillhouse.sources.storage import join_path
from tillhouse.streaming.csv_ingest import CsvIngestStream
from tillhouse.streaming.orders import (
    OrderStatusStream,
    PaymentMatchStream,
    QualityMonitorStream,
)
from tillhouse.streaming.runner import FILES_PER_BATCH, StreamRunner
from tillhouse.streaming.sales import FactStream, MonthlyTrendStream

ITEM_STREAMS = ("fact_orders", "monthly_trend")
STREAMS = (
    "csv_ingest",
    *ITEM_STREAMS,
    "order_status",
    "quality_monitor",
    "order_payments",
)


class Stream(Protocol):
    """A streaming job that maintains one output table."""

    def start(self, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the stream."""

    def read(self) -> DataFrame:
        """Return the output table as of the last completed batch."""


def read_input_stream(
    spark: SparkSession,
    directory: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream from the Parquet files arriving in a directory."""
    reader = spark.readStream.schema(to_ddl_schema(INPUT_SCHEMAS[table_name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(directory)


def create_stream(
    spark: SparkSession,
    name: str,
    inbox_dir: str,
    path: str,
    data_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Stream:
    """Create the named stream from ``STREAMS``, with its output stored at ``path``.

    ``data_dir`` is the input directory. The ``ITEM_STREAMS`` require it for the static tables they join.
    """

    def read_source(table_name: str) -> DataFrame:
        return read_input_stream(
            spark, join_path(inbox_dir, table_name), table_name, files_per_batch
        )

    match name:
        case "csv_ingest":
            columns = RAW_SCHEMAS["order_payments"]
            return CsvIngestStream(
                spark,
                join_path(inbox_dir, "payment_files"),
                columns,
                path,
                files_per_batch,
            )
        case "fact_orders":
            staging = Staging.from_folder(
                spark, data_dir, "orders", "customers", "products", "order_payments"
            )
            return FactStream(read_source("raw_order_items"), staging, path)
        case "monthly_trend":
            staging = Staging.from_folder(
                spark, data_dir, "orders", "customers", "products"
            )
            return MonthlyTrendStream(read_source("raw_order_items"), staging, path)
        case "order_status":
            return OrderStatusStream(read_source("order_updates"), path)
        case "quality_monitor":
            return QualityMonitorStream(read_source("order_updates"), path)
        case "order_payments":
            return PaymentMatchStream(
                read_source("raw_orders"), read_source("raw_order_payments"), path
            )
    raise ValueError(f"unknown stream {name}; choose one of {', '.join(STREAMS)}")
