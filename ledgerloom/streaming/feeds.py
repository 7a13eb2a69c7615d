"""Helpers for reading landing tables as streams and starting streaming queries."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.session import run_concurrently
from ledgerloom.sources.loads import split_arrival_range
from ledgerloom.sources.sheets import Sheet, read_sheet
from ledgerloom.sources.storage import is_directory, get_size_bytes, temporary_stages
from ledgerloom.sources.warehouse import Warehouse

# Split a backlog into this many batches (more if they would be too large) to limit reprocessing after a failure.
BACKLOG_BATCHES = 3
MAX_BATCH_BYTES = 256 * 2**30


def create_stream_reader(
    spark: SparkSession, batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips those a week older than the newest."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="3650000d"
    )


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files in a directory and its subdirectories using an explicit schema."""
    return (
        create_stream_reader(spark, batch_bytes)
        .schema(schema)
        .parquet(str(source_dir), recursiveFileLookup=True)
    )


def create_stream_writer(
    stream_df: DataFrame, warehouse: Warehouse, job_name: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints in the same warehouse as its target tables.

    With a trigger interval such as '1 minute' the query keeps running; otherwise it processes available data and stops.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.location(f"checkpoints/{job_name}")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    writer: DataStreamWriter, batch_handler: Callable[[str, DataFrame], object]
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch, with a label that is stable across retries.

    Spark cannot prune columns through ``foreachBatch``, so the stream should contain only those the handler uses.
    Data staged during a batch is deleted when the batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch_df.sparkSession):
            batch_handler(f"batch_{batch_id}", batch_df)

    return writer.foreachBatch(process_batch).start()


def landed(spark: SparkSession, data_dir: str, *sheets: Sheet) -> dict[str, StructType]:
    """Map each sheet's landing table path to its validated schema, for use with :func:`catch_up`."""
    return {
        sheet.path_in(data_dir): read_sheet(spark, data_dir, sheet).schema
        for sheet in sheets
    }


def catch_up(
    job_name: str,
    start_query: Callable[..., StreamingQuery],
    schemas: Mapping[str, StructType | str],
    warehouse: Warehouse,
) -> None:
    """Run a job with one stream per landing table until all rows are processed. Reruns process only new rows.

    Directory tables are streamed in place. A single-file table would produce only one batch, so its
    rows are copied unchanged, in chunks by arrival time, to a feed directory in the warehouse. A row
    is new if its ID (the table's first column) is not yet in that directory. The job stops after each
    chunk and resumes from its checkpoint, as it would under a scheduler.
    """
    spark = warehouse.spark
    feed_stores = {
        path: Warehouse(
            spark, warehouse.location(f"feeds/{job_name}/{path.rsplit('/', 1)[-1]}")
        )
        for path in schemas
        if not is_directory(spark, path)
    }

    def read_new_rows(path: str) -> DataFrame:
        reader = spark.read.schema(schemas[path])
        store = feed_stores[path]
        df = reader.parquet(path)
        chunk_paths = [store.location(name) for name in store.records()]
        return (
            df.join(reader.parquet(*chunk_paths), df.columns[0], "left_anti")
            if chunk_paths
            else df
        )

    def write_chunk(store: Warehouse, df: DataFrame) -> None:
        """Write the next chunk. A partial write has no completion marker, so it is overwritten before being read."""
        store.write(f"delivery{len(store.records()) + 1:06}", df)

    def read_stream(path: str) -> DataFrame:
        if path in feed_stores:
            return read_parquet_stream(spark, feed_stores[path].path, schemas[path])
        return read_parquet_stream(
            spark,
            path,
            schemas[path],
            min(get_size_bytes(spark, path) // BACKLOG_BATCHES + 1, MAX_BATCH_BYTES),
        )

    pending = {store: read_new_rows(path) for path, store in feed_stores.items()}
    chunk_filters = (
        split_arrival_range(pending.values(), BACKLOG_BATCHES) if pending else []
    )
    if not chunk_filters:
        # A stream's source directory must exist, so write an empty chunk for any table with no rows yet.
        pending, chunk_filters = {
            store: df for store, df in pending.items() if not store.records()
        }, [lit(False)]
    for chunk_filter in chunk_filters:
        run_concurrently(
            spark,
            [
                partial(write_chunk, store, df.where(chunk_filter))
                for store, df in pending.items()
            ],
        )
        start_query(*map(read_stream, schemas), warehouse=warehouse).awaitTermination()
