"""The landing directory: one `<response id>.json` file per response of the shipment feed."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from tarebook.session import setting
from tarebook.sources.files import Location, write_files

_SPLITS_PER_TASK = 8
_LISTING_THRESHOLD_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold"
# Files are read as bytes, since the text source copies the Hadoop configuration for each one.
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
_FILE_OPTIONS = {
    "format": "binaryFile",
    "pathGlobFilter": "*.json",
    "recursiveFileLookup": "true",
}


def land_responses(
    responses: DataFrame, landing_dir: str, stamped: bool = False
) -> None:
    """Write archived responses to a landing directory in the same layout as a live fetch.

    Spark skips empty files, so a missing body is written as a newline to ensure it is still
    reported. If `stamped`, names start with `fetched_at`, as in `2024-03-05T164500_17.json`.
    """
    prefix_sql = (
        "concat(translate(string(fetched_at), ' :', 'T'), '_')" if stamped else "''"
    )
    files_df = responses.selectExpr(
        f"concat({prefix_sql}, response_id, '.json') AS name",
        r"if(body <> '', body, '\n') AS content",
    )
    write_files(files_df, landing_dir)


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed responses as `(response_id, source, body)`, parsing the id from the file name."""
    return _read_response_files(spark, landing_dir)


def read_fetches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed responses like `read_landed`, adding `file_name` and `fetched_at`.

    `fetched_at` is the timestamp in the file name, falling back to the file's modification time.
    """
    timestamp_pattern = r"^(\d{4}-\d\d-\d\dT\d\d)(\d\d)(\d\d(?:\.\d+)?)_.*"
    file_name_sql = "_metadata.file_name"
    parsed_time_sql = f"try_cast(regexp_replace({file_name_sql}, r'{timestamp_pattern}', '$1:$2:$3') AS TIMESTAMP_NTZ)"
    modified_time_sql = "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)"
    return _read_response_files(
        spark,
        landing_dir,
        file_name_sql,
        f"coalesce({parsed_time_sql}, {modified_time_sql}) AS fetched_at",
    )


def read_landed_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Read landed responses as a stream with the same schema as `read_landed`."""
    reader = spark.readStream.schema(_FILE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _files_to_responses(reader.load(landing_dir, **_FILE_OPTIONS))


def driver_side_listing(
    spark: SparkSession, landing_dir: str
) -> AbstractContextManager:
    """Return a context in which a stream over a mounted directory lists files on the driver.

    The stream has just listed each batch's files, so a listing job would only resend the entries.
    On remote storage each lookup is a request, so listing stays distributed across tasks.
    """
    is_mounted = str(Location(spark, landing_dir)).startswith("file:")
    return (
        setting(spark, _LISTING_THRESHOLD_CONF, 2**31 - 1)
        if is_mounted
        else nullcontext()
    )


def coalesce_splits(responses: DataFrame) -> DataFrame:
    """Coalesce the input splits of landed responses without a shuffle.

    Spark assumes an open cost of 4 MB per file, which gives each task only a few dozen responses.
    """
    num_partitions = responses.rdd.getNumPartitions() // _SPLITS_PER_TASK
    return responses.coalesce(
        max(num_partitions, responses.sparkSession.sparkContext.defaultParallelism)
    )


def _read_response_files(
    spark: SparkSession, landing_dir: str, *extra_exprs: str
) -> DataFrame:
    files_df = spark.read.schema(_FILE_SCHEMA).load(landing_dir, **_FILE_OPTIONS)
    return coalesce_splits(_files_to_responses(files_df, *extra_exprs))


def _files_to_responses(files_df: DataFrame, *extra_exprs: str) -> DataFrame:
    raw_id_sql = r"regexp_extract(_metadata.file_name, r'(((?<![^_])-)?\d+)\.json$')"
    response_id_sql = f"try_cast({raw_id_sql} AS BIGINT) AS response_id"
    body_sql = "string(content) AS body"
    return files_df.selectExpr(
        response_id_sql, "_metadata.file_path AS source", body_sql, *extra_exprs
    )
