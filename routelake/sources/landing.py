"""Read CSV files from a landing folder.

Spark's text reader splits large files across tasks, and ``quoted_lines`` reassembles multiline
records. Spark's CSV reader is unsuitable because it reads a multiline file in a single task and
normalizes line breaks. All Spark readers skip file names that start with ``_`` or ``.``, so those
files are read sequentially, like zip members, and their records are then distributed across tasks.
"""

from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.functions.csv_text import split_records
from routelake.functions.names import CSV_SUFFIX
from routelake.scratch import materialize
from routelake.sources import paths, records
from routelake.sources.csv_files import CsvFiles
from routelake.sources.quoted_lines import assemble_records
from routelake.sources.tasks import as_text, flat_map

_LINES_SCHEMA = "file_id bigint, start bigint, row bigint, text string"
_FILES_SCHEMA = (
    "file_id bigint, file_name string, path string, line_end string, final_end string"
)
_BLOCKS_SCHEMA = "file_id bigint, start bigint, text binary"

# Leading bytes sampled to detect line endings. A file is split on CR if they contain CR but no LF.
_HEAD_BYTES = 1 << 20


def discover_csvs(spark: SparkSession, location: str) -> DataFrame:
    """List a single CSV file, or those in a directory (non-recursively), with paths and sizes."""
    return spark.createDataFrame(paths.list_files(location, CSV_SUFFIX))


def read_landing_folder(spark: SparkSession, location: str) -> CsvFiles:
    """Read a single CSV file, or those in a directory (non-recursively), into staged text.

    Each record gets a ``record_id`` that is unique and monotonically increasing within its file.
    """
    listing_df = materialize(discover_csvs(spark, location))
    non_empty_df = listing_df.filter("size_bytes > 0").repartition(
        spark.sparkContext.defaultParallelism
    )
    is_hidden = F.col("file_name").rlike("^[_.]")
    visible_files_df = materialize(
        flat_map(non_empty_df.filter(~is_hidden), _detect_line_endings, _FILES_SCHEMA)
    )
    records_df = assemble_records(_read_lines(visible_files_df), visible_files_df)

    blocks_df = flat_map(
        non_empty_df.filter(is_hidden).select("file_id", "path"),
        _read_blocks,
        _BLOCKS_SCHEMA,
    )
    exploded_records = F.posexplode(split_records(as_text(F.col("text"))))
    hidden_records_df = (
        materialize(blocks_df, "file_id")
        .select("file_id", "start", exploded_records)
        .filter("col != ''")
    )
    records_df = records_df.union(
        hidden_records_df.selectExpr("file_id", "start + pos", "col")
    )

    headers_df = records_df.groupBy("file_id").agg(
        F.min("record_id").alias("record_id"),
        F.min_by("record", "record_id").alias("header"),
    )
    files_df = materialize(listing_df.join(headers_df, "file_id", "left"))
    return CsvFiles(
        files_df.selectExpr("file_id", "file_name", "header", "file_id AS arrival"),
        records_df.join(files_df, ["file_id", "record_id"], "left_anti"),
        is_staged=True,
    )


def _read_lines(files_df: DataFrame) -> DataFrame:
    """Read all lines, each with its split offset (``start``) and an increasing ID (``row``)."""
    spark = files_df.sparkSession
    # The metadata file name is URI-encoded. Escape "+" so it is not decoded as a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit(quote("+")))
    )

    def read_group(line_sep: str, file_paths: list[str]) -> DataFrame:
        lines_df = spark.read.text(
            list(map(paths.escape_glob, file_paths)), lineSep=line_sep
        ).select(
            file_name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("row"),
            F.make_valid_utf8("value").alias("text"),
        )
        return lines_df.join(files_df, "file_name").select(
            "file_id", "start", "row", "text"
        )

    groups = files_df.groupBy("line_end").agg(F.collect_list("path")).collect()
    empty_df = spark.createDataFrame([], _LINES_SCHEMA).limit(0)
    return reduce(DataFrame.union, (read_group(*group) for group in groups), empty_df)


def _detect_line_endings(
    file_id: int, file_name: str, size_bytes: int, path: str
) -> Iterator[dict]:
    """Detect a file's line separator. The choice affects line length, not the assembled records."""
    with paths.open_file(path) as stream:
        head = stream.read(_HEAD_BYTES)
        line_sep = "\r" if b"\r" in head and b"\n" not in head else "\n"
        stream.seek(size_bytes - 1)
        trailing_sep = line_sep if stream.read(1) == line_sep.encode() else ""
    file_info = {"file_id": file_id, "file_name": file_name, "path": path}
    yield {**file_info, "line_end": line_sep, "final_end": trailing_sep}


def _read_blocks(file_id: int, path: str) -> Iterator[dict]:
    offset = 0
    with paths.open_file(path) as stream:
        for block in records.file_blocks(stream):
            yield {"file_id": file_id, "start": offset, "text": block}
            offset += len(block)
