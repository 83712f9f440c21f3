"""Readers for landed tables (Parquet, CSV and gzip CSV bar files).

Every reader declares its schema, so nothing is inferred from the data and column
pruning and filter pushdown reach the file scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from voltide import schemas
from voltide.functions.columns import file_date, nan_to_null


# Columns of a daily bar flat file as the vendor writes them.
BAR_CSV = schemas.struct(
    "ticker STRING, volume BIGINT, open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE, "
    "window_start BIGINT, transactions BIGINT"
)


BACKLOG = 8 << 30  # bytes of landed files taken into one micro-batch, at most

# The landed tables of one data folder.
LANDED_TABLES = (
    "option_quotes", "minute_bars", "securities", "ticker_list", "holidays", "bar_files", "load_ledger", "rv_runs",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table stored as ``<root>/<name>.parquet``, read with its declared schema."""
    schema = schemas.LANDED.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A Parquet file, folder or glob (S1)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Landed quotes with dates cast and NaN turned into NULL in every floating column.

    Dates may arrive as text in older loads; they are cast here, once.  A NaN would
    otherwise pass ``> 0`` gates because NaN sorts above every number.
    """
    out = []
    for f in schemas.OPTION_QUOTES.fields:
        if f.name not in quotes.columns:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name).cast(f.dataType)
        if f.dataType.typeName() == "double":
            c = nan_to_null(c)
        out.append(c.alias(f.name))
    return quotes.select(*out)


def read_quotes(spark: SparkSession, root: str) -> DataFrame:
    return clean_quotes(read_table(spark, root, "option_quotes"))


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """A user's ticker list as CSV with a header line (S2); every column is read as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def bar_file_path(root: str, day) -> str:
    """Where the daily flat file of ``day`` lands: ``<root>/YYYY/MM/YYYY-MM-DD.csv.gz``."""
    return f"{root.rstrip('/')}/{day:%Y/%m/%Y-%m-%d}.csv.gz"


def read_bar_days(spark: SparkSession, root: str, days: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bar files of the given trading days (a ``trade_date`` column) that have landed.

    The day list is a calendar (about 260 rows a year), so its file names are built on
    Spark's driver and handed to the reader, which lists and reads them in parallel; days
    without a file are skipped here and reported by the load status.
    """
    paths = [bar_file_path(root, r["trade_date"]) for r in days.select("trade_date").distinct().collect()]
    return read_bar_files(spark, sorted(p for p in paths if _exists(spark, p)), columns)


def _exists(spark: SparkSession, path: str) -> bool:
    # Ask the path's own Hadoop filesystem, so object stores and HDFS work alike.
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _header(spark: SparkSession, path: str) -> str:
    """First line of a file, unpacked as its name says; '' when it is empty."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).open(p)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(p)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        return lines.readLine() or ""
    finally:
        stream.close()


def read_bar_files(spark: SparkSession, paths: Iterable[str] | str, columns: list[str] | None = None) -> DataFrame:
    """Daily bar flat files (gzip CSV with a header line), with the file each row came from.

    Gzip is not splittable, so each file is one task; many days read in parallel.  Each file is
    read by its own header line, so the order of fields doesn't matter and a field that a file
    lacks (``ticker`` too) is NULL for its rows.  ``columns`` projects the wanted fields.
    """
    kinds: dict[str, list[str]] = {}
    for path in [paths] if isinstance(paths, str) else paths:
        kinds.setdefault(_header(spark, path), []).append(path)
    df = _read_by_header(spark, kinds, F.col("_metadata.file_path"))
    return df.select(*columns) if columns else df


def _read_by_header(spark: SparkSession, kinds: dict[str, list[str]], name: Column) -> DataFrame:
    """Bars of the files listed under each header line; ``name`` gives their ``source_file``."""
    types = {f.name: f for f in BAR_CSV.fields}
    bars = spark.createDataFrame([], schemas.MINUTE_BARS)
    for header, paths in sorted(kinds.items()):
        names = [n.strip() for n in header.split(",")]
        schema = StructType([types.get(n, StructField(f"_{i}", StringType())) for i, n in enumerate(names)])
        found = spark.read.option("header", True).schema(schema).csv(sorted(paths)).withColumn("source_file", name)
        bars = bars.unionByName(found.select("source_file", *(n for n in names if n in types)), allowMissingColumns=True)
    return bars


def read_landed_bars(spark: SparkSession, bar_files: DataFrame, folder: str) -> DataFrame:
    """Bars of all files in the manifest that exist below ``folder``, in the layout of ``minute_bars``.

    Files are read by the header that the manifest gives for them, so a field that some
    files lack is NULL there.  The manifest has a row for each daily file and a handful of
    headers; ``source_file`` is the file's name in the manifest.
    """
    kinds: dict[str, list[str]] = {}
    for r in bar_files.select("file_name", "header").where("file_name is not null and header is not null").distinct().collect():
        if _exists(spark, path := f"{folder}/{r['file_name']}"):
            kinds.setdefault(r["header"], []).append(path)
    return _read_by_header(spark, kinds, F.substring_index(F.col("_metadata.file_path"), f"{folder.rstrip('/')}/", -1))


def read_partitions(spark: SparkSession, path: str, column: str, values: DataFrame) -> DataFrame:
    """Rows of a stored table whose partition ``column`` is among ``values``.

    The values (the days or years that one batch touches) become a literal filter, so only
    their folders are listed and read, whatever the size of the table.
    """
    wanted = [r[0] for r in values.select(column).distinct().collect()]
    return read_parquet(spark, path).where(F.col(column).isin(wanted))


def backlog(spark: SparkSession, files: int | None = None) -> DataStreamReader:
    """A reader of landed files as a stream, in micro-batches of ``files`` files or of ``BACKLOG``.

    A job that rewrites the days touched by a micro-batch does so once for many files.
    """
    limit = ("maxFilesPerTrigger", files) if files else ("maxBytesPerTrigger", BACKLOG)
    return spark.readStream.option(*limit)


def with_file_date(df: DataFrame, name_col: str = "source_file", out: str = "file_date") -> DataFrame:
    """Add the first YYYY-MM-DD of each row's file name as a date (S4)."""
    return df.withColumn(out, file_date(name_col))
