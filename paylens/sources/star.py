"""Reading the payments star schema.

A star is one fact table per calendar year of transaction attempts
(``fact_transaction_<year>``) and four lookups: ``dim_scenario``,
``dim_status``, ``dim_platform`` and ``dim_payment_channel``. The schema of
every file is checked before a table is read, so a file that lacks a column or
stores one with another type stops the job instead of silently producing NULLs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FACT_SCHEMA = StructType([
    StructField("transaction_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("scenario_id", IntegerType()),
    StructField("payment_channel_id", IntegerType()),
    StructField("platform_id", IntegerType()),
    StructField("promotion_id", StringType()),
    StructField("status_id", IntegerType()),
    StructField("charged_amount", LongType()),
    StructField("transaction_time", TimestampNTZType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

LOOKUP_SCHEMAS = {
    "dim_scenario": StructType([
        StructField("scenario_id", IntegerType()),
        StructField("transaction_type", StringType()),
        StructField("sub_category", StringType()),
        StructField("category", StringType()),
    ]),
    "dim_status": StructType([
        StructField("status_id", IntegerType()),
        StructField("status_description", StringType()),
    ]),
    "dim_platform": StructType([
        StructField("platform_id", IntegerType()),
        StructField("payment_platform", StringType()),
    ]),
    "dim_payment_channel": StructType([
        StructField("payment_channel_id", IntegerType()),
        StructField("payment_method", StringType()),
    ]),
}
LOOKUP_KEYS = {
    "dim_scenario": "scenario_id",
    "dim_status": "status_id",
    "dim_platform": "platform_id",
    "dim_payment_channel": "payment_channel_id",
}

# Optional: what the customers of a segment are offered.
OFFER_TABLE = "dim_segment_offer"
OFFER_SCHEMA = StructType([
    StructField("offer_id", LongType()),
    StructField("segment", StringType()),
    StructField("offer", StringType()),
])

DEFAULT_YEARS = (2019, 2020)
FOOTER_THREADS = 32


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def fact_table_name(year: int) -> str:
    return f"fact_transaction_{year}"


def check_schema(stored: StructType, declared: StructType, table: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored_types:
            problems.append(f"missing column {f.name}")
        elif stored_types[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {stored_types[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def file_schemas(spark: SparkSession, files: Iterable[str]) -> Iterator[tuple[str, StructType]]:
    """Each Parquet file with the schema in its footer.

    Spark infers a table's schema from one file. Here all footers are read, by
    ``FOOTER_THREADS`` threads at a time and without opening any data.
    """
    jvm, session = spark._jvm, spark._jsparkSession
    hadoop = jvm.org.apache.hadoop.conf.Configuration(session.sessionState().newHadoopConf())
    hadoop.setInt("parquet.metadata.read.parallelism", FOOTER_THREADS)
    statuses = jvm.java.util.ArrayList()
    for file in files:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        statuses.add(path.getFileSystem(hadoop).getFileStatus(path))
    convert = jvm.org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter(
        session.sessionState().conf())
    known: dict[str, StructType] = {}
    for footer in jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(hadoop, statuses, True):
        stored = footer.getParquetMetadata().getFileMetaData().getSchema()
        text = stored.toString()
        if text not in known:
            known[text] = StructType.fromJson(json.loads(convert.convert(stored).json()))
        yield footer.getFile().getName(), known[text]


def check_files(table: DataFrame, schema: StructType, name: str) -> None:
    """Raise SchemaMismatch unless every file of ``table`` stores ``schema``.

    ``table`` is the whole Parquet table as Spark reads it.
    """
    check_schema(table.schema, schema, name)
    files = table.inputFiles()
    if len(files) < 2:
        return
    for file, stored in file_schemas(table.sparkSession, files):
        check_schema(stored, schema, f"{name}, file {file}")


def read_table(spark: SparkSession, path: str, schema: StructType,
               table: str) -> DataFrame:
    """Read one Parquet table, checked against and projected to ``schema``.

    The table's files are listed once: the checked DataFrame is the one
    returned, projected to the declared columns.
    """
    stored = spark.read.parquet(path)
    check_files(stored, schema, table)
    return stored.select(*schema.fieldNames())


class Star:
    """The fact tables and lookups of one star schema, as lazy DataFrames.

    Build it with :func:`load_star` from a folder of Parquet tables, or with
    :meth:`from_frames` from DataFrames already in hand. A stored table is
    opened (and its schema checked) the first time a job uses it.
    """

    def __init__(self, spark: SparkSession, fact_frames: Mapping[int, DataFrame] | None = None,
                 lookup_frames: Mapping[str, DataFrame] | None = None,
                 years: Iterable[int] = DEFAULT_YEARS, folder: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self.years = tuple(years)
        self._facts: dict[int, DataFrame] = dict(fact_frames or {})
        self._lookups: dict[str, DataFrame] = dict(lookup_frames or {})

    @classmethod
    def from_frames(cls, facts: Mapping[int, DataFrame],
                    lookups: Mapping[str, DataFrame]) -> "Star":
        spark = next(iter(facts.values())).sparkSession
        fact_frames = {int(y): df.select(*FACT_COLUMNS) for y, df in facts.items()}
        lookup_frames = {
            name: lookups[name].select(*schema.fieldNames())
            for name, schema in {**LOOKUP_SCHEMAS, OFFER_TABLE: OFFER_SCHEMA}.items()
            if name in lookups or name != OFFER_TABLE
        }
        return cls(spark, fact_frames, lookup_frames, sorted(fact_frames))

    # Facts -------------------------------------------------------------

    def fact(self, year: int) -> DataFrame:
        """Rows of one yearly fact table, as stored (nine columns)."""
        if year not in self._facts:
            if self.folder is None or year not in self.years:
                raise KeyError(f"no fact table for {year}")
            name = fact_table_name(year)
            self._facts[year] = read_table(self.spark, f"{self.folder}/{name}.parquet",
                                           FACT_SCHEMA, name)
        return self._facts[year]

    def facts(self, years: Iterable[int] | None = None,
              columns: Iterable[str] | None = None,
              with_source_year: bool = False) -> DataFrame:
        """Yearly fact tables appended (UNION ALL), duplicates kept.

        ``columns`` projects each table before the union so that the scan
        reads only those columns. ``with_source_year`` adds the year of the
        table each row came from.
        """
        years = tuple(years) if years is not None else self.years
        cols = list(columns) if columns is not None else FACT_COLUMNS
        parts = []
        for year in years:
            part = self.fact(year).select(*cols)
            if with_source_year:
                part = part.withColumn("source_year", F.lit(year).cast("int"))
            parts.append(part)
        return reduce(DataFrame.unionByName, parts)

    # Lookups -----------------------------------------------------------

    def lookup(self, name: str) -> DataFrame:
        if name not in self._lookups:
            schema = {**LOOKUP_SCHEMAS, OFFER_TABLE: OFFER_SCHEMA}.get(name)
            if self.folder is None or schema is None:
                raise KeyError(f"unknown lookup {name}")
            self._lookups[name] = read_table(self.spark, f"{self.folder}/{name}.parquet",
                                             schema, name)
        return self._lookups[name]

    @property
    def scenario(self) -> DataFrame:
        return self.lookup("dim_scenario")

    @property
    def status(self) -> DataFrame:
        return self.lookup("dim_status")

    @property
    def platform(self) -> DataFrame:
        return self.lookup("dim_platform")

    @property
    def channel(self) -> DataFrame:
        return self.lookup("dim_payment_channel")

    @property
    def segment_offers(self) -> DataFrame:
        return self.lookup(OFFER_TABLE)

    def table(self, name: str) -> DataFrame:
        """Any star table by its stored name."""
        if name in LOOKUP_SCHEMAS or name == OFFER_TABLE:
            return self.lookup(name)
        for year in self.years:
            if name == fact_table_name(year):
                return self.fact(year)
        raise KeyError(f"unknown table {name}")


def load_star(spark: SparkSession, folder: str,
              years: Iterable[int] = DEFAULT_YEARS) -> Star:
    """The star stored in ``folder``, which holds ``<table>.parquet`` per table."""
    return Star(spark, years=years, folder=folder)


def write_transactions(transactions: DataFrame, path: str) -> None:
    """Write appended facts partitioned by ``source_year``.

    Partition overwrite is dynamic, so a rerun replaces exactly the yearly
    partitions it writes and leaves the others alone.
    """
    (transactions.write
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_year")
        .parquet(path))
