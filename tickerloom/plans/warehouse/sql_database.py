"""Export the silver warehouse to a SQL database for tools that cannot read Parquet."""

from collections.abc import Mapping
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, trim

from tickerloom.plans.warehouse.silver import INDEX_TABLE, Warehouse
from tickerloom.plans.warehouse.stars import STARS
from tickerloom.sources.database import Database
from tickerloom.sources.scratch import is_local_session
from tickerloom.sources.tables import read_table

URL_SETTING = "spark.tickerloom.database.url"


def _database_url(warehouse: Warehouse) -> str:
    """Return the configured JDBC URL. Local runs default to embedded Derby in the output root."""
    if configured_url := warehouse.spark.conf.get(URL_SETTING, None):
        return configured_url
    root = urlparse(warehouse.root)
    if root.scheme != "file" or not is_local_session(warehouse.spark):
        raise RuntimeError(
            f"Set {URL_SETTING}: executors cannot share an embedded database"
        )
    return f"jdbc:derby:{root.path}/database;create=true"


def load_database(warehouse: Warehouse, database: Database) -> list[str]:
    """Reload each published star schema in its own transaction and return the loaded table names.

    Companies are loaded first so that the reviews table can declare a foreign key to them.
    """
    loaded_tables = []
    for name, keys in {
        **{star.name: star.keys for star in STARS},
        INDEX_TABLE: [],
    }.items():
        if tables := warehouse.tables(name):
            database.replace_tables(tables, keys)
            loaded_tables.extend(tables)
    return loaded_tables


def describe_tables(database: Database, tables: list[str]) -> DataFrame:
    """Query the database for each table's row count, primary key and foreign key count."""
    with database.transaction() as catalog:
        queries = [
            f"SELECT '{table}' AS t, COUNT(*) AS n, '{','.join(catalog.primary_key(table))}' AS pk,"
            f" {len(catalog.parents(table))} AS fks FROM {table}"
            for table in tables
        ]
    if queries:
        table_stats = database.query(" UNION ALL ".join(queries))
    else:
        table_stats = database.spark.createDataFrame(
            [], "t STRING, n INT, pk STRING, fks INT"
        )
    return table_stats.select(
        trim("t").alias("table_name"),
        col("n").cast("bigint").alias("row_count"),
        nullif(trim("pk"), lit("")).alias("primary_key"),
        col("fks").cast("int").alias("foreign_keys"),
    )


def warehouse_database_load(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the star schemas, load them into a SQL database and return a summary of each table.

    Key constraints are included. The JDBC ``url`` defaults to ``spark.tickerloom.database.url``.
    """
    warehouse = Warehouse(spark, output_root, run_id)
    database = Database(spark, url or _database_url(warehouse), properties or {})
    warehouse.refresh(partial(read_table, spark, data_dir))
    return describe_tables(database, load_database(warehouse, database))
