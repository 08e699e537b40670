"""SQL views over published tables."""

from tickerloom.sources.published import Snapshot


def create_sql_views(snapshot: Snapshot, database: str | None = None) -> None:
    """Create a view of each unpartitioned table, in ``database`` if given, else as a temp view."""
    for name in snapshot.table_names:
        if database:
            (folder,) = snapshot.locations(name)
            source = "parquet.`{}`".format(folder.replace("`", "``"))
            snapshot.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {source}"
            )
        else:
            snapshot.read(name).createOrReplaceTempView(name)
