"""A source report registered in the Spark catalog, so that SQL users can query it by name.

Entries are stored in a table bucketed by the report keys, so neither merges nor queries shuffle them. Maxima never
decrease, so a merge only appends strictly greater entries, and a view selects the maximum entry per key.
"""

from pyspark.sql import DataFrame, SparkSession

from loadcrest.functions.columns import identifier, sql_literal
from loadcrest.layouts import REPORT_COLUMNS, REPORT_KEYS
from loadcrest.operators.reports import filter_greater_entries

_ENTRY_DDL = (
    "element_id bigint, reinforcement_type string, max_value double, source_db string, source_table string, "
    "source_set_n bigint"
)


class ReportTable:
    """The view ``name``, optionally qualified, over the table ``<name>_entries`` stored at ``path``.

    Both are created if they do not exist in the catalog. ``buckets`` must not change for existing data files.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int):
        self._spark = spark
        self._buckets = buckets
        self._path = path
        self._view, self._entries = (
            ".".join(map(identifier, f"{name}{suffix}".split(".")))
            for suffix in ("", "_entries")
        )
        key_cols = ", ".join(REPORT_KEYS)
        value_cols = ", ".join(REPORT_COLUMNS[len(REPORT_KEYS) :])
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._entries} ({_ENTRY_DDL}) USING parquet"
            f" CLUSTERED BY ({key_cols}) SORTED BY ({key_cols}) INTO {buckets} BUCKETS LOCATION {sql_literal(path)}"
        )
        max_entry_sql = f"SELECT {key_cols}, max(struct({value_cols})) AS entry FROM {self._entries} GROUP BY {key_cols}"
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._view} AS SELECT {key_cols}, entry.* FROM ({max_entry_sql})"
        )

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._spark.table(self._view)

    def gains(self, batch_df: DataFrame) -> DataFrame:
        """Return the entries of a batch's report that are new or strictly greater than the stored ones."""
        return filter_greater_entries(self.read(), batch_df)

    def merge(self, batch_df: DataFrame) -> None:
        """Append new or strictly greater entries, one file per bucket. Merging the same batch again is idempotent."""
        writer = (
            self.gains(batch_df)
            .repartition(self._buckets, *REPORT_KEYS)
            .write.format("parquet")
            .mode("append")
        )
        bucketed_writer = writer.bucketBy(self._buckets, *REPORT_KEYS).sortBy(
            *REPORT_KEYS
        )
        bucketed_writer.option("path", self._path).saveAsTable(self._entries)
