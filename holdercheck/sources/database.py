"""Bulk transfer to and from a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH_ROWS = 5000

# Session settings under this prefix are JDBC options, such as ``url``, ``user`` and ``password``.
SETTINGS_PREFIX = "spark.holdercheck.jdbc."


@dataclass(frozen=True)
class Database:
    """An externally managed database, accessed over JDBC.

    ``options`` are Spark's JDBC options, such as the user and password. ``connections`` caps the number of
    concurrent connections, since the database does not scale with the cluster.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, or_embedded: bool = False) -> Database:
        """Create a ``Database`` from the session's JDBC settings.

        With ``or_embedded``, a single-process session with no URL configured falls back to an in-memory Derby
        database, which needs no server and is discarded when the session ends.
        """
        settings = spark.conf.getAll.items()
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in settings
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            return cls(options.pop("url"), options)
        if not or_embedded or spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        return cls("jdbc:derby:memory:holdercheck;create=true")

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches, creating the table if it does not exist.

        Each task inserts in one transaction, so a failed task leaves no partial writes. A task lost just
        after committing is retried; a primary key on the table turns the duplicate insert into an error.
        """
        writer = df.write.options(
            **self.options, batchsize=INSERT_BATCH_ROWS, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, mode="append")

    def read_table(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel range partitions if ``split_by`` names a numeric column."""
        partition_options = {}
        if split_by is not None:
            quote = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
            column = f"{quote}{split_by}{quote}"
            lower_bound, upper_bound = self._load(
                spark, query=f"SELECT MIN({column}) a, MAX({column}) b FROM {table}"
            ).first()
            if lower_bound is not None:
                partition_options = {
                    "partitionColumn": split_by,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                }
        return self._load(
            spark, dbtable=table, numPartitions=self.connections, **partition_options
        )

    def read_query(
        self, spark: SparkSession, query: str, split_by: str | None = None
    ) -> DataFrame:
        """Push a query down to the database and read its result."""
        return self.read_table(spark, f"({query}) selected", split_by)

    def _load(self, spark: SparkSession, **options: object) -> DataFrame:
        defaults = {
            "url": self.url,
            "preferTimestampNTZ": True,
            "fetchsize": INSERT_BATCH_ROWS,
        }
        return spark.read.load(format="jdbc", **{**defaults, **self.options, **options})
