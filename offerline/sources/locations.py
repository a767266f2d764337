"""Open a source or store from a URI passed on the command line.

Anything that does not use one of the schemes below is treated as a directory. Credentials and connector options
never appear in a URI. They come from the Spark config: ``spark.offerline.jdbc.user`` becomes the JDBC
property ``user``, and likewise for ``spark.offerline.topic.`` and ``spark.offerline.index.``.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from offerline.sources.jdbc import Database
from offerline.sources.serving import CassandraTable, ElasticsearchIndex, ServingStore
from offerline.sources.tables import KeyedTable
from offerline.sources.topic import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic


def _connector_options(spark: SparkSession, connector_type: str) -> dict[str, str]:
    prefix = f"spark.offerline.{connector_type}."
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


def open_database(spark: SparkSession, url: str) -> Database:
    """Open the database at a ``jdbc:`` URL."""
    return Database(url, _connector_options(spark, "jdbc"))


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at ``kafka://<servers>/<name>`` or in a directory."""
    parts = urlsplit(uri)
    options = _connector_options(spark, "topic")
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/") or DEFAULT_TOPIC, options
        )
    return FolderTopic(spark, uri, options=options)


def open_store(spark: SparkSession, uri: str) -> ServingStore:
    """Open the store at ``cassandra://<catalog>/<keyspace>/<table>``, ``elasticsearch://<nodes>/<index>`` or a directory."""
    parts = urlsplit(uri)
    match parts.scheme, [segment for segment in parts.path.split("/") if segment]:
        case "cassandra", [keyspace, table]:
            return CassandraTable(spark, keyspace, table, catalog=parts.netloc)
        case "elasticsearch", [index]:
            return ElasticsearchIndex(
                parts.netloc, index, _connector_options(spark, "index")
            )
        case (("cassandra" | "elasticsearch"), _):
            raise ValueError(f"{uri} does not name exactly one table or index.")
    return KeyedTable(spark, uri, ["id"])
