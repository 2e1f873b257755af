"""Sources and sinks: reading the catalogue's tables and streams, writing results."""

from cinelens.sources.inferred import conform_to_schema, read_films_inferred
from cinelens.sources.sinks import (
    append_batch,
    latest_version,
    publish_films,
    read_versioned,
    write_reports,
    write_table,
    write_version,
)
from cinelens.sources.streams import subscribe_films
from cinelens.sources.tables import (
    read_films,
    read_listing,
    read_messages,
    read_table,
    read_topic_routes,
)

__all__ = [
    "append_batch",
    "conform_to_schema",
    "latest_version",
    "publish_films",
    "read_films",
    "read_films_inferred",
    "read_listing",
    "read_messages",
    "read_table",
    "read_topic_routes",
    "read_versioned",
    "subscribe_films",
    "write_reports",
    "write_table",
    "write_version",
]
