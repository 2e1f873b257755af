"""Command-line entry point: ``python -m cinelens <job> ...`` (or this file under ``spark-submit``).

Jobs:

* ``analyse``  read the collection, compute every report, write the charts by chart;
* ``collect``  walk stored listing pages and publish each listed film's document;
* ``land``     land the message stream in the collection (``--routed`` to route by topic);
* ``upsert``   keep the de-duplicated collection current by film id (``--events`` for its change stream);
* ``live``     keep every report and chart current over the message stream.

``--tables`` names the folder holding the catalogue's tables
(``film_details.parquet``, ``film_messages.parquet``, ...); ``--output``
is where the job writes. Streaming jobs run until stopped when given
``--every`` (a trigger interval such as ``"1 minute"``), and otherwise
process what is available and stop.

The jobs feed each other: ``land --messages COLLECTED/messages`` lands what
``collect`` published, and ``analyse --films LANDED/films`` draws the charts of
what ``land`` landed. ``--sink-format`` and ``--sink-option`` land documents in
another format or store.

``--format`` and ``--option KEY=VALUE`` name another source than the folder's
Parquet tables: the collection that ``analyse`` reads, the topic that the
streaming jobs subscribe to, or the topic that ``collect`` publishes to.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cinelens.plans.analysis import analyse_films
from cinelens.plans.ingest import collect_films, publish_listed_films
from cinelens.schemas import FILM_SCHEMA
from cinelens.sources.sinks import read_table_or_empty
from cinelens.sources.tables import read_films, read_topic_routes
from cinelens.streaming.landing import messages_of, published_messages, start_landing
from cinelens.streaming.live import start_live_reports
from cinelens.streaming.runner import RUN_TO_END
from cinelens.streaming.upserts import SNAPSHOT, start_upserts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinelens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["analyse", "collect", "land", "upsert", "live"])
    parser.add_argument("--tables", required=True, help="folder holding the catalogue's tables")
    parser.add_argument("--output", required=True, help="folder the job writes to")
    parser.add_argument("--routed", action="store_true", help="land each topic in its routed collection")
    parser.add_argument("--events", action="store_true", help="also write the collection's change events")
    parser.add_argument("--every", help="keep a streaming job running with this trigger interval")
    parser.add_argument("--format", default="parquet", help="format of the collection or topic, e.g. json or kafka")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="an option of that format")
    parser.add_argument("--messages", metavar="PATH", help="folder of published messages to read instead of the message table")
    parser.add_argument("--films", metavar="PATH", help="landed collection to analyse instead of the film table")
    parser.add_argument("--sink-format", default="parquet", help="format or store that land writes documents to")
    parser.add_argument("--sink-option", action="append", default=[], metavar="KEY=VALUE", help="an option of that format")
    args = parser.parse_args(argv)
    source = {"fmt": args.format, "options": dict(option.split("=", 1) for option in args.option)}

    spark = SparkSession.builder.appName(f"cinelens-{args.job}").getOrCreate()
    if args.job == "analyse":
        landed = read_table_or_empty(spark, args.films, FILM_SCHEMA, **source) if args.films else None
        analyse_films(spark, args.tables, args.output, films=landed, **source)
        return
    if args.job == "collect":
        if args.format == "kafka":
            publish_listed_films(spark, args.tables, **source)
        else:
            collect_films(spark, args.tables, args.output)
        return

    trigger = {"processingTime": args.every} if args.every else RUN_TO_END
    stream = published_messages(spark, args.messages) if args.messages else messages_of(spark, args.tables, **source)
    if args.job == "land":
        routes = read_topic_routes(spark, args.tables) if args.routed else None
        options = dict(option.split("=", 1) for option in args.sink_option)
        query = start_landing(stream, args.output, routes=routes, trigger=trigger, fmt=args.sink_format, options=options)
    elif args.job == "upsert":
        snapshot = read_films(spark, args.tables, SNAPSHOT)
        query = start_upserts(spark, stream, snapshot, args.output, events=args.events, trigger=trigger)
    else:
        query = start_live_reports(stream, args.output, trigger=trigger)
    if args.every:
        query.awaitTermination()


if __name__ == "__main__":
    main()
