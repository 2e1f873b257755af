"""cinelens: a film-catalogue analytics engine on Apache Spark.

It reads nested film documents from tables, JSON or a message stream,
joins listing crawls to the stored documents, lands the stream as a
collection (appended, routed by topic, or upserted by film id with a
change feed), and reports counts, ratings, popularity, budgets and
payback by language, decade, genre, country and rating bucket, as
tables and as chart-ready bar series, in batch or kept current by
Structured Streaming.

Packages:

* ``functions``  derived column expressions (decade, rating bucket, payback, labels);
* ``operators``  DataFrame-to-DataFrame transformations (reports, charts, listing, messages, collection);
* ``sources``    explicit-schema readers, stream sources and idempotent sinks;
* ``plans``      runnable queries over a folder of tables, ``(spark, folder) -> DataFrame``;
* ``streaming``  micro-batch jobs: landing, upserts, change events, live reports.
"""
