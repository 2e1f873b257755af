"""Listing pages: flattening crawls, joining entries to documents, coverage.

A crawl stores up to 500 listing pages of 20 films each, most popular
first. These operators replace the one-request-per-film collector loop
with set operations: flatten every page into entries, equi-join the
entries to the stored documents on film id, and anti-join for entries
whose document is missing. The joins are plain shuffle joins on ``id``;
Spark's adaptive execution converts one to a broadcast join only when
its measured size is under the broadcast threshold, and splits skewed
partitions when a film is listed or stored unusually often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.schemas import FILM_FIELDS, LISTING_RESULT_FIELDS

MAX_PAGES = 500
PAGE_SIZE = 20


def flatten_listing(pages: DataFrame) -> DataFrame:
    """One row per listing entry: crawl, page, 1-based position and the entry's 14 fields.

    Pages with NULL or empty results give no rows; repeated ids stay.
    """
    return pages.select(
        "crawl_id", "page", F.posexplode("results").alias("pos", "r")
    ).select(
        "crawl_id",
        "page",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("r").getField(f).alias(f) for f in LISTING_RESULT_FIELDS],
    )


def listing_entries(pages: DataFrame, max_page: int | None = None) -> DataFrame:
    """Entry coordinates and film id (widened to BIGINT), optionally of pages 1..``max_page`` only.

    Pages whose fetch failed (NULL results) are skipped.
    """
    if max_page is not None:
        pages = pages.where(F.col("page").between(1, max_page))
    return flatten_listing(pages.where(F.col("results").isNotNull())).select(
        "crawl_id", "page", "position", F.col("id").cast("long").alias("id")
    )


def enrich_listing(pages: DataFrame, films: DataFrame, max_page: int | None = None) -> DataFrame:
    """Every listing entry joined to every stored document of its film.

    One row per (entry, matching document): a film listed twice or stored
    twice yields several rows. Only the document side is emitted, after
    the entry's coordinates.
    """
    entries = listing_entries(pages, max_page)
    return entries.join(films, "id", "inner").select(
        "crawl_id", "page", "position", *FILM_FIELDS
    )


def missing_details(pages: DataFrame, films: DataFrame, max_page: int | None = None) -> DataFrame:
    """Listing entries with no stored document (a NULL id never matches)."""
    entries = listing_entries(pages, max_page)
    # Distinct ids, combined per partition first: a film stored many times is one row.
    stored = films.select("id").distinct()
    return entries.join(stored, "id", "left_anti").select("crawl_id", "page", "position", "id")


def listing_coverage(pages: DataFrame, films: DataFrame) -> DataFrame:
    """Per crawl: pages, failed pages, entries, distinct films and entries without a document.

    One pass over the pages: ``posexplode_outer`` keeps a page without
    results as a single row with no entry, so page counts, entry counts
    and the fetch window come from the same rows. Entries are flagged as
    stored by a join with the distinct stored ids.
    """
    rows = pages.select(
        "crawl_id", "fetched_at", F.col("results").isNull().alias("failed"),
        F.posexplode_outer("results").alias("pos", "r"),
    ).select(
        "crawl_id", "fetched_at", "failed",
        # A page contributes exactly one row at position 0 or with no entry.
        (F.col("pos").isNull() | (F.col("pos") == 0)).alias("page_row"),
        F.col("pos").isNotNull().alias("is_entry"),
        F.col("r.id").cast("long").alias("id"),
    )
    stored = films.select("id").distinct().withColumn("stored", F.lit(True))
    flagged = rows.join(stored, "id", "left")
    return flagged.groupBy("crawl_id").agg(
        F.count(F.when(F.col("page_row"), F.lit(1))).alias("n_pages"),
        F.count(F.when(F.col("page_row") & F.col("failed"), F.lit(1))).alias("n_null_pages"),
        F.count(F.when(F.col("is_entry"), F.lit(1))).alias("n_entries"),
        F.countDistinct("id").alias("n_distinct_ids"),
        F.count(F.when(F.col("is_entry") & F.col("stored").isNull(), F.lit(1))).alias("n_missing"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).orderBy("crawl_id")


def most_popular(films: DataFrame, n: int = MAX_PAGES * PAGE_SIZE) -> DataFrame:
    """The ``n`` most popular distinct films, ranked as a listing of pages would hold them.

    Each film scores its largest known popularity (NULL if none); order is
    score descending with NULL last, ties by id. The top ``n`` is a
    per-partition top-n merged in one task, so no more than ``n`` rows per
    partition ever move; numbering them then touches only those ``n``.
    """
    scored = films.groupBy("id").agg(F.max("popularity").alias("popularity"))
    order = [F.desc_nulls_last("popularity"), F.asc("id")]
    top = scored.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "popularity"
    )


def crawl_rank_stability(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per crawl: how well the stored listing order matches the popularity it lists.

    A crawl lists films by popularity, highest first, but pages fetched
    while the ranking moved repeat or skip entries. Per crawl:
    ``n_entries`` listed entries with an id; ``n_repeated`` entries whose
    film was already listed earlier in the crawl; ``n_inversions``
    entries listing a higher popularity than the entry just before them;
    ``max_rank_shift`` and ``avg_rank_shift``, the distance between an
    entry's listing rank (``(page - 1) * page_size + position``) and its
    rank by listed popularity within the crawl (ties by listing rank).
    Window functions run per crawl, which a listing bounds to
    ``MAX_PAGES * page_size`` entries.
    """
    entries = flatten_listing(pages.where(F.col("results").isNotNull())).where(F.col("id").isNotNull())
    listed = entries.select(
        "crawl_id", "id", "popularity",
        ((F.col("page") - 1) * F.lit(page_size) + F.col("position")).alias("listing_rank"),
    )
    in_listing = Window.partitionBy("crawl_id").orderBy("listing_rank")
    by_popularity = Window.partitionBy("crawl_id").orderBy(F.desc_nulls_last("popularity"), "listing_rank")
    first_listing = Window.partitionBy("crawl_id", "id").orderBy("listing_rank")
    ranked = listed.select(
        "crawl_id",
        (F.row_number().over(first_listing) > 1).alias("repeated"),
        (F.col("popularity") > F.lag("popularity").over(in_listing)).alias("inverted"),
        F.abs(F.row_number().over(by_popularity) - F.row_number().over(in_listing)).alias("shift"),
    )
    return ranked.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(F.col("repeated"), F.lit(1))).alias("n_repeated"),
        F.count(F.when(F.col("inverted"), F.lit(1))).alias("n_inversions"),
        F.max("shift").alias("max_rank_shift"),
        F.avg("shift").alias("avg_rank_shift"),
    ).orderBy("crawl_id")


def ranking_history(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per crawl and film it lists: its rank, its rank in the crawl before, its best rank and crawls so far.

    A film listed more than once in a crawl has its smallest rank there. Crawls
    follow each other by their earliest fetch, failed ones included, so a film
    has no previous rank after a crawl whose pages all failed. A film adds one
    row per crawl to its window, however often it is listed.
    """
    in_time = Window.orderBy("started_at", "crawl_id")
    crawls = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("started_at")).select(
        "crawl_id", F.row_number().over(in_time).alias("crawl"))
    ranks = listing_entries(pages).where(F.col("id").isNotNull()).groupBy("crawl_id", "id").agg(
        F.min((F.col("page") - 1) * F.lit(page_size) + F.col("position")).cast("int").alias("rank"))
    by_film = Window.partitionBy("id").orderBy("crawl")
    so_far = by_film.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    just_before = F.lag("crawl").over(by_film) == F.col("crawl") - 1
    return ranks.join(crawls, "crawl_id").select(
        "crawl_id", "id", "rank",
        F.when(just_before, F.lag("rank").over(by_film)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("best_rank"),
        F.count(F.lit(1)).over(so_far).alias("n_crawls"),
    )


def resume_crawl(pages: DataFrame, films: DataFrame, n_pages: int = MAX_PAGES) -> DataFrame:
    """What is left to fetch of every crawl: listing pages and documents of listed films.

    A ``page`` row names a page from 1 to ``n_pages`` that was never stored or
    whose fetch failed; a ``film`` row a listed film without a stored document,
    with the first page that lists it.
    """
    listed = pages.where(F.col("page").between(1, n_pages))
    due = pages.select("crawl_id").distinct().withColumn("page", F.explode(F.sequence(F.lit(1), F.lit(n_pages))))
    fetched = listed.where(F.col("results").isNotNull()).select("crawl_id", "page")
    to_fetch = due.join(fetched, ["crawl_id", "page"], "left_anti").select(
        "crawl_id", F.lit("page").alias("kind"), "page", F.lit(None).cast("long").alias("id"))
    # A film listed often is one row before it meets the stored documents.
    first_listed = listing_entries(listed).where(F.col("id").isNotNull()).groupBy("crawl_id", "id").agg(
        F.min("page").alias("page"))
    without_document = first_listed.join(films.select("id").distinct(), "id", "left_anti").select(
        "crawl_id", F.lit("film").alias("kind"), "page", "id")
    return to_fetch.unionByName(without_document)
