SELECT crawl_id, page, CAST(position AS INTEGER) AS position,
       r.adult, r.backdrop_path, r.genre_ids, r.id, r.original_language, r.original_title,
       r.overview, r.popularity, r.poster_path, r.release_date, r.title, r.video,
       r.vote_average, r.vote_count
FROM (SELECT crawl_id, page, generate_subscripts(results, 1) AS position, unnest(results) AS r
      FROM listing_pages)
