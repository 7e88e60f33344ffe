-- Typed snapshot of the newest enrichment run's details documents.
select
    id as movie_id, title, original_title, original_language,
    cast(nullif(release_date, '') as date) as release_date,
    cast(budget as bigint) as budget, cast(revenue as bigint) as revenue,
    cast(runtime as bigint) as runtime, cast(vote_average as double) as vote_average,
    cast(vote_count as bigint) as vote_count, cast(popularity as double) as popularity, status
from movie_details
where ingest_date = (select max(ingest_date) from movie_details)
