-- Daily rank per list and its change since the title's previous listed day.
with best as (
    select list_type, ingest_date, id as movie_id, max(popularity) as popularity
    from list_entries where popularity is not null
    group by 1, 2, 3
),
ranked as (
    select *, row_number() over (partition by list_type, ingest_date order by popularity desc, movie_id) as rank
    from best
)
select list_type, ingest_date, movie_id, popularity, rank,
       lag(rank) over (partition by list_type, movie_id order by ingest_date) as prev_rank,
       lag(rank) over (partition by list_type, movie_id order by ingest_date) - rank as change
from ranked
