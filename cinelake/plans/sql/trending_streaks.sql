-- Runs of consecutive days each title stayed on each list.
with days as (select distinct list_type, id as movie_id, ingest_date from list_entries),
islands as (
    select *, ingest_date - cast(row_number() over (partition by list_type, movie_id order by ingest_date) as integer)
              as island
    from days
)
select list_type, movie_id, min(ingest_date) as start_date, max(ingest_date) as end_date,
       cast(max(ingest_date) - min(ingest_date) + 1 as bigint) as days
from islands group by list_type, movie_id, island
