-- One popularity per title and day, from lists, else enrichment runs, else exports.
with seen as (
    select id, export_date as day, popularity, 1 as level, null::timestamp as seen_at from movie_ids
    union all
    select id, ingest_date, popularity, 2, null from movie_details
    union all
    select id, fetched_at::date, popularity, 3, fetched_at from list_entries
), best as (
    select id, day, popularity, level from seen where popularity is not null
    qualify row_number() over (partition by id, day order by level desc, seen_at desc, popularity desc) = 1
)
select id as movie_id, day, popularity,
       case level when 3 then 'list' when 2 then 'details' else 'export' end as source,
       popularity - lag(popularity) over (partition by id order by day) as change
from best
