-- Per day: distinct titles per list and their overlaps.
with f as (
    select ingest_date, id,
           max(case when list_type = 'trending' then 1 else 0 end) as t,
           max(case when list_type = 'popular' then 1 else 0 end) as p,
           max(case when list_type = 'now_playing' then 1 else 0 end) as n
    from list_entries group by 1, 2
)
select ingest_date, sum(t)::bigint as trending_titles, sum(p)::bigint as popular_titles,
       sum(n)::bigint as now_playing_titles, sum(t * p)::bigint as trending_and_popular,
       sum(t * p * n)::bigint as on_all_three
from f group by 1
