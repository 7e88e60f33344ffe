-- Each list-day's latest fetch (date and hour of fetched_at), identical rows once.
with latest as (
    select list_type, ingest_date, max(date_trunc('hour', fetched_at)) as h from list_entries group by 1, 2
),
kept as (
    select distinct e.* from list_entries e join latest l
      on e.list_type = l.list_type and e.ingest_date = l.ingest_date and date_trunc('hour', e.fetched_at) = l.h
)
select list_type, ingest_date, page, id as movie_id, popularity, fetched_at from kept
