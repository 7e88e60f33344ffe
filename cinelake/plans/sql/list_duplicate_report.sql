-- Per list and day: repeated titles, identical rows, fetches and lateness.
with per_title as (select list_type, ingest_date, id, count(*) as n from list_entries group by 1, 2, 3),
rep as (
    select list_type, ingest_date, count(id) as distinct_titles, count(*) filter (where n > 1) as repeated_titles
    from per_title group by 1, 2
),
whole as (select distinct * from list_entries),
w as (select list_type, ingest_date, count(*) as distinct_rows from whole group by 1, 2),
d as (
    select list_type, ingest_date, count(*) as entries, count(distinct date_trunc('hour', fetched_at)) as fetches,
           min(fetched_at) as first_fetch
    from list_entries group by 1, 2
)
select d.list_type, d.ingest_date, d.entries, rep.distinct_titles, rep.repeated_titles,
       d.entries - w.distinct_rows as identical_rows, d.fetches, cast(d.first_fetch as date) > d.ingest_date as late
from d join rep using (list_type, ingest_date) join w using (list_type, ingest_date)
