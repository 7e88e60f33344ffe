-- Fetched popularity of the newest run against the export of the day before.
with r as (select max(ingest_date) as d from movie_details),
export as (
    select id, max(popularity) as export_popularity from movie_ids
    where export_date = (select d from r) - interval 1 day and popularity is not null
    group by id
)
select m.id as movie_id, e.export_popularity, m.popularity as fetched_popularity,
       case when e.export_popularity = 0 then null else m.popularity / e.export_popularity end as ratio
from movie_details m join export e on m.id = e.id
where m.ingest_date = (select d from r)
