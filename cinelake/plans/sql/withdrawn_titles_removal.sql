with documents as (select *, row_number() over (partition by id order by ingest_date desc) as place from movie_details),
newest as (select distinct export_date from movie_ids order by export_date desc limit 2)
select id as movie_id, title, (select max(export_date) from movie_ids m where m.id = d.id) as last_listed,
  (select count(*) from newest) = 2
    and id not in (select id from movie_ids where export_date in (select export_date from newest)) as withdrawn
from documents d where place = 1
