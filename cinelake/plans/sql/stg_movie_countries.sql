-- One row per (title, production country) of the newest run.
select d.id as movie_id, c.iso_3166_1 as country_iso, c.name as country_name
from movie_details d, unnest(d.production_countries) as t(c)
where d.ingest_date = (select max(ingest_date) from movie_details)
