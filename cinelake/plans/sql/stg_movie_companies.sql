-- One row per (title, production company) of the newest run.
select d.id as movie_id, c.id as company_id, c.name as company_name, c.origin_country
from movie_details d, unnest(d.production_companies) as t(c)
where d.ingest_date = (select max(ingest_date) from movie_details)
