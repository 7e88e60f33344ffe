-- One row per (title, listed genre id) of the newest run.
select d.id as movie_id, g.id as genre_id
from movie_details d, unnest(d.genres) as t(g)
where d.ingest_date = (select max(ingest_date) from movie_details)
