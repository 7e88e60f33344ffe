-- Per run, titles whose details landed but whose credits did not.
select distinct d.ingest_date, d.id as movie_id, d.title
from movie_details d
where not exists (select 1 from movie_credits c where c.id = d.id and c.ingest_date = d.ingest_date)
