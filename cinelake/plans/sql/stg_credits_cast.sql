-- One row per cast credit of the newest run, with English gender labels.
select
    c.id as movie_id, m.id as actor_id, m.name as actor_name,
    case m.gender when 1 then 'Female' when 2 then 'Male' when 3 then 'Non-Binary' else 'Unknown' end as gender,
    m."character" as "character"
from movie_credits c, unnest(c."cast") as t(m)
where c.ingest_date = (select max(ingest_date) from movie_details)
