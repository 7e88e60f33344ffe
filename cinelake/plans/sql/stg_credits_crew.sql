-- One row per directing credit of the newest run, with Portuguese gender labels.
select
    c.id as movie_id, m.id as crew_id, m.name as crew_name,
    case m.gender when 1 then 'Feminino' when 2 then 'Masculino' when 3 then 'Não-Binário' else 'Desconhecido' end as gender,
    m.job as job
from movie_credits c, unnest(c.crew) as t(m)
where c.ingest_date = (select max(ingest_date) from movie_details) and m.job = 'Director'
