-- Genre mix of each list and day from the entries' own genre ids.
with days as (select list_type, ingest_date, count(*) as n from list_entries group by 1, 2),
tagged as (
    select e.list_type, e.ingest_date, g.genre_name
    from list_entries e, unnest(e.genre_ids) as t(gid)
    join stg_genres g on g.genre_id = t.gid
)
select t.list_type, t.ingest_date, t.genre_name, count(*) as entries, count(*) / any_value(d.n)::double as share
from tagged t join days d on d.list_type = t.list_type and d.ingest_date = t.ingest_date
group by 1, 2, 3
