-- Versions of each title's tracked facts across enrichment runs.
with rows as (
    select id as movie_id, ingest_date, title, release_date, budget, revenue, runtime, status,
           case when lag(struct_pack(title, release_date, budget, revenue, runtime, status))
                         over (partition by id order by ingest_date)
                     is not distinct from struct_pack(title, release_date, budget, revenue, runtime, status)
                then 0 else 1 end as starts
    from movie_details
),
numbered as (
    select *, sum(starts) over (partition by movie_id order by ingest_date rows unbounded preceding) as version
    from rows
),
spans as (
    select movie_id, version, min(ingest_date) as valid_from,
           arg_min(struct_pack(title, release_date, budget, revenue, runtime, status), ingest_date) as f
    from numbered group by 1, 2
)
select movie_id, f.title, f.release_date, f.budget, f.revenue, f.runtime, f.status, valid_from,
       lead(valid_from) over (partition by movie_id order by valid_from) as valid_to,
       lead(valid_from) over (partition by movie_id order by valid_from) is null as is_current
from spans
