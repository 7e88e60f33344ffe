-- Unreleased titles dated after 2026-07-04 per release month, with counts per known status.
with per_status as (
    select date_trunc('month', release_date)::date as month, status, count(*) as n
    from stg_movies
    where release_date > date '2026-07-04' and coalesce(status, '') not in ('Released', 'Canceled')
    group by 1, 2
)
select month, sum(n)::bigint as titles,
       map_from_entries(coalesce(list(struct_pack(k := status, v := n)) filter (where status is not null), [])) as by_status
from per_status group by month
