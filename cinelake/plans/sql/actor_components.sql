-- Connected components of actors linked by a shared title, by transitive closure.
with recursive e as (
    select distinct a.actor_id as x, b.actor_id as y
    from stg_credits_cast a join stg_credits_cast b on a.movie_id = b.movie_id
    where a.actor_id is not null and b.actor_id is not null
),
reach(x, y) as (
    select x, y from e
    union
    select r.x, e.y from reach r join e on r.y = e.x
)
select x as actor_id, min(y) as component_id, count(distinct y) as component_size
from reach group by x
