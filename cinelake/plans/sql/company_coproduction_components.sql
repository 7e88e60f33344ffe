-- Connected components of companies linked by co-produced titles, with their titles.
with recursive e as (
    select distinct a.company_id as x, b.company_id as y
    from stg_movie_companies a join stg_movie_companies b on a.movie_id = b.movie_id
    where a.company_id is not null and b.company_id is not null
),
reach(x, y) as (
    select x, y from e
    union
    select r.x, e.y from reach r join e on r.y = e.x
),
comp as (select x as company_id, min(y) as component_id, count(distinct y) as component_size from reach group by x),
titles as (
    select c.component_id, count(distinct m.movie_id) as titles
    from comp c join stg_movie_companies m on m.company_id = c.company_id
    where m.movie_id is not null
    group by c.component_id
)
select c.company_id, c.component_id, c.component_size, t.titles
from comp c join titles t on t.component_id = c.component_id
