-- Per person id: distinct titles acted and directed, lowest name, first and last release year.
with credits as (
    select actor_id as person_id, movie_id, actor_name as name, 1 as acts, 0 as directs from stg_credits_cast
    union all
    select crew_id, movie_id, crew_name, 0, 1 from stg_credits_crew
)
select c.person_id, min(c.name) as name,
       count(distinct case when c.acts = 1 then c.movie_id end) as acted,
       count(distinct case when c.directs = 1 then c.movie_id end) as directed,
       min(year(m.release_date)) as first_year, max(year(m.release_date)) as last_year
from credits c left join stg_movies m on c.movie_id = m.movie_id
where c.person_id is not null
group by c.person_id
