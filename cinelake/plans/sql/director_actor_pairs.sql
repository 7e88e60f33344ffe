-- Director and actor ids sharing at least three distinct titles.
select d.crew_id as director_id, a.actor_id, count(distinct d.movie_id) as shared_titles
from stg_credits_crew d join stg_credits_cast a on d.movie_id = a.movie_id
where d.crew_id is not null and a.actor_id is not null
group by 1, 2
having count(distinct d.movie_id) >= 3
