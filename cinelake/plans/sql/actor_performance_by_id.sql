-- The actor mart grouped by person id.
select c.actor_id, min(c.actor_name) as actor_name, min(c.gender) as gender, count(m.movie_id) as total_movies,
       count(case when m.vote_average >= 7.5 then 1 end) as highly_rated_movies,
       count(case when m.popularity >= 50 and m.release_date >= date '2026-07-04' - interval 5 year then 1 end)
           as popular_recent_movies
from stg_movies m join stg_credits_cast c on m.movie_id = c.movie_id
where m.vote_count > 100 and c.actor_id is not null
group by c.actor_id
having count(m.movie_id) >= 3
