-- Average runtime per decade of release.
select cast(floor(year(release_date) / 10) * 10 as bigint) as decade, avg(runtime) as avg_runtime_minutes,
       count(*) as total_movies
from stg_movies where release_date is not null and runtime > 0
group by 1
order by decade desc
