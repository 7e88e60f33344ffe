-- Distinct titles per release year and genre, and their share of the year's genred titles.
with joined as (
    select distinct year(m.release_date) as release_year, m.movie_id, g.genre_name
    from stg_movies m
    join stg_movie_genres mg on m.movie_id = mg.movie_id
    join stg_genres g on mg.genre_id = g.genre_id
    where m.release_date is not null
),
years as (select release_year, count(distinct movie_id) as n from joined group by 1)
select j.release_year, j.genre_name, count(*) as titles, count(*) / any_value(y.n)::double as share
from joined j join years y on j.release_year = y.release_year
group by 1, 2
