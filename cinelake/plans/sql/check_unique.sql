-- Repeated non-null keys of stg_movies (newest run) and stg_genres.
select 'stg_movies' as model, 'movie_id' as column_name, movie_id as value, count(*) as occurrences
from stg_movies where movie_id is not null group by movie_id having count(*) > 1
union all
select 'stg_genres', 'genre_id', genre_id, count(*)
from stg_genres where genre_id is not null group by genre_id having count(*) > 1
