-- Null keys of the nine staging views.
select 'stg_genres' as model, 'genre_id' as column_name, count(*) filter (where genre_id is null) as null_rows, count(*) as "rows" from stg_genres
union all select 'stg_movies', 'movie_id', count(*) filter (where movie_id is null), count(*) from stg_movies
union all select 'stg_movie_genres', 'movie_id', count(*) filter (where movie_id is null), count(*) from stg_movie_genres
union all select 'stg_movie_companies', 'movie_id', count(*) filter (where movie_id is null), count(*) from stg_movie_companies
union all select 'stg_movie_countries', 'movie_id', count(*) filter (where movie_id is null), count(*) from stg_movie_countries
union all select 'stg_credits_cast', 'movie_id', count(*) filter (where movie_id is null), count(*) from stg_credits_cast
union all select 'stg_credits_crew', 'movie_id', count(*) filter (where movie_id is null), count(*) from stg_credits_crew
union all select 'stg_trending', 'movie_id', count(*) filter (where movie_id is null), count(*) from stg_trending
union all select 'stg_popular', 'movie_id', count(*) filter (where movie_id is null), count(*) from stg_popular
