-- The eleven key checks of the daily build.
select model, column_name, "check", failures, failures = 0 as passed from (
    select 'stg_movies' as model, 'movie_id' as column_name, 'unique' as "check",
           (select count(*) from (select movie_id from stg_movies where movie_id is not null
                                  group by movie_id having count(*) > 1)) as failures
    union all
    select 'stg_genres', 'genre_id', 'unique',
           (select count(*) from (select genre_id from stg_genres where genre_id is not null
                                  group by genre_id having count(*) > 1))
    union all select 'stg_genres', 'genre_id', 'not_null', count(*) filter (where genre_id is null) from stg_genres
    union all select 'stg_movies', 'movie_id', 'not_null', count(*) filter (where movie_id is null) from stg_movies
    union all select 'stg_movie_genres', 'movie_id', 'not_null', count(*) filter (where movie_id is null) from stg_movie_genres
    union all select 'stg_movie_companies', 'movie_id', 'not_null', count(*) filter (where movie_id is null) from stg_movie_companies
    union all select 'stg_movie_countries', 'movie_id', 'not_null', count(*) filter (where movie_id is null) from stg_movie_countries
    union all select 'stg_credits_cast', 'movie_id', 'not_null', count(*) filter (where movie_id is null) from stg_credits_cast
    union all select 'stg_credits_crew', 'movie_id', 'not_null', count(*) filter (where movie_id is null) from stg_credits_crew
    union all select 'stg_trending', 'movie_id', 'not_null', count(*) filter (where movie_id is null) from stg_trending
    union all select 'stg_popular', 'movie_id', 'not_null', count(*) filter (where movie_id is null) from stg_popular
)
