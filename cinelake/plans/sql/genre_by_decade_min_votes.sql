-- Top genre per decade over titles with more than 100 votes.
select decade, genre_name as top_genre, total_movies, avg_popularity, avg_rating
from (
    select cast(floor(year(m.release_date) / 10) * 10 as bigint) as decade, g.genre_name,
           count(distinct m.movie_id) as total_movies, avg(m.popularity) as avg_popularity,
           avg(m.vote_average) as avg_rating
    from stg_movies m
    join stg_movie_genres mg on m.movie_id = mg.movie_id
    join stg_genres g on mg.genre_id = g.genre_id
    where m.release_date is not null and m.vote_count > 100
    group by 1, 2
)
qualify row_number() over (partition by decade order by total_movies desc, genre_name asc) = 1
order by decade desc
