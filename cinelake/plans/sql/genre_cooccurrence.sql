-- Titles sharing each unordered pair of genre names, and the share of genre_a's titles.
with names as (
    select distinct mg.movie_id, g.genre_name
    from stg_movie_genres mg join stg_genres g on mg.genre_id = g.genre_id
),
per_genre as (select genre_name, count(*) as n from names group by genre_name)
select a.genre_name as genre_a, b.genre_name as genre_b, count(*) as titles,
       count(*) / any_value(p.n)::double as share
from names a join names b on a.movie_id = b.movie_id and a.genre_name < b.genre_name
join per_genre p on p.genre_name = a.genre_name
group by a.genre_name, b.genre_name
