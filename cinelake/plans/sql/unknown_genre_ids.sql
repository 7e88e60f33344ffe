-- Genre ids used by the catalogue or the lists that the genre list does not define.
with uses as (
    select 'catalogue' as source, genre_id, movie_id from stg_movie_genres
    union all
    select 'lists', g, id from list_entries, unnest(genre_ids) as t(g)
)
select source, genre_id, count(*) as uses, count(distinct movie_id) as titles
from uses
where genre_id is null or genre_id not in (select id from genre_list where id is not null)
group by 1, 2
