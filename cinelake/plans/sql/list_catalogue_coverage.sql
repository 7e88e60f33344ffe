-- Per list and day: entries and titles known to the catalogue snapshot.
with known as (select distinct movie_id from stg_movies where movie_id is not null)
select e.list_type, e.ingest_date, count(*) as entries, count(distinct e.id) as distinct_titles,
       count(k.movie_id) as known_entries,
       count(distinct case when k.movie_id is null then e.id end) as unknown_titles
from list_entries e left join known k on k.movie_id = e.id
group by 1, 2
