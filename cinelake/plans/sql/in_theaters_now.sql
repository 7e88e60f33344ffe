with playing as (select * from list_entries where list_type = 'now_playing'),
newest as (select id, min(title) as title, max(popularity) as popularity from playing
  where ingest_date = (select max(ingest_date) from playing) group by id),
stay as (select id, min(ingest_date) as first_listed, count(distinct ingest_date) as days_listed from playing group by id)
select n.id as movie_id, n.title, n.popularity, s.first_listed, s.days_listed, m.budget, m.revenue
from newest n join stay s using (id) left join stg_movies m on m.movie_id = n.id
