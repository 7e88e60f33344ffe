-- Ids of the newest export whose largest popularity is at least 10.
select id as movie_id, max(popularity) as popularity
from movie_ids where export_date = (select max(export_date) from movie_ids)
group by id
having coalesce(max(popularity), 0) >= 10.0
