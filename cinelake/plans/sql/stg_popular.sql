-- Every popular entry ever loaded.
select id as movie_id, title, popularity, vote_average, vote_count,
       cast(nullif(release_date, '') as date) as release_date, ingest_date
from list_entries where list_type = 'popular'
