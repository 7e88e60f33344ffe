-- The ten most popular distinct titles of each list and day.
with best as (
    select list_type, ingest_date, id as movie_id, max(popularity) as popularity
    from list_entries where popularity is not null
    group by 1, 2, 3
),
titled as (
    select b.list_type, b.ingest_date, b.movie_id, b.popularity, min(e.title) as title
    from best b join list_entries e
      on e.list_type = b.list_type and e.ingest_date = b.ingest_date and e.id = b.movie_id
     and e.popularity = b.popularity
    group by 1, 2, 3, 4
)
select list_type, ingest_date, rank, movie_id, title, popularity from (
    select *, row_number() over (partition by list_type, ingest_date order by popularity desc, movie_id) as rank
    from titled
) where rank <= 10
