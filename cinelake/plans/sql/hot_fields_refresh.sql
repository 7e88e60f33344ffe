with documents as (select *, row_number() over (partition by id order by ingest_date desc) as place from movie_details),
entries as (select *, row_number() over (partition by id
    order by fetched_at desc, popularity desc, vote_count desc, vote_average desc) as place
  from list_entries where popularity is not null)
select d.id as movie_id, d.title, d.budget, d.revenue,
  case when e.id is null then d.popularity else e.popularity end as popularity,
  case when e.id is null then d.vote_average else e.vote_average end as vote_average,
  case when e.id is null then d.vote_count else e.vote_count end as vote_count,
  e.fetched_at as refreshed_at
from documents d left join entries e on e.id = d.id and e.place = 1 and e.fetched_at >= d.ingest_date
where d.place = 1
