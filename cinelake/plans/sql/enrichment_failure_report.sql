with lines as (select distinct ingest_date, id, kind, attempt, requested_at, status, error from enrichment_requests),
picked as (select distinct ingest_date, id from lines where kind = 'details'),
absent as (
  select p.ingest_date, p.id,
    case when not exists (select 1 from movie_details d where d.id = p.id and d.ingest_date = p.ingest_date) then 'details'
         when not exists (select 1 from movie_credits c where c.id = p.id and c.ingest_date = p.ingest_date) then 'credits' end as missing
  from picked p)
select a.ingest_date, a.id as movie_id, a.missing, count(l.id) as requests,
  arg_max(l.error, l.requested_at) filter (where l.error is not null) as last_error,
  max(l.requested_at) filter (where l.error is not null) as last_error_at
from absent a left join lines l on l.ingest_date = a.ingest_date and l.id = a.id and l.kind = a.missing
where a.missing is not null
group by all
