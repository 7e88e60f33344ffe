-- Different titles each list showed on a day, and in the 7 and 28 days that end with it.
with days as (select distinct list_type, ingest_date from list_entries where id is not null)
select d.list_type, d.ingest_date,
       count(distinct case when e.ingest_date = d.ingest_date then e.id end) as titles_1d,
       count(distinct case when e.ingest_date > d.ingest_date - 7 then e.id end) as titles_7d,
       count(distinct e.id) as titles_28d
from days d join list_entries e
  on e.list_type = d.list_type and e.ingest_date <= d.ingest_date and e.ingest_date > d.ingest_date - 28
group by 1, 2
