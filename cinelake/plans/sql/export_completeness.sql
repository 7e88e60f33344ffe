-- Each export against the previous one present.
with ids as (select distinct export_date, id from movie_ids),
dates as (select export_date, lag(export_date) over (order by export_date) as prev_date
          from (select distinct export_date from movie_ids)),
stats as (
    select export_date, count(*) as lines, count(distinct id) as distinct_ids,
           count(*) filter (where popularity is null) as missing_popularity
    from movie_ids group by 1
),
whole as (select export_date, count(*) as distinct_rows from (select distinct * from movie_ids) group by 1),
new_ids as (
    select d.export_date, count(*) as n from dates d join ids i on i.export_date = d.export_date
    where d.prev_date is not null
      and not exists (select 1 from ids p where p.export_date = d.prev_date and p.id = i.id)
    group by 1
),
dropped as (
    select d.export_date, count(*) as n from dates d join ids p on p.export_date = d.prev_date
    where not exists (select 1 from ids i where i.export_date = d.export_date and i.id = p.id)
    group by 1
)
select s.export_date, s.lines, s.distinct_ids, s.lines - w.distinct_rows as repeated_lines, s.missing_popularity,
       case when d.prev_date is null then null else coalesce(n.n, 0) end as new_ids,
       case when d.prev_date is null then null else coalesce(x.n, 0) end as dropped_ids,
       s.distinct_ids / lag(s.distinct_ids) over (order by s.export_date)::double as ratio_to_previous
from stats s join whole w using (export_date) join dates d using (export_date)
left join new_ids n using (export_date) left join dropped x using (export_date)
order by s.export_date
