-- Average budget and revenue per decade over titles with a budget.
select cast(floor(year(release_date) / 10) * 10 as bigint) as decade, count(*) as total_movies,
       avg(budget) as avg_budget, avg(revenue) as avg_revenue
from stg_movies where release_date is not null and budget > 0
group by 1
order by decade desc
