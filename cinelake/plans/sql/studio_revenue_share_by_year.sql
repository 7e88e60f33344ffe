-- Each company's share of its year's box office over financed, dated titles.
with titles as (
    select year(release_date) as release_year, movie_id, revenue
    from mart_movie_financials where release_date is not null
),
years as (select release_year, sum(revenue) as year_revenue from titles group by 1),
named as (select t.*, c.company_id, c.company_name from titles t join stg_movie_companies c using (movie_id)),
names as (select company_id, min(company_name) as company_name from named group by 1),
credited as (select distinct release_year, movie_id, revenue, company_id from named)
select c.release_year, c.company_id, any_value(n.company_name) as company_name,
       cast(sum(c.revenue) as bigint) as revenue, sum(c.revenue) / any_value(y.year_revenue)::double as share
from credited c
join years y using (release_year)
join names n on n.company_id is not distinct from c.company_id
group by c.release_year, c.company_id
