-- Titles and averages per calendar month of release.
select cast(month(release_date) as bigint) as release_month, monthname(release_date) as month_name_en,
       count(*) as total_movies, avg(revenue) as avg_revenue, avg(popularity) as avg_popularity,
       avg(vote_average) as avg_rating
from stg_movies where release_date is not null
group by 1, 2
order by release_month
