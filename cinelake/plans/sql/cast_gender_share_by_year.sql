-- Share of cast credits per gender label within each release year.
with counts as (
    select year(m.release_date) as release_year, c.gender, count(*) as credits
    from stg_credits_cast c join stg_movies m on c.movie_id = m.movie_id
    where m.release_date is not null
    group by 1, 2
)
select release_year, gender, credits, credits / sum(credits) over (partition by release_year) as share
from counts
