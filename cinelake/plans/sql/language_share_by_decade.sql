-- Share of dated titles per original language within each decade.
with counts as (
    select cast(floor(year(release_date) / 10) * 10 as bigint) as decade, original_language, count(*) as titles
    from stg_movies where release_date is not null
    group by 1, 2
)
select decade, original_language, titles, titles / sum(titles) over (partition by decade) as share
from counts
