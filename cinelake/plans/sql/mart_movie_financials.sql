-- Profit and ROI of titles with budget and revenue above zero.
select movie_id, title, release_date, budget, revenue, revenue - budget as profit,
       cast(revenue - budget as double) / budget as roi
from stg_movies where budget > 0 and revenue > 0
