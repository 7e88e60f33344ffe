-- Median and 90th percentile ROI per genre, linearly interpolated.
select g.genre_name, count(*) as titles, quantile_cont(f.roi, 0.5) as median_roi, quantile_cont(f.roi, 0.9) as p90_roi
from mart_movie_financials f
join stg_movie_genres mg on f.movie_id = mg.movie_id
join stg_genres g on mg.genre_id = g.genre_id
group by g.genre_name
