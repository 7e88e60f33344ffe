-- ROI per budget size band.
select case when budget < 1000000 then 'micro' when budget < 10000000 then 'low'
            when budget < 50000000 then 'mid' when budget < 150000000 then 'high' else 'tentpole' end as band,
       count(*) as titles, quantile_cont(roi, 0.5) as median_roi, avg(roi) as avg_roi,
       avg(case when roi >= 1 then 1.0 else 0.0 end)::double as hit_share
from mart_movie_financials
group by 1
