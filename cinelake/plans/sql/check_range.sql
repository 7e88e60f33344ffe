-- Titles outside the allowed rating, budget and revenue ranges.
select 'vote_average_0_10' as check_name, count(*) filter (where vote_average < 0 or vote_average > 10) as failures,
       count(*) as "rows" from stg_movies
union all select 'budget_non_negative', count(*) filter (where budget < 0), count(*) from stg_movies
union all select 'revenue_non_negative', count(*) filter (where revenue < 0), count(*) from stg_movies
