-- The ten most profitable titles per release year.
select release_year, rank, movie_id, title, profit, roi from (
    select year(release_date) as release_year,
           row_number() over (partition by year(release_date) order by profit desc, movie_id) as rank,
           movie_id, title, profit, roi
    from mart_movie_financials where release_date is not null
) where rank <= 10
