-- Details rows of the newest run that fail validation, with the first failing reason.
select movie_id, reason, release_date from (
    select id as movie_id, release_date,
        case
            when not (release_date is null or release_date = ''
                      or (regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          and try_strptime(release_date, '%Y-%m-%d') is not null)) then 'bad_date'
            when vote_average < 0 or vote_average > 10 then 'rating_range'
            when budget < 0 or revenue < 0 then 'negative_money'
            when vote_count < 0 or runtime < 0 then 'negative_count'
        end as reason
    from movie_details
    where ingest_date = (select max(ingest_date) from movie_details)
) where reason is not null
