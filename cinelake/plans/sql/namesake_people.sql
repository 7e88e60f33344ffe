-- Names (NFC) carried by two or more person ids over all credits ever landed.
with people as (
    select p.id as person_id, p.name from movie_credits c, unnest(c."cast") as t(p)
    union all
    select p.id, p.name from movie_credits c, unnest(c.crew) as t(p)
)
select nfc_normalize(name) as name, count(distinct person_id) as person_ids, count(*) as credits
from people where name is not null
group by 1
having count(distinct person_id) >= 2
