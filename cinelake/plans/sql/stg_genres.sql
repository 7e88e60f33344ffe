-- Genre ids with Portuguese names translated into English.
select
    id as genre_id,
    case name
        when 'Ação' then 'Action' when 'Aventura' then 'Adventure' when 'Animação' then 'Animation'
        when 'Comédia' then 'Comedy' when 'Documentário' then 'Documentary' when 'Família' then 'Family'
        when 'Fantasia' then 'Fantasy' when 'História' then 'History' when 'Terror' then 'Horror'
        when 'Música' then 'Music' when 'Mistério' then 'Mystery' when 'Ficção científica' then 'Science Fiction'
        when 'Cinema TV' then 'TV Movie' when 'Guerra' then 'War' when 'Faroeste' then 'Western'
        else name
    end as genre_name
from genre_list
