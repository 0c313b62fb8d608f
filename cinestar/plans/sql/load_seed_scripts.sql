SELECT movie_id, person_id, character_name, gender_id, cast_order, indate FROM movie_cast
