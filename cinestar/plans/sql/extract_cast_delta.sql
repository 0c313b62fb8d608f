SELECT * FROM movie_cast
WHERE indate > coalesce((SELECT lastdate FROM meta_data WHERE tablename = 'movieCast'), TIMESTAMP '0001-01-01')
  AND indate <= (SELECT max(indate) FROM movie_cast)
