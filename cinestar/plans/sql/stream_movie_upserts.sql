-- uses: current
SELECT * FROM cur_movie
