-- uses: current
SELECT * FROM cur_person
