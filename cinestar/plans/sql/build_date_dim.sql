-- uses: calendar
SELECT * FROM datedim
