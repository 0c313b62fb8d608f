-- uses: lookups calendar current star
SELECT * FROM moviedim
