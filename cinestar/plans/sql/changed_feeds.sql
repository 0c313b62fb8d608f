-- uses: deltas
SELECT tablename, rows, max_indate FROM delta_stats WHERE rows > 0
