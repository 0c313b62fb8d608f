-- uses: calendar
SELECT sheet, row_no, date_cell, reason FROM cal_parsed WHERE reason IS NOT NULL
