-- Calendar rows: non-blank rows with typed cells and the first failing cell.
cal_cells AS (
    SELECT sheet, row_no, date_cell, key_cell, year_cell, quarter_cell, month_cell, month_name_cell,
           nullif(date_cell, '') AS dc, nullif(key_cell, '') AS kc, nullif(year_cell, '') AS yc,
           nullif(quarter_cell, '') AS qc, nullif(month_cell, '') AS mc, nullif(month_name_cell, '') AS nc
    FROM calendar_sheet
),
cal_typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(regexp_replace(kc, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(kc, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) END AS date_pk,
        CASE WHEN regexp_full_match(regexp_replace(yc, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(yc, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) END AS date_year,
        CASE WHEN regexp_full_match(regexp_replace(qc, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(qc, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) END AS date_quarter,
        CASE WHEN regexp_full_match(regexp_replace(mc, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(mc, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) END AS date_month_num,
        CASE WHEN regexp_full_match(dc, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dc, '%Y-%m-%d') AS DATE) END AS date_date,
        nc AS date_month_name
    FROM cal_cells
    WHERE coalesce(dc, kc, yc, qc, mc, nc) IS NOT NULL
),
cal_parsed AS (
    SELECT *,
        CASE WHEN dc IS NOT NULL AND date_date IS NULL THEN 'date_cell'
             WHEN kc IS NOT NULL AND date_pk IS NULL THEN 'key_cell'
             WHEN yc IS NOT NULL AND date_year IS NULL THEN 'year_cell'
             WHEN qc IS NOT NULL AND date_quarter IS NULL THEN 'quarter_cell'
             WHEN mc IS NOT NULL AND date_month_num IS NULL THEN 'month_cell' END AS reason
    FROM cal_typed
),
datedim AS (
    SELECT date_pk, date_date, date_year, date_quarter, date_month_num, date_month_name FROM (
        SELECT *, row_number() OVER (PARTITION BY date_pk ORDER BY sheet DESC, row_no DESC) AS rn
        FROM cal_parsed WHERE reason IS NULL AND date_pk IS NOT NULL
    ) WHERE rn = 1
)
