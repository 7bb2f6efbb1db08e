SELECT path, length, nullif(regexp_extract(path, 'dt=(\d{4}-\d\d-\d\d)', 1), '') AS dt,
       nullif(regexp_extract(path, 'hr=(\d\d)', 1), '') AS hr_strict,
       nullif(regexp_extract(path, 'hr=(\d\d?)', 1), '') AS hr_lenient, hr_lenient::INTEGER AS hr_int,
       CASE WHEN hr_int < 24 THEN try_cast(dt AS TIMESTAMP) + to_hours(hr_int) END AS hour_start
FROM raw_files
