SELECT * FROM (SELECT *, $place FROM raw_files) WHERE hour_start IS NOT NULL AND length(place['h']) = 2
