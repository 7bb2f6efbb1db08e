regexp_extract(path, '/source=([^/]+)/dt=(\d{4}-\d\d-\d\d)/hr=([01]?\d|2[0-3])/feed_[^/]*\.json$',
               ['s', 'd', 'h']) AS place,
place['s'] AS source, place['d'] AS dt, lpad(place['h'], 2, '0') AS hr,
try_cast(place['d'] AS TIMESTAMP) + to_hours(try_cast(place['h'] AS INTEGER)) AS hour_start
