SELECT * REPLACE (coalesce(mode, 'UNKNOWN') AS mode)
FROM (SELECT *, unnest(modes) AS mode FROM records)
WHERE mode IS DISTINCT FROM ''
