SELECT source, dt, hr, count(*) AS responses, count(*) FILTER (NOT ok) AS failed, count(*) FILTER (kept) AS documents,
       coalesce(sum(strlen(content)) FILTER (kept), 0)::BIGINT AS total_bytes
FROM ($responses)
GROUP BY ALL
