SELECT *, $journey_members
FROM (SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS j, $place FROM raw_journeys)
