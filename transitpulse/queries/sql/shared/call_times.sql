timezone('UTC', try_cast(regexp_extract(c ->> '$.AimedDepartureTime', $iso_instant) AS TIMESTAMPTZ)) AS aimed_departure,
timezone('UTC', try_cast(regexp_extract(c ->> '$.ExpectedDepartureTime', $iso_instant) AS TIMESTAMPTZ))
    AS expected_departure
