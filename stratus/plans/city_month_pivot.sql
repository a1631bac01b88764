-- Mean temperature per city name and calendar month, years pooled.
WITH j AS (
  SELECT l.city, o.observed_at, o.temperature, month(timezone('UTC', o.observed_at)) AS m,
         o.temperature * 1.8 + 32 AS tf
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  WHERE o.observed_at IS NOT NULL AND o.temperature IS NOT NULL
)
SELECT city,
       (CAST(sum(temperature) FILTER (WHERE m = 1) AS DOUBLE) / count(temperature) FILTER (WHERE m = 1)) AS "January",
       (CAST(sum(temperature) FILTER (WHERE m = 2) AS DOUBLE) / count(temperature) FILTER (WHERE m = 2)) AS "February",
       (CAST(sum(temperature) FILTER (WHERE m = 3) AS DOUBLE) / count(temperature) FILTER (WHERE m = 3)) AS "March",
       (CAST(sum(temperature) FILTER (WHERE m = 4) AS DOUBLE) / count(temperature) FILTER (WHERE m = 4)) AS "April",
       (CAST(sum(temperature) FILTER (WHERE m = 5) AS DOUBLE) / count(temperature) FILTER (WHERE m = 5)) AS "May",
       (CAST(sum(temperature) FILTER (WHERE m = 6) AS DOUBLE) / count(temperature) FILTER (WHERE m = 6)) AS "June",
       (CAST(sum(temperature) FILTER (WHERE m = 7) AS DOUBLE) / count(temperature) FILTER (WHERE m = 7)) AS "July",
       (CAST(sum(temperature) FILTER (WHERE m = 8) AS DOUBLE) / count(temperature) FILTER (WHERE m = 8)) AS "August",
       (CAST(sum(temperature) FILTER (WHERE m = 9) AS DOUBLE) / count(temperature) FILTER (WHERE m = 9)) AS "September",
       (CAST(sum(temperature) FILTER (WHERE m = 10) AS DOUBLE) / count(temperature) FILTER (WHERE m = 10)) AS "October",
       (CAST(sum(temperature) FILTER (WHERE m = 11) AS DOUBLE) / count(temperature) FILTER (WHERE m = 11)) AS "November",
       (CAST(sum(temperature) FILTER (WHERE m = 12) AS DOUBLE) / count(temperature) FILTER (WHERE m = 12)) AS "December"
FROM j GROUP BY city
