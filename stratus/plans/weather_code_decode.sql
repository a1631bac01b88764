-- Every observation's weather code with the description the code map gives.
SELECT id, weather_code,
  CASE weather_code
    WHEN 0 THEN 'Clear'
    WHEN 1 THEN 'Partly cloudy'
    WHEN 2 THEN 'Partly cloudy'
    WHEN 3 THEN 'Partly cloudy'
    WHEN 45 THEN 'Foggy'
    WHEN 48 THEN 'Foggy'
    WHEN 51 THEN 'Drizzle'
    WHEN 53 THEN 'Drizzle'
    WHEN 55 THEN 'Drizzle'
    WHEN 56 THEN 'Freezing Drizzle'
    WHEN 57 THEN 'Freezing Drizzle'
    WHEN 61 THEN 'Rain'
    WHEN 63 THEN 'Rain'
    WHEN 65 THEN 'Rain'
    WHEN 66 THEN 'Freezing Rain'
    WHEN 67 THEN 'Freezing Rain'
    WHEN 71 THEN 'Snow'
    WHEN 73 THEN 'Snow'
    WHEN 75 THEN 'Snow'
    WHEN 77 THEN 'Snow Grains'
    WHEN 80 THEN 'Rain Showers'
    WHEN 81 THEN 'Rain Showers'
    WHEN 82 THEN 'Rain Showers'
    WHEN 85 THEN 'Snow Showers'
    WHEN 86 THEN 'Snow Showers'
  END AS decoded_description
FROM weather_observation
