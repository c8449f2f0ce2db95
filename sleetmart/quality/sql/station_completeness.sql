-- Each station's yearly coverage and missing fields.
-- uses: stamped_readings
SELECT station_name, obs_year, count(*) AS reading_count,
       count(DISTINCT date_trunc('hour', observed_at)) AS hour_count, count(*) - count(observed_at) AS bad_stamps,
       count(*) - count(temperature) AS missing_temperature, count(*) - count(dew_point) AS missing_dew_point,
       count(*) - count(relative_humidity) AS missing_humidity, count(*) - count(weather) AS missing_weather,
       count(weather) FILTER (temperature + dew_point + relative_humidity IS NOT NULL) / count(*) AS complete_share
FROM stamped_readings
GROUP BY station_name, obs_year
