-- The reported kind of weather against the observed kind.
-- uses: import_data
WITH classified AS (
    SELECT city, [CASE WHEN wording ILIKE '%freezing%' THEN 'freezing'
                       WHEN wording ILIKE '%snow%' THEN 'snow'
                       WHEN wording ILIKE '%rain%' OR wording ILIKE '%drizzle%' THEN 'rain'
                       WHEN wording ILIKE '%fog%' THEN 'fog'
                       WHEN wording ILIKE '%clear%' OR wording ILIKE '%cloudy%' THEN 'dry'
                       ELSE 'other'
                  END FOR wording IN [environment, weather]] AS classes
    FROM import_data
)
SELECT city, classes[1] AS reported_class, count(*) AS accident_count,
       count(*) FILTER (classes[2] = 'freezing') AS observed_freezing,
       count(*) FILTER (classes[2] = 'snow') AS observed_snow, count(*) FILTER (classes[2] = 'rain') AS observed_rain,
       count(*) FILTER (classes[2] = 'fog') AS observed_fog, count(*) FILTER (classes[2] = 'dry') AS observed_dry,
       count(*) FILTER (classes[2] = 'other') AS observed_other, avg((classes[1] = classes[2])::INT) AS agreement
FROM classified
GROUP BY ALL
