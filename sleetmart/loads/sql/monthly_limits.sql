-- Plausible temperatures in degrees Celsius, January to December.
SELECT unnest(range(1, 13)) AS obs_month,
       unnest([24, 27, 32, 41, 49, 54, 57, 55, 50, 43, 25, 28]) AS high,
       unnest([-44, -43, -37, -29, -22, -17, -14, -16, -20, -26, -32, -39]) AS low
