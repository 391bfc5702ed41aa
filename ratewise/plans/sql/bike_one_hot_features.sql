-- One row per distinct instant and non-zero feature: 'column=value' indicators and the four numbers.
WITH r AS (SELECT DISTINCT ON (instant) * FROM bike_hours)
SELECT instant, 'season=' || season AS feature, 1.0 AS value FROM r
UNION ALL SELECT instant, 'yr=' || yr, 1.0 FROM r
UNION ALL SELECT instant, 'mnth=' || mnth, 1.0 FROM r
UNION ALL SELECT instant, 'hr=' || hr, 1.0 FROM r
UNION ALL SELECT instant, 'holiday=' || holiday, 1.0 FROM r
UNION ALL SELECT instant, 'weekday=' || weekday, 1.0 FROM r
UNION ALL SELECT instant, 'workingday=' || workingday, 1.0 FROM r
UNION ALL SELECT instant, 'weathersit=' || weathersit, 1.0 FROM r
UNION ALL SELECT instant, 'temp', temp FROM r WHERE temp IS NOT NULL
UNION ALL SELECT instant, 'atemp', atemp FROM r WHERE atemp IS NOT NULL
UNION ALL SELECT instant, 'hum', hum FROM r WHERE hum IS NOT NULL
UNION ALL SELECT instant, 'windspeed', windspeed FROM r WHERE windspeed IS NOT NULL
