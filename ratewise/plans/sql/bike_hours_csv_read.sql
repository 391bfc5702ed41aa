-- Reading the rental CSV back by position gives the table's values.
SELECT instant, season, yr, mnth, hr, holiday, weekday, workingday, weathersit, temp, atemp, hum, windspeed,
       cnt AS label
FROM bike_hours
