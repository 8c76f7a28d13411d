-- The published name of each ISO weekday.
SELECT
    unnest(range(1, 8)) AS iso_weekday,
    unnest(['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo']) AS day_name
