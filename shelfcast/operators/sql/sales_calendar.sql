-- Every day from the first to the last that has a line.
-- uses: dated_lines
SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
FROM dated_lines
