-- uses: first_reports
WITH listed AS (
    SELECT page_id, report ->> '$.columnHeader.dimensions[*]' AS dimensions,
        report ->> '$.columnHeader.metricHeader.metricHeaderEntries[*].name' AS metrics,
        report -> '$.data.rows[*]' AS entries
    FROM first_reports
), numbered AS (
    SELECT page_id, len(dimensions) AS width, dimensions || metrics AS headers,
        unnest(entries) AS entry, CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS row_no
    FROM listed
), cells AS (
    SELECT *, unnest(headers) AS field_name, generate_subscripts(headers, 1) AS n FROM numbered
)
SELECT page_id, row_no, field_name, n > width AS is_metric,
    if(is_metric, (entry ->> '$.metrics[#-1].values[*]')[n - width],
        (entry ->> '$.dimensions[*]')[n]) AS text_value,
    TRY_CAST(if(is_metric, regexp_extract(text_value, '^-?\d+(\.\d+)?$'), NULL) AS DOUBLE)
        AS number_value
FROM cells
QUALIFY n = max(n) OVER (PARTITION BY page_id, row_no, field_name)
