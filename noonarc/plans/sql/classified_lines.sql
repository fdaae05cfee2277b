-- Every line that is not blank, with its family, its numbers and, unless it can be loaded, the reason.
WITH named AS (
    SELECT *,
           CASE WHEN file_name SIMILAR TO 'irradiance_data_filter[1-6]\.csv' THEN 'diffuse'
                WHEN file_name SIMILAR TO 'direct_to_diff_data_filter[1-6]\.csv' THEN 'ratio'
                WHEN file_name = 'variability_data.csv' THEN 'sky'
                WHEN file_name = 'all_days.csv' THEN 'calendar'
                ELSE 'unknown' END AS family,
           try_cast(file_name[-5] AS INT) AS channel,
           CASE family WHEN 'calendar' THEN 1 WHEN 'sky' THEN 3 ELSE 4 END AS needed,
           [trim(field, E' \t\r') FOR field IN string_split(line_text, ',')] AS fields
    FROM raw_lines
    WHERE trim(line_text, E' \t\r') != ''
), parsed AS (
    SELECT *,
           [CASE WHEN field SIMILAR TO '[+-]?[nN][aA][nN]' THEN 'nan'::DOUBLE
                 WHEN field SIMILAR TO '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))'
                 THEN try_cast(field AS DOUBLE) END
            FOR field IN fields[:needed]] AS numbers
    FROM named
)
SELECT *,
       CASE WHEN family = 'unknown' THEN 'unknown_file'
            WHEN len(fields) < needed THEN 'too_few_fields'
            WHEN list_count(numbers) < needed THEN 'bad_number'
            WHEN NOT (abs(numbers[1]) < 1e9 AND numbers[1] = floor(numbers[1])) THEN 'bad_day' END AS reason,
       CASE WHEN reason IS NULL THEN numbers[1]::BIGINT END AS day_no
FROM parsed
