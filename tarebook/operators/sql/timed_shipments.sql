-- Shipments with their three times and the steps whose time is malformed.
WITH packed AS (
    SELECT *, list_transform(
        [planning_date || planning_time,
         weighin_date || weighin_time,
         weighout_date || weighout_time],
        lambda text: {
            given: coalesce(text <> '', false),
            time: CASE WHEN regexp_full_match(text, '[0-9]{8}([01][0-9]|2[0-3])([0-5][0-9]){2}')
                        AND text NOT LIKE '0000%'
                       THEN try_strptime(text, '%Y%m%d%H%M%S') END
        }) AS steps
    FROM shipments
)
SELECT * EXCLUDE (steps),
       steps[1].time AS planning_datetime,
       steps[2].time AS weighin_datetime,
       steps[3].time AS weighout_datetime,
       concat_ws(',', if(steps[1].given AND steps[1].time IS NULL, 'planning', NULL),
                      if(steps[2].given AND steps[2].time IS NULL, 'weighin', NULL),
                      if(steps[3].given AND steps[3].time IS NULL, 'weighout', NULL))
           AS malformed_steps
FROM packed
