WITH phases AS (
    SELECT plant, division,
           unnest(['wait', 'stay']) AS phase,
           unnest([planning_datetime, weighin_datetime]) AS began,
           unnest([weighin_datetime, weighout_datetime]) AS ended
    FROM {{operators/sound_shipments}}
), sorted AS (
    SELECT plant, division, date_trunc('week', ended)::DATE AS week_start, phase,
           count(*) AS trucks, list_sort(list(date_sub('second', began, ended))) AS seconds
    FROM phases
    WHERE plant IS NOT NULL AND division IS NOT NULL AND ended >= began
    GROUP BY ALL
)
SELECT * EXCLUDE (seconds),
       list_avg(seconds) AS mean_seconds,
       seconds[ceil(50 * trucks / 100)::INT] AS p50_seconds,
       seconds[ceil(90 * trucks / 100)::INT] AS p90_seconds,
       seconds[ceil(99 * trucks / 100)::INT] AS p99_seconds,
       seconds[trucks] AS max_seconds
FROM sorted
