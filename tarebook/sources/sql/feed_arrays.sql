-- The responses whose body is a JSON array of objects.
WITH parsed AS (SELECT response_id, if(json_valid(body), body, 'null') AS body FROM feed_responses)
SELECT response_id, json_extract(body, '$[*]') AS records
FROM parsed
WHERE json_type(body) = 'ARRAY'
  AND len(list_filter(json_type(body, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
