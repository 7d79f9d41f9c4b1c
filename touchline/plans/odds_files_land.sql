with files as (
  select * from odds_feed_files where case when json_valid(body) then json_type(body) = 'ARRAY' else false end
  qualify row_number() over (partition by file_name, body order by fetched_at, file_id) = 1),
events as (
  select file_id, file_name, fetched_at, unnest(json_extract(body, '$[*]')) as e,
         unnest(range(json_array_length(body)::bigint)) as position
  from files),
newest as (
  select *, e ->> '$.id' as event_id, e ->> '$.commence_time' as begins from events where coalesce(e ->> '$.id', '') <> ''
  qualify row_number() over (partition by e ->> '$.id' order by fetched_at desc, file_id desc, position desc) = 1)
select event_id, e ->> '$.sport_key' as sport_key,
       case when regexp_full_match(begins, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\dZ?')
            then try_strptime(left(begins, 10) || ' ' || begins[12:19], '%Y-%m-%d %H:%M:%S') end as commence_time,
       e ->> '$.home_team' as home_team, e ->> '$.away_team' as away_team, file_name, fetched_at,
       coalesce(json_array_length(e, '$.bookmakers'), 0)::bigint as bookmakers,
       len(json_extract(e, '$.bookmakers[*].markets[*].outcomes[*]'))::bigint as quotes
from newest
