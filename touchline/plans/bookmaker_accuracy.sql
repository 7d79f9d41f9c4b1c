with names as (select team_id, lower(trim(nfc_normalize(name))) as name from teams),
read as (
  select q.match_id, q.bookmaker_id, q.fetched_at, q.quote_id, 1 / q.odds_decimal::double as inverse,
         case lower(trim(nfc_normalize(q.selection))) when h.name then 'H' when a.name then 'A' when 'draw' then 'D' end as outcome,
         case when home_score > away_score then 'H' when home_score < away_score then 'A' else 'D' end as result
  from odds_quotes q join markets m using (market_id) join fixtures f using (match_id)
  join names h on h.team_id = f.home_team_id join names a on a.team_id = f.away_team_id
  where m.key = 'h2h' and q.odds_decimal > 1 and q.fetched_at <= f.kickoff and f.status = 'finished'
    and home_score is not null and away_score is not null and h.name is not null and a.name is not null),
single as (
  select * from read where outcome is not null
  qualify row_number() over (partition by match_id, bookmaker_id, fetched_at, outcome order by quote_id desc) = 1),
complete as (
  select *, inverse / sum(inverse) over price_set as p from single
  window price_set as (partition by match_id, bookmaker_id, fetched_at)
  qualify count(*) over price_set = 3),
latest as (
  select * from complete
  qualify fetched_at = max(fetched_at) over (partition by match_id, bookmaker_id)),
scored as (
  select bookmaker_id, count(*) // 3 as matches,
         sum(case when outcome = result then -ln(p) else 0 end) / (count(*) // 3) as log_loss,
         sum(case when outcome = result then (1 - p) * (1 - p) else p * p end) / (count(*) // 3) as brier
  from latest group by bookmaker_id)
select bookmaker_id, b.external_id as bookmaker, matches, log_loss, brier,
       row_number() over (order by log_loss, bookmaker_id)::int as rank
from scored left join bookmakers b using (bookmaker_id)
