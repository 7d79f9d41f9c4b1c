with names as (select team_id, lower(trim(nfc_normalize(name))) as name from teams),
named as (
  select f.*, h.name as home, a.name as away, kickoff::timestamp::date as day
  from fixtures f join names h on h.team_id = home_team_id join names a on a.team_id = away_team_id),
places as (
  select match_id, row_number() over w as place, first_value(match_id) over w as kept_id
  from named
  window w as (partition by home, away, day
               order by (status = 'finished' and home_score is not null and away_score is not null) desc, updated_at desc, match_id)),
moved as (select match_id, kept_id, place from places where place > 1),
groups as (
  select coalesce(m.kept_id, f.match_id) as kept_id, f.*, coalesce(m.place, 1) as place
  from fixtures f left join moved m using (match_id)),
filled as (
  select kept_id as match_id, count(*) - 1 as copies, arg_min(season, place) filter (season is not null) as season,
         arg_min(home_xg, place) filter (home_xg is not null) as home_xg,
         arg_min(away_xg, place) filter (away_xg is not null) as away_xg
  from groups group by kept_id),
quotes as (
  select coalesce(m.kept_id, q.match_id) as match_id from odds_quotes q left join moved m using (match_id)
  qualify row_number() over (partition by coalesce(m.kept_id, q.match_id), bookmaker_id, market_id, selection, point, fetched_at
                             order by quote_id desc) = 1),
n_quotes as (select match_id, count(*) as quotes from quotes group by match_id),
n_bets as (
  select coalesce(m.kept_id, b.match_id) as match_id, count(*) as bets from bet_ledger b left join moved m using (match_id) group by 1)
select match_id, copies, status, home_score, away_score, filled.home_xg, filled.away_xg, filled.season,
       coalesce(quotes, 0) as quotes, coalesce(bets, 0) as bets
from fixtures join filled using (match_id) left join n_quotes using (match_id) left join n_bets using (match_id)
