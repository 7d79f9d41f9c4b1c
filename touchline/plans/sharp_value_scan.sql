with names as (select team_id, lower(trim(nfc_normalize(name))) as name from teams),
read as (
  select q.quote_id, q.match_id, m.key as market, q.point, q.bookmaker_id, q.fetched_at, q.odds_decimal as odds,
         coalesce(lower(b.external_id) in ('pinnacle', 'sbobet', 'betfair', 'circa', 'bookmaker'), false) as sharp,
         case lower(trim(nfc_normalize(q.selection))) when h.name then 'H' when a.name then 'A' when 'draw' then 'D'
              when 'over' then 'Over' when 'under' then 'Under' end as selection
  from odds_quotes q join markets m using (market_id) join fixtures f using (match_id)
  left join names h on h.team_id = f.home_team_id left join names a on a.team_id = f.away_team_id
  left join bookmakers b using (bookmaker_id)
  where q.odds_decimal > 1 and q.fetched_at <= f.kickoff and m.key in ('h2h', 'totals')),
fitting as (select * from read where selection in ('H', 'D', 'A') and market = 'h2h' or selection in ('Over', 'Under') and market = 'totals'),
single as (
  select * from fitting where sharp
  qualify row_number() over (partition by match_id, market, point, bookmaker_id, fetched_at, selection order by quote_id desc) = 1),
complete as (
  select *, 1 / odds::double / sum(1 / odds::double) over price_set as fair from single
  window price_set as (partition by match_id, market, point, bookmaker_id, fetched_at)
  qualify count(*) over price_set = if(market = 'h2h', 3, 2)),
judged as (
  select q.*, s.fair from fitting q join complete s
    on s.match_id = q.match_id and s.market = q.market and s.point is not distinct from q.point
   and s.selection = q.selection and s.fetched_at <= q.fetched_at
  where not q.sharp and q.odds >= 1.5
  qualify row_number() over (partition by q.quote_id order by s.fetched_at desc, s.bookmaker_id) = 1)
select quote_id, match_id, market, selection, point, bookmaker_id, fetched_at, odds, fair as fair_probability,
       fair * odds::double - 1 as expected_value
from judged where fair * odds::double - 1 >= 0.03
