with names as (select team_id, lower(trim(nfc_normalize(name))) as name from teams),
read as (
  select q.match_id, m.key as market, q.fetched_at, q.bookmaker_id, q.odds_decimal as odds, q.point,
         case lower(trim(nfc_normalize(q.selection))) when h.name then 'H' when a.name then 'A' when 'draw' then 'D'
              when 'over' then 'Over' when 'under' then 'Under' end as selection
  from odds_quotes q join markets m using (market_id) join fixtures f using (match_id)
  join names h on h.team_id = f.home_team_id join names a on a.team_id = f.away_team_id
  where q.odds_decimal > 1 and h.name is not null and a.name is not null),
lined as (
  select *, case when market = 'totals' then point when market = 'spreads' and selection = 'H' then point + 0.0
                 when market = 'spreads' then 0.0 - point end as line
  from read
  where (market = 'h2h' and selection in ('H', 'D', 'A'))
     or (market = 'totals' and selection in ('Over', 'Under') and point is not null)
     or (market = 'spreads' and selection in ('H', 'A') and point is not null)),
best as (
  select * from lined
  qualify row_number() over (partition by match_id, market, line, fetched_at, selection order by odds desc, bookmaker_id) = 1),
books as (
  select *, sum(1 / odds::double) over book as cost, count(*) over book as outcomes
  from best window book as (partition by match_id, market, line, fetched_at))
select match_id, market, line, fetched_at, selection, odds, bookmaker_id,
       1 / odds::double / cost as stake_share, 100 * (1 / cost - 1) as profit_pct
from books where cost < 1 and outcomes = if(market = 'h2h', 3, 2)
