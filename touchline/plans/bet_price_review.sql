with kinds as (
  select market_id, case when lower(trim(key)) in ('h2h', '1x2', 'match_winner') then 'result'
                         when lower(trim(key)) in ('totals', 'over_under') then 'totals'
                         when lower(trim(key)) in ('spreads', 'handicap') then 'handicap' end as kind
  from markets),
bets as (
  select b.*, k.kind, lower(trim(nfc_normalize(selection))) as t from bet_ledger b left join kinds k using (market_id)),
read as (
  select bet_id, match_id, odds_decimal, placed_at, kind, t,
         case when kind = 'result' and t in ('home', 'h', '1') then 'H'
              when kind = 'result' and t in ('away', 'a', '2') then 'A'
              when kind = 'result' and t in ('draw', 'd', 'x') then 'D'
              when kind = 'totals' and contains(t, 'over') then 'Over'
              when kind = 'totals' and contains(t, 'under') then 'Under'
              when kind = 'handicap' and starts_with(t, 'home') then 'H'
              when kind = 'handicap' and starts_with(t, 'away') then 'A' end as outcome
  from bets),
lined as (
  select *, case when outcome is null or kind = 'result' then null
                 when kind = 'totals' then coalesce(try_cast(regexp_extract(t, '\d+(\.\d+)?') as double), 2.5)
                 else coalesce(try_cast(regexp_extract(t, '[+-]?\d+(\.\d+)?') as double), 0) end as line
  from read),
names as (select team_id, lower(trim(nfc_normalize(name))) as name from teams),
quotes as (
  select q.*, f.kickoff, k.kind, lower(trim(nfc_normalize(selection))) as t, h.name as home, a.name as away,
         case when k.kind <> 'result' then point end as line
  from odds_quotes q join kinds k using (market_id) left join fixtures f using (match_id)
  left join names h on h.team_id = f.home_team_id left join names a on a.team_id = f.away_team_id
  where k.kind is not null),
priced as (
  select *, case when t = home then 'H' when t = away then 'A' when t = 'draw' then 'D'
                 when t = 'over' then 'Over' when t = 'under' then 'Under' end as outcome
  from quotes),
fit as (
  select b.bet_id, b.placed_at, q.bookmaker_id, q.quote_id, q.fetched_at, q.kickoff, q.odds_decimal as odds
  from lined b join priced q on q.match_id = b.match_id and q.kind = b.kind and q.outcome = b.outcome
   and q.line is not distinct from b.line),
offered as (
  select bet_id, max(odds) as offered_odds from (
    select * from fit where fetched_at <= placed_at
    qualify row_number() over (partition by bet_id, bookmaker_id order by fetched_at desc, quote_id desc) = 1)
  group by bet_id),
closing as (
  select bet_id, odds as closing_odds from fit where fetched_at <= kickoff
  qualify row_number() over (partition by bet_id order by fetched_at desc, bookmaker_id, quote_id desc) = 1)
select bet_id, outcome, line, offered_odds, closing_odds,
       case when closing_odds > 0 and odds_decimal > 0
            then round(1 / closing_odds::double - 1 / odds_decimal::double, 4)::decimal(8, 4) end as clv
from lined left join offered using (bet_id) left join closing using (bet_id)
