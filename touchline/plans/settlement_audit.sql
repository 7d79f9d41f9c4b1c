with bets as (
  select b.*, f.home_score::double as h, f.away_score::double as a, lower(trim(b.status)) as st, lower(trim(b.selection)) as t,
         lower(trim(m.key)) as k
  from bet_ledger b join markets m using (market_id) join fixtures f using (match_id)
  where lower(trim(b.status)) in ('won', 'lost', 'void') and f.status = 'finished'
    and f.home_score is not null and f.away_score is not null),
margins as (
  select *, regexp_extract(t, '^\S+') as side,
         coalesce(try_cast(regexp_extract(t, '[+-]?\d+(\.\d+)?') as double), 0) as handicap,
         h + a - coalesce(try_cast(regexp_extract(t, '\d+(\.\d+)?') as double), 2.5) as above
  from bets),
points as (
  select *, case
      when k in ('h2h', '1x2', 'match_winner') then case
        when t in ('home', 'h', '1') then if(h > a, 1, -1)
        when t in ('away', 'a', '2') then if(a > h, 1, -1)
        when t in ('draw', 'd', 'x') then if(h = a, 1, -1) end
      when k in ('totals', 'over_under') then case
        when contains(t, 'over') then above when contains(t, 'under') then -above end
      when k in ('spreads', 'handicap') then case
        when side in ('home', 'h') then h + handicap - a when side in ('away', 'a') then a + handicap - h end
    end as p
  from margins),
due as (
  select *, case when p > 0 then 'won' when p < 0 then 'lost' else 'void' end as due_status,
         (case when p > 0 then round((odds_decimal - 1) * stake, 2) when p < 0 then -stake else 0 end)::decimal(10, 2) as due_pnl
  from points)
select bet_id, status, due_status, pnl, due_pnl from due where st <> due_status or pnl is distinct from due_pnl
