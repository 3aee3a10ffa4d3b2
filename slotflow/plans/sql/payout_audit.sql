WITH spins AS (SELECT * FROM {distinct_three_reel} AS d),
classed AS (
  SELECT *, list_transform(symbols, lambda s: CASE WHEN s IN ('Single bar', 'Double bars', 'Triple bars') THEN 'Any bars' END) AS bars
  FROM spins
),
matched AS (
  SELECT s.*, (
    SELECT min(struct_pack(later := p.symbol = 'Any bars', code := p.code, award := p.award)) FROM paytable p
    WHERE CASE WHEN p.symbol = 'Any bars'
          THEN len(list_filter(bars[:p.run_length], lambda x: x IS NULL)) = 0 AND NOT list_contains(bars[p.run_length + 1:], 'Any bars')
          ELSE len(list_filter(symbols[:p.run_length], lambda x: x <> p.symbol)) = 0
               AND NOT list_contains(symbols[p.run_length + 1:], p.symbol) END) AS line
  FROM classed s
)
SELECT dataset, line.code AS code, count(*) AS spins, sum(credits_wagered) AS wagered,
       sum(coalesce(line.award * credits_wagered, 0)) AS due, sum(credits_won) AS paid,
       count(*) FILTER (WHERE credits_won <> coalesce(line.award * credits_wagered, 0)) AS disputed
FROM matched GROUP BY ALL
