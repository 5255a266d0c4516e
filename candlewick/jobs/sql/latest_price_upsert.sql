-- Each coin's latest valid tick per quote: greatest time, then price, then cap.
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cmp_base, cmp_quote
                                 ORDER BY cmp_last_updated DESC, cmp_price DESC, cmp_market_cap DESC) AS rn
    FROM coin
)
SELECT cmp_base, cmp_quote, cmp_price, cmp_market_cap, cmp_last_updated FROM ranked WHERE rn = 1
