WITH houses AS (
    SELECT date_trunc('quarter', ask_price_start)::DATE AS quarter, auction_comp,
           count(*) AS lots,
           sum(top_auction_floor) AS floor_total,
           sum(top_auction_floor)::DOUBLE / sum(veh_acc_value)::DOUBLE AS recovery_rate
    FROM total_loss_claims
    WHERE auction_comp IS NOT NULL AND ask_price_start IS NOT NULL
      AND top_auction_floor IS NOT NULL AND veh_acc_value > 0
    GROUP BY 1, 2
)
SELECT *,
       lots / sum(lots) OVER (PARTITION BY quarter) AS lot_share,
       (rank() OVER (PARTITION BY quarter ORDER BY floor_total DESC))::INT AS floor_rank
FROM houses
