WITH write_offs AS (
    SELECT notificationno, count(*) AS n, sum(all_damage_loss) AS loss, sum(auction_deduction) AS sold
    FROM total_loss_claims
    GROUP BY 1
), goodwill_payments AS (
    SELECT notificationno, count(*) AS n, sum(tr_amount) AS paid FROM ex_gratia_claims GROUP BY 1
)
SELECT notificationno,
       ifnull(w.n, 0) AS vehicles, ifnull(loss, 0) AS gross_loss, ifnull(sold, 0) AS salvage,
       ifnull(g.n, 0) AS payments, ifnull(paid, 0) AS goodwill,
       gross_loss - salvage + goodwill AS net_cost
FROM write_offs w
FULL JOIN goodwill_payments g USING (notificationno)
WHERE notificationno IS NOT NULL
